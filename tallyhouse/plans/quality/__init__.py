"""Data-quality checks and profiling for reviewing the raw extracts before loading."""
