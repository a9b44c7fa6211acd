"""Reports based only on postings: statements, funds tracing, samples and load statistics."""
