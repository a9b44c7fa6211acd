"""Data sources and sinks: extracts, CSV feeds, databases, the warehouse and its audit log."""
