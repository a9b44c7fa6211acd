"""Table exports to and imports from other departments and systems, via CSV or JDBC."""
