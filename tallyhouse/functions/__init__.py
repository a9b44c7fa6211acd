"""Scalar expression builders. Each takes and returns Spark SQL strings, so the expressions run in the JVM."""
