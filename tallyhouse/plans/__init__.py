"""Warehouse jobs and reports, with one package per subject area.

In each package, ``jobs`` contains the entry points that write tables, ``queries`` runs the logic on a
directory of extracts via ``query(spark, data_dir)``, and ``sql`` provides equivalent DuckDB reference
queries for the tests. The remaining modules contain DataFrame transformations.
"""
