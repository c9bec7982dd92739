"""Reports and jobs, one package per subject area.

In each package, `queries` holds the entry points that take a session and a source directory, the other modules
hold DataFrame transformations, and `sql/` holds the DuckDB reference queries that the tests compare against.
"""
