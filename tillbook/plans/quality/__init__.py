"""Data quality profiling, constraint audits and cleaning."""
