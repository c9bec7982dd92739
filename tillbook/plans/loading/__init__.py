"""Data ingestion jobs: loads, merges, history and physical layout.

Every job writes new tables to its output and leaves its source unchanged. The output depends only on the source,
so jobs are idempotent and safe to rerun, including after a failure.
"""
