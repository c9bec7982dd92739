"""Retail sales and customer analytics on Apache Spark."""

from tillbook.session import build_session
from tillbook.sources.tables import Tables, adopt_tables, load_tables

__all__ = ["Tables", "adopt_tables", "build_session", "load_tables"]
