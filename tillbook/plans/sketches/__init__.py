"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling every customer or line."""
