"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

The operators take and return DataFrames; `queries` applies them to the tables in a source folder. This package depends
on the library's shared helpers, but no other part of the library depends on it.
"""
