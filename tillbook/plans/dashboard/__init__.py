"""Dashboard datasets, precomputed for every combination of the region, segment and quarter filters.

Sales are completed orders at exact amounts. The fiscal year `fy` runs April to March and is labelled by its end year.
The large tables are aggregated once into small additive `cells`, from which each of the `panels` is derived.
"""
