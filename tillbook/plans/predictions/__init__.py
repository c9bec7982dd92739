"""Spark MLlib models trained on point-in-time data.

Actual outcomes after the cutoff date are returned alongside the predictions for evaluation where available;
they are never used as model input.
"""
