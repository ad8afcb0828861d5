"""Tabular classification on Spark: load, profile and clean records, train classifiers and evaluate them."""

__version__ = "0.1.0"
