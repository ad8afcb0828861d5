"""Fitted transforms and classifiers built on MLlib.

An *example* is a row with a zero-based integer ``label`` and a ``features`` array. For MLlib, the same values are
also stored in a ``vector`` column.
"""
