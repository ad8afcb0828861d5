"""Readers and writers for tables, text and CSV files, run reports and versioned output."""
