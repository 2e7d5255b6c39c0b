"""Synthetic shop data and defect injection for load tests and for testing data quality checks."""
