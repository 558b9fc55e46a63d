"""Data quality checks to run on the raw tables before downstream analysis."""
