"""Data quality checks for the bronze tables."""
