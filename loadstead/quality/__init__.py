"""Data quality checks for raw tables and load outputs."""
