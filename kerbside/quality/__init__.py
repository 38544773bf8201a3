"""Data quality checks for source gaps and for rows the daily fact table drops or double-counts."""
