"""Data sources: directories of CSV files or saved pages, and keyed catalog tables."""
