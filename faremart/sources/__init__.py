"""Readers and writers for CSV extracts, Parquet tables, the warehouse, catalogs and databases."""
