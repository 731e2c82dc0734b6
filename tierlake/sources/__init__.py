"""Readers and writers: bronze CSV, silver Parquet, the landing manifest and
gold catalog views."""
