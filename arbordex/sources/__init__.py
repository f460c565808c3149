"""Readers and writers for the delivered file formats and the Parquet tables."""
