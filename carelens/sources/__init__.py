"""Readers and writers: Parquet tables, clinic and municipal CSV, GeoJSON, JSON records."""
