"""Readers and writers: Parquet inputs, CSV, GeoJSON, census tables and stored stages."""
