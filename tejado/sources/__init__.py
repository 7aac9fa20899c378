"""Readers and writers: Parquet tables, GeoJSON feature lines, CSV exports."""
