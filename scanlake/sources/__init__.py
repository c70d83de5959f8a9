"""Readers and writers: Parquet inputs, CSV and TSV exports, CSV extracts."""
