"""Readers for the raw exports: Parquet tables, CSV files and billing export documents."""
