"""Readers: Parquet and CSV month files, external tables, file listings, paged JSON."""
