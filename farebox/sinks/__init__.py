"""Writers and table maintenance over Parquet folders."""
