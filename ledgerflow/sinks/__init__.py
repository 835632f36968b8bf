"""Writers: Parquet overwrite, quoted CSV, JSON lines, catalog registration, keyed log."""
