"""Readers: typed and inferred CSV, Parquet, drifting files, month ranges, paged JSON, JDBC."""
