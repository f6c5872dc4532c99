"""Structured Streaming jobs over incoming Parquet files. Late-arriving rows are never dropped."""
