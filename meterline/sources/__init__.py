"""I/O for Parquet datasets, database tables, saved models and shared scratch space."""
