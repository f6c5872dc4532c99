"""DataFrame transformations for cleaning, data quality checks, profiling and reporting."""
