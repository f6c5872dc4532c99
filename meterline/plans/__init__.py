"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that run a job write to the application's scratch directory and return the stored output. Where a query can
be expressed in SQL, the adjacent constant holds the DuckDB equivalent, and the tests compare the two results.
"""
