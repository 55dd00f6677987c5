"""Named queries over a directory of tables.

A query takes a SparkSession and the directory path, and returns a DataFrame. Queries that write
outputs, models or quarantined records use a new directory under `spark.checkpoint.dir`.

If a query can be expressed in SQL, a constant next to it holds a DuckDB reference implementation,
written for simplicity rather than scalability. The tests compare the two results.
"""
