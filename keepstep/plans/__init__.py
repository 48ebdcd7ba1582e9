"""Predefined plans for a replication hub whose tables are stored in a directory of Parquet files.

Every plan takes `(spark, data_dir)` and returns a DataFrame. `data_dir` is treated as read-only; any output is
written to a new directory under `spark.checkpoint.dir`. Each module has a companion `*_sql` module with equivalent
DuckDB reference queries, and the tests compare their results.
"""
