"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Every job accepts a directory of raw tables. Jobs that need only cleaned trades, bars or snapshots
also accept a warehouse root, in which case they read its materialized bar levels instead of
aggregating trades. Jobs that persist data write to a new directory under `spark.checkpoint.dir`.
"""
