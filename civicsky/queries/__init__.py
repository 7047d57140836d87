"""Predefined queries. Each takes a SparkSession and a directory of input tables.

The input directory is never modified. Queries that write data use their own warehouse under the shared
directory set by `spark.checkpoint.dir`. Equivalent SQL, where a query can be expressed in it, is in `sql/`.
"""
