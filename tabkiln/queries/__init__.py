"""Predefined jobs over a card issuer's tables. Each takes a SparkSession and the input data directory.

Jobs that write output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs
that can be expressed in SQL have a DuckDB reference query defined next to them, and the tests compare the results.
"""
