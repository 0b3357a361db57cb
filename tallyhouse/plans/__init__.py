"""Jobs and reports, one package per domain.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write results also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each package's
``sql`` module holds equivalent DuckDB queries that the tests use as a reference.
"""
