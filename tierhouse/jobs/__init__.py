"""Built-in Spark jobs.

Each job takes a SparkSession and the extracts directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains portable SQL reference queries for many of
the results, and the tests validate the jobs against them.
"""
