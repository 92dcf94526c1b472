"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

A query that wraps a job runs it with a new output directory under ``spark.checkpoint.dir`` and
returns the data that the job wrote.
"""
