"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write output also take a ``workspace`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``sql`` directory holds reference SQL implementations, which the
tests compare the jobs against.
"""
