"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is never modified. Jobs that write tables use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. To use your own paths and time
ranges, call the library function that the job wraps.
"""
