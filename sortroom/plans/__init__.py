"""Batch jobs. Each takes ``(spark, data)`` and returns its result as a DataFrame.

``data`` is a directory of Parquet tables or another table source. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
