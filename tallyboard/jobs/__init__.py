"""Batch jobs that load, clean, store and deliver data. Each is safe to rerun if interrupted.

Each module ends with ``*_query(spark, data_dir)`` functions that run a job on the tables in
``data_dir``, write to a new directory under ``spark.checkpoint.dir`` and return the written data.
"""
