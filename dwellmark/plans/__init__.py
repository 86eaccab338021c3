"""Batch jobs.

Every job takes a Spark session and the directory of input tables, and returns its result as a DataFrame. A job that
also writes files takes an ``out_dir`` and writes to a subdirectory named after the job; by default it uses a new
directory under ``spark.checkpoint.dir``. Jobs never overwrite output: pass a new ``out_dir`` for new data, and reuse
one only for jobs documented as resumable.
"""
