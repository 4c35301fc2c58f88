"""Predefined queries that run the jobs and reports on a folder of Parquet tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Any job output is written
to a new folder in the session's shared scratch space.
"""
