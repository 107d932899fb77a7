"""Runnable jobs. Each takes ``(spark, root)``, where ``root`` is the lake folder
holding one Parquet file per table, and returns the job's result DataFrame.

Parameters such as the refresh instant ``now`` and the report date ``as_of``
default to the end of the raw history (the newest load instant and its UTC
day), so a job's result depends only on the tables it reads.
"""
