"""Batch jobs: each reads tables from ``data_dir`` and returns its result as a DataFrame.

Jobs that also write tables or reports take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Each module has a matching ``<module>_sql`` module of DuckDB
reference queries, which the tests compare the job results against.
"""
