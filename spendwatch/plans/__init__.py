"""Predefined queries, each taking a SparkSession and a directory of tables.

The directory is either a store or a plain directory of ``<table>.parquet`` files, and is never
modified. Queries that run a write job use a branch in the shared scratch directory and return
the job's output. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL,
written independently of the Spark code so that the tests can compare the two.
"""
