"""Detect anomalies in public procurement spending with Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and the table store. ``jobs`` and ``streaming`` contain the jobs that
update a store, and ``plans`` contains predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
