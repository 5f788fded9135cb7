"""Batch and streaming reports over product click logs, built on Spark.

A click log records one row per user action on a product: ``date`` (epoch
seconds), ``productId``, ``eventName`` and ``userId``.  The package turns raw
pipe-delimited logs or any event table into that typed shape and computes the
click reports on it with DataFrame and SQL operators only, so Catalyst plans
every step and the same code runs on a laptop or a large cluster.

Layout:

* ``sources``   readers: Parquet tables, raw log files, the line table parser,
                the shared ``events`` adapter.
* ``functions`` column expressions (strict number parsing, line formatting).
* ``operators`` relational building blocks (filters, counts, distinct pairs,
                top-k, row numbering) and approximate aggregates.
* ``plans``     the reports themselves and batch plans over many files.
* ``sinks``     delimited writers and named SQL sink tables.
* ``streaming`` the reports kept up to date over a stream.
* ``jobs``      the two report jobs and their command line.
* ``queries``   every named query as a function of (spark, tables folder).
"""

__version__ = "0.1.0"
