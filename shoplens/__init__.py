"""shoplens: shop-traffic, order, login and change-data analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations, so Catalyst plans it and the same
definition serves batch tables and (where Spark allows) streams.

Sub-packages:

* ``sources``   – readers for landing tables, topics, text, CSV, JDBC and the
  wide-column order store.
* ``functions`` – column expressions (period keys, Java-compatible string
  helpers, serving row keys, record rendering).
* ``operators`` – the analytics: envelope decoding, visitor flags, traffic
  metrics, windows, watermarks, rankings, joins, keyed state, event patterns
  and change-data capture.
* ``sinks``     – writers: rolling text, CSV, keyed topics, key-value and search
  stores, wide-column cells, replay-safe counter merges, partition commits.
* ``streaming`` – Structured Streaming jobs that reuse the operators per
  micro-batch and keep their results replay-safe.
* ``plans``     – ready-made jobs of ``(spark, tables_dir)`` that read the
  landing tables and run one report each.
"""

__version__ = "0.1.0"
