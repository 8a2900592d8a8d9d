"""Ready-made jobs: each reads the landing tables in a folder and returns one report.

Every job is a function of ``(spark, tables_dir)``; the ``*_SQL`` constants
beside them state the same results in SQL over the tables (registered as
views under their names) and serve as reference checks.
"""
