"""Named analyses over a folder of landed tables.

Each plan is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs with their declared schemas and composes operators. Plans
that have an exact SQL statement of their result carry it as a module
constant ending in ``_SQL``, written for DuckDB over the same tables; the test
suite compares the two.
"""
