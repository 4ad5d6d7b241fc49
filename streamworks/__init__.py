"""Streamworks: event-data jobs on Spark.

Composable ``DataFrame -> DataFrame`` operators for vehicle telemetry, taxi
trips, coin quotes, a flight fare watch and stock subscriptions, plus the
sources, sinks and Structured Streaming jobs that move their records between
topics, files, databases and archives.

Layout:

* ``functions``  column-expression helpers (strict JSON fields, UTC parsing,
  money and text handling)
* ``sources``    readers for landed tables, topics, JDBC, documents, REST and
  object stores
* ``operators``  pure transformations per domain; they start no job
* ``streaming``  Structured Streaming jobs with checkpoints and replay-safe sinks
* ``plans``      named analyses over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
