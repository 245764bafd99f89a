"""Tessera: batch and streaming analytics jobs on Spark DataFrames.

The package re-expresses a set of classic Spark exercises -- word
frequency, per-row integer statistics, keyed counts, nested-JSON post
analytics, market-basket mining, logistic-regression classifiers and an
ALS movie recommender -- as distributed DataFrame jobs that read whole
tables, quarantine malformed input and write their results as tables.

Layout:

* ``functions`` -- Column-level helpers (splitting, validation, array
  statistics, hashing).
* ``sources``   -- readers and line parsers that turn raw inputs into
  typed tables plus a quarantine of rejected lines.
* ``operators`` -- DataFrame-to-DataFrame building blocks (counts, ranks,
  baskets, models, metrics, merges, sketches).
* ``plans``     -- the named queries, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingestion and
  counting jobs.
* ``jobs``      -- command-line entry points taking input and output paths.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
