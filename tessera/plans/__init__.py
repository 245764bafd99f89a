"""Named queries: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` table per input.
Where a query can be stated in SQL, its module also carries the
equivalent DuckDB SQL over the same tables (registered as views under
their names) as a ``*_SQL`` constant, used by the tests as a second,
independent implementation.
"""
