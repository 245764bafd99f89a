"""Generic delimited-file reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", header: bool = True,
             mode: str = "PERMISSIVE") -> DataFrame:
    """Read delimited files with a header.

    With ``schema`` (a DDL string) the types are declared and no inference
    pass runs; without it, Spark infers the column types in one extra pass
    over the input.  Column names may contain spaces.  Empty fields are
    NULL; a field that does not fit its type is NULL in permissive mode.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON lines, one object per line.

    With ``schema`` (a DDL string, possibly nested) no inference pass runs
    and the leaf types are fixed; without it Spark infers a schema from one
    pass over the input.  A missing field or parent object reads as NULL.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
