"""Shop invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of the invoice-line CSV (all fields nullable).
RETAIL_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id int, country string"
)
RETAIL_COLUMNS = [c.strip().split(" ")[0] for c in RETAIL_SCHEMA.split(",")]

# Invoice dates look like '12/1/2021 8:04': month/day/year hour:minute.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def read_retail(spark: SparkSession, path: str, fmt: str = "csv", mode: str = "PERMISSIVE") -> DataFrame:
    """Read invoice lines with the declared schema.

    ``fmt='csv'`` reads ``;``-separated files with a header, empty fields
    as NULL; ``fmt='parquet'`` reads a table with these columns.  A field
    that does not fit its type becomes NULL in the default permissive mode.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select([F.col(c).cast(t) for c, t in _columns_and_types()])
    return (
        spark.read.schema(RETAIL_SCHEMA)
        .option("header", True)
        .option("sep", ";")
        .option("mode", mode)
        .csv(path)
    )


def _columns_and_types():
    return [tuple(c.strip().split(" ")) for c in RETAIL_SCHEMA.split(",")]


def invoice_time(date_text: Column) -> Column:
    """Parse ``M/D/YYYY H:MM`` into a TIMESTAMP_NTZ; NULL if it does not parse.

    The zone-free ``to_timestamp_ntz`` gives the wall-clock value without
    any time-zone shift; it raises on bad input, so it only runs where the
    lenient ``try_to_timestamp`` has accepted the text (which it does for
    every valid date-time, also inside a daylight-saving gap).  Both are
    built-in and code-generated.
    """
    fmt = F.lit(INVOICE_DATE_FORMAT)
    return F.when(F.try_to_timestamp(date_text, fmt).isNotNull(), F.to_timestamp_ntz(date_text, fmt))


def with_invoice_time(df: DataFrame) -> DataFrame:
    """Add ``invoice_ts`` and ``invoice_month`` (first day of its month)."""
    ts = invoice_time(F.col("invoice_date"))
    return df.withColumn("invoice_ts", ts).withColumn(
        "invoice_month", F.trunc(F.to_date(F.col("invoice_ts")), "month")
    )
