"""What shop customers do over time: refunds, purchase sequences, scores, sales by group, and descriptions that change.

Purchases are lines with a quantity above 0, refunds those below 0.  Lines whose
date does not parse have no place in time and only count in sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.history import ValueHistory
from tessera.operators.matching import first_in_first_out
from tessera.operators.ranking import score_limits, score_of
from tessera.operators.sequences import frequent_sequences
from tessera.session import fresh_work_dir
from tessera.sources.lines import read_table
from tessera.sources.retail import with_invoice_time

# Share of all buying customers that must follow a sequence.
SEQUENCE_SUPPORT = 0.2

_TIME = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_invoice_time(read_table(spark, tables_dir, "retail_lines"))


REFUND_MATCHING_SQL = f"""
WITH m AS (
  SELECT customer_id, stock_code, invoice_no, quantity < 0 AS refund, min({_TIME}) AS t, sum(abs(quantity))::BIGINT AS units
  FROM retail_lines
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_no IS NOT NULL AND quantity <> 0 AND {_TIME} IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT *, sum(CASE WHEN refund THEN 0 ELSE units END) OVER w AS p, sum(CASE WHEN refund THEN units ELSE 0 END) OVER w AS q
  FROM m WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY t, refund, invoice_no ROWS UNBOUNDED PRECEDING)),
x AS (
  SELECT *, q + least(0, coalesce(min(CASE WHEN refund THEN p - q END) OVER (
    PARTITION BY customer_id, stock_code ORDER BY t, refund, invoice_no ROWS UNBOUNDED PRECEDING), 0)) AS taken FROM s),
r AS (
  SELECT *, coalesce(lag(taken) OVER (PARTITION BY customer_id, stock_code ORDER BY t, refund, invoice_no), 0) AS before FROM x)
SELECT a.customer_id, a.stock_code, a.invoice_no AS refund_invoice, b.invoice_no AS purchase_invoice,
       (least(a.taken, b.p) - greatest(a.before, b.p - b.units))::BIGINT AS units
FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.stock_code = b.stock_code AND a.refund AND NOT b.refund
  AND a.taken > b.p - b.units AND a.before < b.p AND a.taken > a.before
UNION ALL
SELECT customer_id, stock_code, invoice_no, NULL, (units - (taken - before))::BIGINT FROM r
WHERE refund AND units > taken - before
"""


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases that each refund reverses, first in, first out, and its units that none explains.

    The lines of one invoice, customer and code add up to one purchase and one refund.
    """
    lines = _lines(spark, tables_dir).where(
        "customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_no IS NOT NULL AND quantity <> 0 AND invoice_ts IS NOT NULL")
    # Most products are never returned; without a refund, purchases are not put in order.
    refunded = lines.where("quantity < 0").select("customer_id", "stock_code").distinct()
    lines = lines.join(refunded.hint("shuffle_hash"), ["customer_id", "stock_code"], "left_semi")
    units = F.col("quantity").cast("bigint")
    moves = lines.groupBy("customer_id", "stock_code", "invoice_no", (F.col("quantity") < 0).alias("refund")).agg(
        F.min("invoice_ts").alias("at"),
        F.sum(F.greatest(units, F.lit(0))).alias("bought"), F.sum(F.greatest(-units, F.lit(0))).alias("returned"))
    matched = first_in_first_out(
        moves, ["customer_id", "stock_code"], ["at", "refund", "invoice_no"], "bought", "returned", "invoice_no")
    return matched.withColumnsRenamed({"taker": "refund_invoice", "giver": "purchase_invoice"})


def purchase_sequences(spark: SparkSession, tables_dir: str, min_support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """Sequences of stock codes that at least a share of the customers buy one after another."""
    bought = _lines(spark, tables_dir).where(
        "customer_id IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0 AND invoice_ts IS NOT NULL")
    return frequent_sequences(bought.select(
        F.col("customer_id").alias("customer"), F.col("stock_code").alias("item"), F.col("invoice_ts").alias("at")), min_support)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id, max(CAST({_TIME} AS DATE)) AS last_day, count(DISTINCT invoice_no)::BIGINT AS n_invoices,
         sum(quantity * coalesce(unit_price, 0)) AS spend
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND {_TIME} IS NOT NULL GROUP BY 1),
d AS (SELECT *, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, round(spend, 4) AS rounded, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, n_invoices, spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY rounded) - 1) // n)::INTEGER AS m_score
FROM d
"""


def customer_rfm_scores(spark: SparkSession, tables_dir: str, scores: int = 5) -> DataFrame:
    """How recently, how often and for how much each customer bought, each scored from 1 to 5 by rank.

    A score tells which fifth of the customers does worse; equal values score
    the same.  The customers are stored once, as the scores need them several times.
    """
    bought = _lines(spark, tables_dir).where("customer_id IS NOT NULL AND quantity > 0 AND invoice_ts IS NOT NULL")
    amount = F.col("quantity") * F.coalesce("unit_price", F.lit(0.0))
    totals = bought.groupBy("customer_id", "invoice_no").agg(F.max("invoice_ts").alias("at"), F.sum(amount).alias("spend")).groupBy(
        "customer_id").agg(F.to_date(F.max("at")).alias("last_day"), F.count("invoice_no").alias("n_invoices"), F.sum("spend").alias("spend"))
    path = fresh_work_dir(spark, "customer-totals")
    totals.write.parquet(path)
    customers = spark.read.schema(totals.schema).parquet(path)
    latest = customers.agg(F.max("last_day")).first()[0]
    # Fewer days since the last purchase are better, so they count negatively.
    rated = customers.select(
        "customer_id", F.date_diff(F.lit(latest), "last_day").alias("recency_days"), "n_invoices", "spend",
        (-F.date_diff(F.lit(latest), "last_day")).alias("_r"), F.col("n_invoices").alias("_f"), F.round("spend", 4).alias("_m"))
    return rated.select(
        "customer_id", "recency_days", "n_invoices", "spend",
        *(score_of(F.col(f"_{x}"), score_limits(rated, f"_{x}", scores)).alias(f"{x}_score") for x in "rfm"))


REVENUE_CUBE_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', {_TIME}) AS DATE) AS invoice_month FROM retail_lines)
SELECT country, invoice_month, customer_id, grouping(country) = 1 AS all_countries, grouping(invoice_month) = 1 AS all_months,
       grouping(customer_id) = 1 AS all_customers,
       coalesce(sum(quantity * unit_price) FILTER (quantity > 0), 0) AS sales,
       coalesce(-sum(quantity * unit_price) FILTER (quantity < 0), 0) AS refunds,
       count(DISTINCT invoice_no)::BIGINT AS n_invoices, count(DISTINCT customer_id)::BIGINT AS n_customers
FROM l GROUP BY CUBE (country, invoice_month, customer_id)
"""


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and refunds for every combination of country, month and customer, with all subtotals.

    Lines are added up by invoice first, so that the eight groupings and their
    distinct counts work on one row per invoice.
    """
    amount = F.col("quantity") * F.col("unit_price")
    groups = ["country", "invoice_month", "customer_id"]
    invoices = _lines(spark, tables_dir).groupBy(*groups, "invoice_no").agg(
        F.sum(F.when(F.col("quantity") > 0, amount)).alias("_sales"), F.sum(F.when(F.col("quantity") < 0, -amount)).alias("_refunds"))
    # The counted copy of the customer keeps its value where the grouping leaves the customer out.
    cube = invoices.withColumn("_customer", F.col("customer_id")).cube(*groups).agg(
        *((F.grouping(c) == 1).alias(name) for c, name in zip(groups, ["all_countries", "all_months", "all_customers"])),
        F.coalesce(F.sum("_sales"), F.lit(0.0)).alias("sales"), F.coalesce(F.sum("_refunds"), F.lit(0.0)).alias("refunds"),
        F.count_distinct("invoice_no").alias("n_invoices"), F.count_distinct("_customer").alias("n_customers"))
    return cube


DESCRIPTION_HISTORY_SQL = f"""
WITH m AS (SELECT stock_code, {_TIME} AS t, max(description) AS description FROM retail_lines
           WHERE stock_code IS NOT NULL AND description IS NOT NULL AND {_TIME} IS NOT NULL GROUP BY 1, 2),
c AS (SELECT * FROM m QUALIFY lag(description) OVER (PARTITION BY stock_code ORDER BY t) IS DISTINCT FROM description)
SELECT stock_code, t AS valid_from, lead(t) OVER (PARTITION BY stock_code ORDER BY t) AS valid_to, description FROM c
"""


def merge_descriptions(lines: DataFrame, table_path: str, batch_id: str) -> ValueHistory:
    """Merge shop lines, early or late, into the stored history of each code's description."""
    history = ValueHistory(table_path, "stock_code", "invoice_ts", "description")
    history.merge(with_invoice_time(lines).where(
        "stock_code IS NOT NULL AND description IS NOT NULL AND invoice_ts IS NOT NULL"), batch_id)
    return history


def description_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which description each stock code had, and from when to when."""
    lines = read_table(spark, tables_dir, "retail_lines")
    return merge_descriptions(lines, fresh_work_dir(spark, "description-history"), "all").read(spark)
