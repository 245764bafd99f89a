"""Shop invoice lines: projections, code labels, baskets, itemsets and rules.

A basket is the set of distinct stock codes of one invoice.  Codes are
exact strings (case and suffixes matter), and cancellation invoices are
ordinary baskets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, fresh_work_dir
from tessera.functions.hashing import unit_hash
from tessera.operators import baskets as B
from tessera.operators.counting import top_k
from tessera.operators.sketches import approx_quantiles
from tessera.operators.sql import sql_on_view
from tessera.sources.lines import read_table
from tessera.sources.retail import read_retail, with_invoice_time

RETAIL_TABLE = "retail_lines"
TOP_CODES = 20
TOP_RULES = 100
TOP_SUGGESTIONS = 10
# Countries need this many baskets before their itemsets are mined.
MIN_COUNTRY_BASKETS = 1000
FILES_PER_COUNTRY = 16
# Share of invoices kept by the sampled itemset miner, and its seed.
SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 7
QUANTILE_PROBS = [0.5, 0.9, 0.99]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETAIL_TABLE)


RETAIL_INVOICE_CODES_SQL = f"""
SELECT invoice_no, stock_code FROM {RETAIL_TABLE} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
"""


def retail_invoice_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice number and stock code of every row where both are present."""
    lines = _lines(spark, tables_dir)
    return lines.select("invoice_no", "stock_code").where(
        F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
    )


STOCK_CODE_DESCRIPTIONS_SQL = f"""
SELECT DISTINCT stock_code, description FROM {RETAIL_TABLE}
WHERE stock_code IS NOT NULL AND description IS NOT NULL
"""


def stock_code_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact (code, description) pairs, both present."""
    lines = _lines(spark, tables_dir)
    return (
        lines.select("stock_code", "description")
        .where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .distinct()
    )


STOCK_CODE_LABELS_SQL = f"""
SELECT stock_code, max(description) AS label, count(DISTINCT description)::BIGINT AS n_descriptions
FROM {RETAIL_TABLE} WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code
"""


def stock_code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per code (greatest description) and its number of descriptions."""
    return B.code_labels(_lines(spark, tables_dir))


INVOICE_BASKETS_SQL = f"""
SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS items, count(DISTINCT stock_code)::INTEGER AS n_items
FROM {RETAIL_TABLE} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY invoice_no
"""


def invoice_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes (sorted) and their number per invoice."""
    return B.invoice_baskets(_lines(spark, tables_dir))


BASKET_SIZE_HISTOGRAM_SQL = f"""
SELECT n_items, count(*)::BIGINT AS n_baskets FROM ({INVOICE_BASKETS_SQL}) GROUP BY n_items
"""


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per number of distinct codes.

    Sizes are counted per ``(invoice, code)`` pair without building the
    code lists themselves.
    """
    lines = _lines(spark, tables_dir).where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    sizes = lines.groupBy("invoice_no").agg(F.count_distinct("stock_code").cast("int").alias("n_items"))
    return sizes.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_baskets"))


TOP_STOCK_CODES_SQL = f"""
WITH c AS (
  SELECT stock_code, count(*)::BIGINT AS n_lines, count(DISTINCT invoice_no)::BIGINT AS n_invoices,
         max(description) AS label
  FROM {RETAIL_TABLE} WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, label, n_lines, n_invoices,
       row_number() OVER (ORDER BY n_lines DESC, stock_code ASC)::INTEGER AS code_rank
FROM c ORDER BY n_lines DESC, stock_code ASC LIMIT {TOP_CODES}
"""


def top_stock_codes(spark: SparkSession, tables_dir: str, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` codes on the most lines, with invoices and label.

    The ``k`` codes are found first; only their lines are then read for labels.
    """
    lines = _lines(spark, tables_dir)
    per_code = lines.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )
    ranked = top_k(per_code, k, [F.col("n_lines").desc(), F.col("stock_code").asc()], "code_rank")
    top = ranked.collect()
    labels = B.code_labels(lines.where(F.col("stock_code").isin([r["stock_code"] for r in top])))
    return spark.createDataFrame(top, ranked.schema).join(labels, "stock_code", "left").select(
        "stock_code", "label", "n_lines", "n_invoices", "code_rank"
    )


COUNTRY_INVOICE_COUNTS_SQL = f"""
SELECT country, count(*)::BIGINT AS n_lines, count(DISTINCT invoice_no)::BIGINT AS n_invoices,
       count(DISTINCT customer_id)::BIGINT AS n_customers
FROM {RETAIL_TABLE} GROUP BY country
"""


def country_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct invoices and distinct customers per country."""
    return _lines(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


_TS_SQL = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS n_lines, count(DISTINCT invoice_no)::BIGINT AS n_invoices,
       count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C'))::BIGINT AS n_cancelled,
       min({_TS_SQL}) AS first_ts, max({_TS_SQL}) AS last_ts
FROM {RETAIL_TABLE} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invoices, cancelled invoices and first and last purchase per customer."""
    lines = with_invoice_time(_lines(spark, tables_dir).where(F.col("customer_id").isNotNull()))
    cancelled = F.when(F.col("invoice_no").startswith("C"), F.col("invoice_no"))
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct(cancelled).alias("n_cancelled"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


MONTHLY_INVOICE_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {_TS_SQL}) AS DATE) AS month, count(*)::BIGINT AS n_lines,
       count(DISTINCT invoice_no)::BIGINT AS n_invoices,
       count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C'))::BIGINT AS n_cancelled
FROM {RETAIL_TABLE} GROUP BY 1
"""


def monthly_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invoices and cancelled invoices per calendar month of the invoice date."""
    lines = with_invoice_time(_lines(spark, tables_dir))
    cancelled = F.when(F.col("invoice_no").startswith("C"), F.col("invoice_no"))
    return lines.groupBy(F.col("invoice_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct(cancelled).alias("n_cancelled"),
    )


DESCRIPTION_CONFLICTS_SQL = f"""
SELECT stock_code, list_sort(list(DISTINCT description)) AS descriptions, count(*)::BIGINT AS n_lines
FROM {RETAIL_TABLE} WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code HAVING count(DISTINCT description) >= 2
"""


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes written with two or more distinct descriptions, and their lines."""
    lines = _lines(spark, tables_dir).where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    per_pair = lines.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("c"))
    per_code = per_pair.groupBy("stock_code").agg(
        F.array_sort(F.collect_list("description")).alias("descriptions"),
        F.sum("c").cast("bigint").alias("n_lines"),
    )
    return per_code.where(F.size("descriptions") >= 2)


def mined_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every itemset of codes in at least 2% of the invoice baskets, mined once and stored.

    The itemsets go to the session's checkpoint folder, so that all that is
    derived from them reads them instead of mining again.
    """
    checkpoint_root(spark)
    return B.frequent_itemsets(B.fit_itemsets(B.invoice_baskets(_lines(spark, tables_dir)))).checkpoint()


def retail_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every itemset of codes in at least 2% of the invoice baskets."""
    return B.frequent_itemsets(B.fit_itemsets(B.invoice_baskets(_lines(spark, tables_dir))))


def labelled_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules with code labels attached; only codes that rules can name are labelled."""
    itemsets = mined_itemsets(spark, tables_dir)
    lines = _lines(spark, tables_dir).join(B.single_codes(itemsets), "stock_code", "left_semi")
    return B.label_rules(B.association_rules(itemsets), B.code_labels(lines))


def retail_basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled association rules in rank order (confidence, antecedent, consequent)."""
    return labelled_rules(spark, tables_dir).orderBy(*B.rule_order())


def labelled_association_rules_top(spark: SparkSession, tables_dir: str, k: int = TOP_RULES) -> DataFrame:
    """The ``k`` strongest rules with labels rendered as ``[a,b]`` text."""
    ranked = top_k(labelled_rules(spark, tables_dir), k, B.rule_order(), "rule_rank")
    return ranked.select(
        "rule_rank",
        F.concat(F.lit("["), F.array_join("antecedent_labels", ","), F.lit("]")).alias("antecedent_text"),
        F.concat(F.lit("["), F.col("consequent_label"), F.lit("]")).alias("consequent_text"),
        "confidence",
    )


def rule_lift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules with support and lift, highest lift first.

    Lift is the confidence over the share of baskets that hold the
    consequent anyway, so rules driven only by a very common code sink.
    """
    itemsets = mined_itemsets(spark, tables_dir)
    n_baskets = _lines(spark, tables_dir).where(F.col("stock_code").isNotNull()).agg(
        F.count_distinct("invoice_no")).first()[0]
    alone = B.single_codes(itemsets, "consequent").withColumnRenamed("freq", "_alone")
    return B.association_rules(itemsets).join(alone, "consequent").select(
        "antecedent", "consequent", (F.col("freq") / F.lit(n_baskets)).alias("support"), "confidence",
        (F.col("confidence") / (F.col("_alone") / F.lit(n_baskets))).alias("lift"),
    ).orderBy(F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc())


def basket_recommendations(spark: SparkSession, tables_dir: str, k: int = TOP_SUGGESTIONS) -> DataFrame:
    """For every invoice, the ``k`` codes outside its basket that the mined rules suggest most strongly."""
    itemsets = mined_itemsets(spark, tables_dir)
    rules = B.association_rules(itemsets).checkpoint()
    return B.suggestions(B.invoice_baskets(_lines(spark, tables_dir)), itemsets, rules, k)


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {_TS_SQL}) AS DATE) AS month FROM {RETAIL_TABLE}
           WHERE customer_id IS NOT NULL AND quantity > 0 AND {_TS_SQL} IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM p),
n AS (SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*)::BIGINT AS n
      FROM c GROUP BY ALL)
SELECT n.cohort_month, n.months_since, n.n, z.n, n.n / z.n FROM n JOIN n z
ON z.cohort_month = n.cohort_month AND z.months_since = 0
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months.

    Purchases are first reduced to one row per customer and month, so the
    window over a customer holds one row per month at most.
    """
    purchases = with_invoice_time(_lines(spark, tables_dir).where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)))
    months = purchases.where(F.col("invoice_month").isNotNull()).select("customer_id", "invoice_month").distinct()
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("invoice_month", "cohort_month").cast("int")
    counts = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_customers") / F.col("cohort_size"))


# Sales and refunds by country and month, over a view of invoice lines with their month.
REVENUE_STATEMENT = """
SELECT country, invoice_month, count(DISTINCT invoice_no) AS n_invoices,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity * unit_price END), 0D) AS sales,
       coalesce(-sum(CASE WHEN quantity < 0 THEN quantity * unit_price END), 0D) AS refunds
FROM invoice_lines GROUP BY country, invoice_month
"""


def revenue_report(spark: SparkSession, path: str, statement: str = REVENUE_STATEMENT) -> DataFrame:
    """Run a report's SQL over the shop's ``;``-separated export, loaded as the view ``invoice_lines``."""
    return sql_on_view(with_invoice_time(read_retail(spark, path)), "invoice_lines", statement)


def itemsets_by_country(spark: SparkSession, tables_dir: str,
                        min_baskets: int = MIN_COUNTRY_BASKETS) -> DataFrame:
    """Frequent itemsets mined separately within each large-enough country.

    Baskets are keyed by ``(country, invoice)`` and written once, in a
    folder per country, so each fit reads its own country only.  The list of
    countries with enough baskets is a small aggregate (at most one row per
    ``min_baskets`` baskets); each is mined with the distributed FP-growth,
    so the support threshold is that country's own 2%.
    """
    lines = _lines(spark, tables_dir)
    folder = fresh_work_dir(spark, "country-baskets")
    salt = F.pmod(F.xxhash64("invoice_no"), F.lit(FILES_PER_COUNTRY))
    (
        lines.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "invoice_no")
        .agg(F.array_sort(F.collect_set("stock_code")).alias("items"))
        .repartition("country", salt).write.partitionBy("country").parquet(folder)
    )
    baskets = spark.read.schema("invoice_no string, items array<string>, country string").parquet(folder)
    sizes = baskets.groupBy("country").agg(F.count(F.lit(1)).alias("n_baskets")).where(
        F.col("n_baskets") >= min_baskets
    )
    parts = [spark.createDataFrame([], "country string, items array<string>, freq bigint, support double")]
    for row in sizes.collect():
        sets = B.frequent_itemsets(B.fit_itemsets(baskets.where(F.col("country") == F.lit(row["country"]))))
        parts.append(
            sets.select(
                F.lit(row["country"]).alias("country"),
                "items",
                "freq",
                (F.col("freq") / F.lit(float(row["n_baskets"]))).alias("support"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket sizes."""
    lines = _lines(spark, tables_dir).where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    sizes = lines.groupBy("invoice_no").agg(F.count_distinct("stock_code").cast("int").alias("n_items"))
    return approx_quantiles(sizes, "n_items", QUANTILE_PROBS)


def sampled_frequent_itemsets(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Frequent itemsets estimated from a hash sample of invoices.

    Invoices are kept when their key hash falls below ``fraction``, so the
    sample is repeatable, whole baskets are kept and the share is the same
    for every table size.  ``freq_est`` scales the sample count back up by the
    share; ``support`` is the sample share of baskets.
    """
    lines = _lines(spark, tables_dir)
    baskets = B.invoice_baskets(lines.where(unit_hash(seed, F.col("invoice_no")) < F.lit(fraction))).persist()
    n = baskets.count()
    sets = B.frequent_itemsets(B.fit_itemsets(baskets))
    return sets.select(
        "items",
        F.col("freq").alias("sample_freq"),
        F.round(F.col("freq") / F.lit(fraction)).cast("bigint").alias("freq_est"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"),
    )


# Deepest itemset level the reference SQL enumerates.
SQL_MAX_ITEMSET_SIZE = 16


def _itemsets_sql(max_k: int = SQL_MAX_ITEMSET_SIZE, by_country: bool = False, where: str = "TRUE") -> str:
    """Level-wise frequent itemsets in DuckDB.

    Level ``k`` extends each (basket, frequent (k-1)-set) pair by a
    frequent code of the basket greater than the set's largest code; each
    itemset has exactly one such prefix, so every basket containing it is
    counted once.  With ``by_country`` baskets are per (country, invoice)
    and each country with enough baskets has its own threshold.  ``where``
    filters the invoice lines first (used for the invoice sample).
    """
    g = "country, " if by_country else ""
    eq = "l.country = e.country AND " if by_country else ""
    if by_country:
        m = (f"m AS (SELECT country, ceil(0.02::DOUBLE * count(*)) AS minc, count(*) AS nb FROM b "
             f"GROUP BY country HAVING count(*) >= {MIN_COUNTRY_BASKETS})")
        keep = "JOIN m USING (country) GROUP BY country, {cols}, m.minc, m.nb HAVING count(*) >= m.minc"
    else:
        m = "m AS (SELECT ceil(0.02::DOUBLE * count(*)) AS minc, count(*) AS nb FROM b)"
        keep = "CROSS JOIN m GROUP BY {cols}, m.minc, m.nb HAVING count(*) >= m.minc"
    ctes = [
        f"""b AS (SELECT {g}invoice_no, list(DISTINCT stock_code) AS items FROM {RETAIL_TABLE}
              WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND ({where}) GROUP BY {g}invoice_no)""",
        m,
        f"p1 AS (SELECT {g}invoice_no, unnest(items) AS code FROM b)",
        f"f1 AS (SELECT {g}[code] AS items, count(*) AS freq, any_value(m.nb) AS nb FROM p1 "
        + keep.format(cols="code") + ")",
        f"e AS (SELECT {g}invoice_no, code FROM p1 WHERE ({g}[code]) IN (SELECT ({g}items) FROM f1))",
        f"l1 AS (SELECT {g}invoice_no, [code] AS items FROM e)",
    ]
    for k in range(2, max_k + 1):
        sel = "l.country, " if by_country else ""
        ctes += [
            f"""c{k} AS (SELECT {sel}l.invoice_no, list_append(l.items, e.code) AS items
                 FROM l{k - 1} l JOIN e ON {eq}e.invoice_no = l.invoice_no AND e.code > l.items[-1])""",
            f"f{k} AS (SELECT {g}items, count(*) AS freq, any_value(m.nb) AS nb FROM c{k} "
            + keep.format(cols="items") + ")",
            f"l{k} AS (SELECT {g}invoice_no, items FROM c{k} WHERE ({g}items) IN (SELECT ({g}items) FROM f{k}))",
        ]
    union = " UNION ALL ".join(f"SELECT {g}items, freq::BIGINT AS freq, nb FROM f{k}" for k in range(1, max_k + 1))
    return "WITH " + ",\n".join(ctes) + f",\nfi AS ({union})\n"


ITEMSETS_BY_COUNTRY_SQL = _itemsets_sql(by_country=True) + "SELECT country, items, freq, freq / nb AS support FROM fi"

_SHARE_SQL = f"{SAMPLE_FRACTION}::DOUBLE"
_SAMPLE_SQL = (
    f"(('0x' || substr(md5('{SAMPLE_SEED}:' || invoice_no), 1, 8))::BIGINT / 4294967296.0) < {_SHARE_SQL}"
)
SAMPLED_FREQUENT_ITEMSETS_SQL = _itemsets_sql(where=_SAMPLE_SQL) + f"""
SELECT items, freq AS sample_freq, round(freq / {_SHARE_SQL})::BIGINT AS freq_est, freq / nb::DOUBLE AS support
FROM fi
"""

RETAIL_FREQUENT_ITEMSETS_SQL = _itemsets_sql() + "SELECT items, freq FROM fi"

_RULES_SQL = _itemsets_sql() + f""",
r AS (
  SELECT list_filter(s.items, lambda x: x <> y.code) AS antecedent, y.code AS consequent,
         s.freq::DOUBLE / a.freq AS confidence
  FROM (SELECT items, freq FROM fi WHERE len(items) >= 2) s,
       LATERAL (SELECT unnest(s.items) AS code) y
  JOIN fi a ON a.items = list_filter(s.items, lambda x: x <> y.code)),
lab AS (SELECT stock_code, max(description) AS label FROM {RETAIL_TABLE}
        WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code),
al AS (
  SELECT antecedent, consequent, list(coalesce(lab.label, t.code) ORDER BY t.pos) AS antecedent_labels
  FROM (SELECT antecedent, consequent, unnest(antecedent) AS code,
               unnest(range(1, len(antecedent) + 1)) AS pos FROM r) t
  LEFT JOIN lab ON lab.stock_code = t.code
  GROUP BY antecedent, consequent),
rules AS (
  SELECT r.antecedent, r.consequent, r.confidence, al.antecedent_labels,
         coalesce(cl.label, r.consequent) AS consequent_label
  FROM r JOIN al USING (antecedent, consequent) LEFT JOIN lab cl ON cl.stock_code = r.consequent
  WHERE r.confidence >= 0.01)
"""

RETAIL_BASKET_RULES_SQL = _RULES_SQL + "SELECT * FROM rules"

RULE_LIFT_REPORT_SQL = _RULES_SQL + """
SELECT r.antecedent, r.consequent, r.confidence * a.freq / a.nb AS support, r.confidence,
       r.confidence / (y.freq / y.nb) AS lift
FROM rules r JOIN fi a ON a.items = r.antecedent JOIN fi y ON y.items = [r.consequent]
"""

BASKET_RECOMMENDATIONS_SQL = _RULES_SQL + f"""
SELECT invoice_no, consequent, max(confidence) AS confidence,
       (row_number() OVER (PARTITION BY invoice_no ORDER BY max(confidence) DESC, consequent ASC))::INTEGER AS rec_rank
FROM b JOIN rules r ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
GROUP BY invoice_no, consequent QUALIFY rec_rank <= {TOP_SUGGESTIONS}
"""

LABELLED_ASSOCIATION_RULES_TOP_SQL = _RULES_SQL + f"""
SELECT row_number() OVER (ORDER BY confidence DESC, antecedent ASC, consequent ASC)::INTEGER AS rule_rank,
       '[' || array_to_string(antecedent_labels, ',') || ']' AS antecedent_text,
       '[' || consequent_label || ']' AS consequent_text, confidence
FROM rules ORDER BY confidence DESC, antecedent ASC, consequent ASC LIMIT {TOP_RULES}
"""
