"""Market baskets, frequent itemsets, association rules and code labels."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

# Default mining parameters: minimum support and minimum rule confidence.
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.01


def invoice_baskets(lines: DataFrame, invoice: str = "invoice_no", item: str = "stock_code") -> DataFrame:
    """One row per invoice: ``items``, its distinct codes in code-point order, and ``n_items``.

    Rows with a NULL invoice or code are skipped.  ``collect_set`` is
    partially aggregated before the shuffle, so a large invoice reaches
    its reducer already de-duplicated; a basket is at most the number of
    distinct codes.
    """
    return (
        lines.where(F.col(invoice).isNotNull() & F.col(item).isNotNull())
        .groupBy(invoice)
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def fit_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                 num_partitions: int | None = None) -> FPGrowthModel:
    """Fit parallel FP-growth on an ``items`` column of duplicate-free baskets.

    An itemset is frequent when it is in at least ``ceil(min_support * N)``
    baskets.  ``num_partitions`` controls the parallelism of the
    conditional FP-trees.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(baskets.select("items"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``items`` (sorted in code-point order) and ``freq``."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from frequent itemsets: ``antecedent`` (sorted), ``consequent`` (one code), ``confidence``, ``freq``.

    Each code of an itemset is once the consequent of the others; the
    others are a frequent itemset too, whose ``freq`` gives the confidence.
    ``itemsets`` is read twice, so it should be stored, not mined on read.
    """
    whole = itemsets.where(F.size("items") >= 2).select("items", "freq", F.explode("items").alias("consequent"))
    split = whole.select(
        F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "freq"
    )
    alone = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_antecedent_freq"))
    rules = split.join(alone, "antecedent").withColumn("confidence", F.col("freq") / F.col("_antecedent_freq"))
    return rules.where(F.col("confidence") >= min_confidence).select("antecedent", "consequent", "confidence", "freq")


def single_codes(itemsets: DataFrame, code: str = "stock_code") -> DataFrame:
    """The codes that are frequent by themselves, with their ``freq``."""
    return itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias(code), "freq")


def suggestions(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame, k: int,
                invoice: str = "invoice_no") -> DataFrame:
    """The ``k`` codes that each basket's contents suggest most: ``stock_code``, ``confidence``, ``rec_rank``.

    A rule applies to a basket with all its antecedent codes and without
    its consequent; a code counts with its strongest rule, ties go to the
    smaller code.  Baskets and antecedents meet on the antecedent's rarest
    code only, and baskets with the same frequent codes are looked up once.
    """
    freq = single_codes(itemsets, "_code")
    reduced = (
        baskets.select(invoice, F.explode("items").alias("_code")).join(freq.select("_code"), "_code", "left_semi")
        .groupBy(invoice).agg(F.array_sort(F.collect_set("_code")).alias("_items"))
    )
    by_antecedent = rules.groupBy("antecedent").agg(F.collect_list(F.struct("consequent", "confidence")).alias("_then"))
    rarest = (
        by_antecedent.select("antecedent", F.explode("antecedent").alias("_code")).join(freq, "_code")
        .groupBy("antecedent").agg(F.min(F.struct("freq", "_code")).alias("_rarest"))
        .select("antecedent", F.col("_rarest._code").alias("_code"))
    )
    keyed = by_antecedent.join(rarest, "antecedent")
    # Contents are numbered, so that their codes are not carried along with every suggestion.
    contents = stored(reduced.select("_items").distinct().withColumn("_id", F.monotonically_increasing_id()), "basket-contents")
    applying = (
        contents.select("_id", "_items", F.explode("_items").alias("_code")).join(keyed, "_code")
        .where(F.size(F.array_except("antecedent", "_items")) == 0)
        .select("_id", "_items", F.inline("_then"))
        .where(~F.array_contains("_items", F.col("consequent")))
        .groupBy("_id", F.col("consequent").alias("stock_code")).agg(F.max("confidence").alias("confidence"))
    )
    order = Window.partitionBy("_id").orderBy(F.col("confidence").desc(), F.col("stock_code").asc())
    best = applying.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)
    best = best.groupBy("_id").agg(F.collect_list(F.struct("stock_code", "confidence", "rec_rank")).alias("_best"))
    return reduced.join(contents.join(best, "_id"), "_items").select(invoice, F.inline("_best"))


def code_labels(lines: DataFrame, code: str = "stock_code", text: str = "description") -> DataFrame:
    """One label per code: its greatest description in code-point order.

    ``n_descriptions`` counts its distinct descriptions.  Choosing one
    label per key before any lookup keeps joins from multiplying rows.
    Lines are first reduced to distinct (code, description) pairs by a hash
    aggregate, so the string maximum only runs over those pairs.
    """
    pairs = lines.where(F.col(code).isNotNull() & F.col(text).isNotNull()).select(code, text).distinct()
    return pairs.groupBy(code).agg(F.max(text).alias("label"), F.count(F.lit(1)).alias("n_descriptions"))


def label_rules(rules: DataFrame, labels: DataFrame, code: str = "stock_code") -> DataFrame:
    """Attach labels to both sides of each rule, keeping antecedent positions.

    Antecedent codes are exploded with their positions (a rule always has
    at least one), joined to the label table and gathered back in position
    order per rule; the consequent's label is one more lookup.  A code
    without a label is shown as itself.  The label table has one row per
    code, so no lookup multiplies rows.
    """
    lab = labels.select(F.col(code).alias("_code"), F.col("label").alias("_label"))
    exploded = rules.select(
        "antecedent", "consequent", "confidence", F.posexplode("antecedent").alias("_pos", "_code")
    )
    gathered = (
        exploded.join(lab, "_code", "left")
        .groupBy("antecedent", "consequent", "confidence")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_label", "_code").alias("_l")))),
                lambda s: s["_l"],
            ).alias("antecedent_labels")
        )
    )
    cons = lab.select(F.col("_code").alias("consequent"), F.col("_label").alias("_cl"))
    return gathered.join(cons, "consequent", "left").select(
        "antecedent",
        "consequent",
        "confidence",
        "antecedent_labels",
        F.coalesce("_cl", "consequent").alias("consequent_label"),
    )


def rule_order():
    """Rank order of rules: confidence descending, then antecedent and consequent ascending."""
    return [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
