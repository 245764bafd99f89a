"""Rule-based text quality with a cross-document count of repeated lines.

Everything here is DataFrame functions.  Per-text counts need no shuffle; only
hashes of lines travel to find what the documents of one host repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import all_columns, stored, with_text

WINDOW = 8
_SPACE = " \t\n\x0b\x0c\r"


def _total(values: Column) -> Column:
    """Sum of an array; null for a null array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _spaced(text: Column) -> Column:
    """The text with single spaces for white space and none at its ends."""
    for gap in _SPACE[1:]:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.btrim(F.when(text.contains("  "), F.regexp_replace(text, "  +", " ")).otherwise(text), F.lit(" "))


def _line_hash(line: Column) -> Column:
    """The hash of a line in lower case with single spaces."""
    return F.xxhash64(F.lower(_spaced(line)))


def _words_in(spaced: Column) -> Column:
    """Number of words of a text that ``_spaced`` returned."""
    gaps = F.length(spaced) - F.length(F.replace(spaced, F.lit(" ")))
    return F.when(spaced == "", 0).otherwise(gaps + 1).cast("long")


def _same_window(windows: Column, x: Column, i: Column) -> Column:
    """Whether a neighbour in the sorted windows has the same hash."""
    neighbours = (F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"])
    return F.coalesce(x["hash"] == neighbours[0], F.lit(False)) | F.coalesce(x["hash"] == neighbours[1], F.lit(False))


def text_counts(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per-text counts beside the columns ``keep``; a null text counts as one without words.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters
    of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in 8-word windows found twice or more in the text);
    ``_content`` (a hash of the whole text); ``lines`` (hash and number of words of
    each line with a word).
    """
    kept = [F.col(k) for k in keep]
    t, lines, h, s, p = (F.col(c) for c in ("_t", "_lines", "_h", "_s", "_p"))
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = docs.select(*kept, text.alias("_raw"), _spaced(text).alias("_t"))
    hashed = spaced.select(
        *kept,
        _words_in(t).alias("n_words"),
        F.length(F.replace(t, F.lit(" "))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("_raw", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("_lines"),
        F.transform(F.split(t, " "), lambda x: F.xxhash64(x)).alias("_h"),
        F.xxhash64("_raw").alias("_content"),
    )
    for size in (1, 2, 4):  # hashes of twice as many neighbouring words each time, up to WINDOW
        hashed = hashed.withColumn("_h", F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + size))))
    whole = F.size(h) - (WINDOW - 1)
    hashed = hashed.withColumn("_h", F.when(whole > 0, F.slice(h, 1, whole)))
    # Only texts in which some window repeats go on to a sorted list of windows.
    windows = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    found = hashed.withColumn("_s", F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(windows)))
    repeats = F.filter(s, lambda x, i: _same_window(s, x, i))
    found = found.withColumn("_p", F.sort_array(F.transform(repeats, lambda x: x["at"])))
    covered = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    plain = F.transform(lines, lambda x: F.lower(_spaced(x)))
    return found.select(
        *kept, "n_words", "word_chars", "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(_total(covered), F.lit(0).cast("long")).alias("n_repeat_words"),
        "_content",
        F.transform(plain, lambda x: F.struct(F.xxhash64(x).alias("hash"), _words_in(x).alias("words"))).alias("lines"),
    )


def frequent_lines(counts: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Lines (``_host``, ``hash``) that more than a share of a host's documents contain.

    Documents with exactly the same text count once, among those with the line and
    among all, so repeated copies do not make their own lines frequent.  A line
    needs ``min_documents`` in any case.
    """
    hosts = counts.select("_host", "_content").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_all"))
    uses = counts.select("_host", "_content", F.explode(F.array_distinct("lines.hash")).alias("hash")).distinct()
    often = uses.groupBy("_host", "hash").count().where(F.col("count") >= min_documents)
    return often.join(hosts, "_host").where(F.col("count") > max_share * F.col("_all")).select("_host", "hash")


def judge(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), host: str = "source",
    max_share: float = 0.05, min_documents: int = 20, max_removed: float = 0.7,
) -> DataFrame:
    """Counts and verdict for every document, beside the columns ``keep``.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows.
    ``removed_lines`` has the hashes of the document's lines that are frequent on
    its host.  ``kept`` is false if the base rules fail or if more than
    ``max_removed`` of the words are in such lines, each counted as often as it stands there.  Null hosts form one host.
    Each repeated row gets its own result; an empty table stays empty.
    """
    hosted = docs.withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit("")))
    counts = stored(text_counts(hosted, [*keep, "_host"]), "text-counts")
    often = stored(frequent_lines(counts, max_share, min_documents), "frequent-lines")
    # A line is on more than a share of the host's documents, so a host has at most 1 / max_share times
    # as many of them as its mean document has lines.  Spark picks the join by their measured size.
    by_host = often.groupBy("_host").agg(F.collect_list("hash").alias("_often"))
    removed = F.filter("lines", lambda x: F.array_contains(F.col("_often"), x["hash"]))
    judged = counts.join(by_host, "_host", "left").withColumn("_removed", F.coalesce(removed, F.filter("lines", lambda x: F.lit(False))))
    lost = _total(F.col("_removed.words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (lost <= max_removed * F.col("n_words"))).alias("kept"),
        F.array_distinct("_removed.hash").alias("removed_lines"),
    )


def clean(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents that ``judge`` keeps, without the lines that are frequent on their host.

    All columns stay, whatever their names; ``n_chars``, if there, is counted again.
    """
    # The caller's columns travel as one, so their names can't clash with those used here.
    rows = docs.select(F.struct(*all_columns(docs)).alias("_row"), F.col("text"), F.col(host).alias("_source"))
    kept = judge(rows, ["_row"], "_source", **limits).where("kept")
    lines = F.filter(F.split("_row.text", "\n"), lambda x: ~F.array_contains(F.col("removed_lines"), _line_hash(x)))
    text = F.when(F.size("removed_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col("_row.text"))
    return with_text(kept, docs, "_row", text)
