"""How text filters overlap: what each removes in every order in which they can run.

Each filter has a table of the ids that fail it.  Left-semi and left-anti joins
with these tables split the documents into those that fail and those that pass.
What a run of filters leaves does not depend on their order, so one split per
filter is enough: the sizes of the resulting groups add up to the survivors,
removals, redundancies and label losses of every prefix of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import filled, offsets_of, text_slices
from tessera.llm.tables import stored

#: Marks of documents with a good or a toxic label; filters have upper-case letters.
GOOD, TOXIC = "g", "t"
_UPPER, _SYMBOL = np.zeros(256, np.int64), np.zeros(256, np.int64)
_UPPER[65:91] = 1
_SYMBOL[list(b"#$%&*|")] = 1


def _per_text(flags: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of bytes of each text that ``flags`` marks."""
    return np.diff(offsets_of(flags[data])[ends])


def text_failures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Which texts fail the four filters that look at one text alone, by the filter's letter.

    A: under 100 words.  B: fewer distinct words than 80% of the words.  C: more
    than 10% of the characters are A to Z.  D: has one of ``#$%&*|``.  Words are
    runs of anything but ASCII white space.
    """
    texts = filled(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split)
    real = pc.not_equal(words, "")
    owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))[np.asarray(real)]
    codes = words.filter(real).dictionary_encode().indices.to_numpy()
    n_words = np.bincount(owner, minlength=len(texts))
    distinct = np.bincount(np.unique(owner << 32 | codes) >> 32, minlength=len(texts))
    n_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return {
        "A": n_words < 100,
        "B": 100 * distinct < 80 * n_words,
        "C": 100 * _per_text(_UPPER, data, ends) > 10 * n_chars,
        "D": _per_text(_SYMBOL, data, ends) > 0,
    }


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """A stored table of the ``doc_id`` that fail each filter: those of ``text_failures``, and E.

    E fails every text that a smaller ``doc_id`` has too.  Null texts are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                failed = text_failures(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), *map(pa.array, failed.values())], ["doc_id", "digest", *failed])

    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    checked = stored(texts.mapInArrow(run, "doc_id long, digest binary, A boolean, B boolean, C boolean, D boolean"), "text-checks")
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failed = {name: checked.where(name).select("doc_id") for name in "ABCD"}
    failed["E"] = checked.select("doc_id").join(firsts, "doc_id", "left_anti")
    return {name: stored(ids, f"fails-{name}") for name, ids in failed.items()}


def _mark(rows: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """Add ``mark`` to the ``marks`` of the rows whose ``doc_id`` is among ``ids``."""
    found = rows.join(ids, "doc_id", "left_semi").withColumn("marks", F.concat("marks", F.lit(mark)))
    return stored(found.unionByName(rows.join(ids, "doc_id", "left_anti")), f"marked-{mark}")


def interactions(docs: DataFrame, failing: dict[str, DataFrame], labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per value of ``part``, order of the filters and step, with document counts.

    ``failing`` maps each filter's upper-case letter to the ids that fail it.
    ``kept`` documents are left after the step and ``removed`` ones go there;
    ``redundant`` ones fail the step's filter but went earlier; ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are removed documents
    with the label ``quality`` or ``toxic`` 1.  ``shapley`` is what the step's
    filter removes, summed over all orders.

    A null part counts as the empty string.  Rows without a ``doc_id`` are left
    out, rows that share one fail together, and an empty table gives no rows.
    The result has ``n!`` orders for ``n`` filters, so keep them few.
    """
    rows = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.lit("").alias("marks"))
    labelled = {GOOD: labels.where("quality = 1").select("doc_id"), TOXIC: labels.where("toxic = 1").select("doc_id")}
    for mark, ids in (failing | labelled).items():
        rows = _mark(rows, ids, mark)
    groups = rows.groupBy("part", "marks").agg(F.count(F.lit(1)).alias("n"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(failing)))
    steps = groups.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))))
    steps = steps.select(
        "*", F.expr("substring(filter_order, step, 1)").alias("filter"), F.expr("substring(filter_order, 1, step - 1)").alias("before"))
    reached = F.expr("translate(before, marks, '') = before")
    fails = F.col("marks").contains(F.col("filter"))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.translate("marks", GOOD + TOXIC, "") == F.col("filter")).alias("unique_fails"),
        total(reached & fails & F.col("marks").contains(GOOD)).alias("good_lost"),
        total(reached & fails & F.col("marks").contains(TOXIC)).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return counted.withColumn("shapley", shapley).drop("filter")
