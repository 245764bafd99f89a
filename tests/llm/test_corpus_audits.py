"""Filter audits, texts for filling in the middle, and benchmark passages, each against brute force.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, filter_audit, infilling, queries

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "urn")]
ODD = [None, "", "\n", "\n\n\n", " \t\r\n\x0b\x0c ", "word", "x<P>y", "İé ☃\n" * 3, "two  spaces\r\n\n and\ttabs ", "a\n" * 4000, "é" * 70000, "a b" * 3000 + "\n"]
LINE = re.compile(r"[^\n]*\n|[^\n]+")


def prose(seed, n, width=7):
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + ("\n" if i % width == 0 else " ") for i in range(1, n + 1))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents that have odd rows, exact copies and passages of benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(3)
    items = [prose(1000 + i, n).strip() for i, n in enumerate([40, 25, 12, 10, 9, 3, 1, 30])] + [None, "", ".."]
    items.append(items[0])
    texts = ODD + [prose(i, draw.choice([5, 99, 100, 300, 2000])) for i in range(60)]
    for i in range(60):
        words, item = prose(2000 + i, 200).split(" "), draw.choice(items[:8]).split()
        start = draw.randrange(len(item))
        words[50:50] = [w.upper() if draw.random() < 0.2 else w for w in item[start : start + draw.choice([8, 10, 15, 40])]] * draw.choice([1, 3])
        texts.append(", ".join(words))
    texts += [" ".join(items[0].split() * 2), texts[20], texts[20], texts[70] + " #1", prose(5, 120).upper()]
    rows = [(i, t, draw.choice(["en", "de", None, ""]), "host", "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, marks string")
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, items, labels


def failed_filters(rows):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc_id] = {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }.items() if fails}
        seen.add(text)
    return out


def test_every_order_of_the_filters_equals_running_it(spark, tables):
    folder, rows, _, labels = tables
    failed, want = failed_filters(rows), {}
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    for part in {r[2] or "" for r in rows}:
        ids = {r[0] for r in rows if (r[2] or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                fails = {i for i in ids if name in failed[i]}
                removed = left & fails
                want[part, "".join(order), step] = [
                    len(left - fails), len(removed), len(fails - left), sum(failed[i] == {name} for i in ids),
                    len(removed & good), len(removed & toxic)]
                left -= fails
    shapley = {}
    for (part, order, step), counts in want.items():
        key = part, order[step - 1]
        shapley[key] = shapley.get(key, 0) + counts[1]
    got = queries.filter_interactions(spark, folder)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_cuts_equal_those_counted_line_by_line_and_texts_come_back(spark, tables):
    folder, rows, *_ = tables
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        lines = LINE.findall(text)
        h = [int(sha(f"7:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text):
            form, output, sizes = "plain", text, [None, None]
        elif h[3] % 100 < 50:
            form, output, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", [len(prefix), len(middle)]
        else:
            form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", [len(prefix), len(middle)]
        want[doc_id] = [len(lines), form, *sizes, sha(output), sha(text)]
    got = queries.infilling_texts(spark, folder)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r[0]: list(r[1:]) for r in got.collect()} == want


def test_rates_decide_the_forms(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\nthree").alias("text"))
    share = {r["form"]: r["count"] for r in infilling.fill_in_middle(docs, rate=40, suffix_first=25).groupBy("form").count().collect()}
    assert abs(share["plain"] - 1200) < 100 and abs(share["spm"] - 200) < 60 and abs(share["psm"] - 600) < 90


def passages(texts, items, window=10):
    """Hit words and items of each text, by looking at every window."""
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item_id, text in items:
        words = find(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    for text in texts:
        words, hit, found = find(text), set(), set()
        for size in range(1, window + 1):
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i : i + size])):
                    found |= ids
                    hit |= {*range(i, i + size)}
        yield len(words), len(hit), sorted(map(str, found))


def test_benchmark_passages_equal_a_search_for_every_window(spark, tables):
    folder, rows, items, _ = tables
    want = {}
    for (doc_id, *_), (n, hit, found) in zip(rows, passages([r[1] for r in rows], list(enumerate(items)))):
        want[doc_id] = [n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0]
    assert sum(x[4] for x in want.values()) > 30
    got = queries.benchmark_passages(spark, folder)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "near_items"]
    assert {r[0]: list(r[1:6]) for r in got.collect()} == want


def test_changed_passages_are_near_ones(spark):
    item = prose(77, 30).split()
    moved = item.copy()
    moved[8:10], moved[20:22] = moved[9:7:-1], moved[21:19:-1]
    moved[14], moved[3], moved[26] = "other", "other", "other"
    docs = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(moved)), (2, prose(78, 30))], "doc_id long, text string")
    items = spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string")
    got = {r["doc_id"]: r for r in decontamination.find_items(docs, items).collect()}
    assert [(got[i]["items"], got[i]["near_items"]) for i in range(3)] == [(["q1"], []), ([], ["q1"]), ([], [])]


def test_empty_tables_and_repeated_rows(spark, tables):
    folder, *_ = tables
    docs, items, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark", "labels"))
    none = docs.where("false")
    assert filter_audit.interactions(none, filter_audit.failing_ids(none), labels).count() == 0
    assert infilling.fill_in_middle(none).count() == 0
    assert decontamination.find_items(none, items).count() == 0
    assert {r["n_hit"] for r in decontamination.find_items(docs, items.where("false")).collect()} == {0}
    once, twice = (sorted(map(str, decontamination.find_items(x, items).collect())) for x in (docs, docs.union(docs)))
    assert twice == sorted([*once, *once])
    assert infilling.fill_in_middle(docs.union(docs)).count() == 2 * docs.count()
