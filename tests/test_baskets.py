"""Baskets, FP-growth itemsets and rules against brute force on tiny inputs."""

import itertools
import math

from tessera.operators import baskets as B


def _retail(spark, rows):
    return spark.createDataFrame(rows, "invoice_no string, stock_code string, description string")


def _brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            freq = sum(1 for b in baskets if set(combo) <= b)
            if freq >= need:
                out[combo] = freq
                found = True
        if not found:
            break
    return out


# Made-up invoice lines: repeated codes, two descriptions for one code, a code
# without any, NULL keys, a cancellation and a lower-case code.
ROWS = [
    ("1", "A", "APPLE"), ("1", "B", "BAG"), ("1", "B", "BAG"), ("1", "C", None),
    ("2", "A", "apple"), ("2", "B", "BAG "), ("3", "A", "APPLE"), ("3", "C", None),
    ("4", "B", "BAG"), ("C5", "A", "APPLE"), ("C5", "B", "BAG"), ("C5", "C", None),
    ("6", "D", "DOLL"), (None, "A", "APPLE"), ("7", None, "X"), ("8", "a", "lower code"),
]


def test_baskets_are_distinct_sorted_codes(spark):
    got = {r["invoice_no"]: (r["items"], r["n_items"]) for r in B.invoice_baskets(_retail(spark, ROWS)).collect()}
    assert got["1"] == (["A", "B", "C"], 3)
    assert got["8"] == (["a"], 1)
    assert "7" not in got and None not in got
    assert len(got) == 7


def test_itemsets_match_brute_force(spark):
    lines = _retail(spark, ROWS)
    baskets = B.invoice_baskets(lines)
    local = [set(r["items"]) for r in baskets.collect()]
    for support in [0.2, 0.3, 3 / 7]:
        model = B.fit_itemsets(baskets, min_support=support)
        got = {tuple(r["items"]): r["freq"] for r in B.frequent_itemsets(model).collect()}
        assert got == _brute_itemsets(local, support)


def test_rules_confidence_and_labels(spark):
    lines = _retail(spark, ROWS)
    model = B.fit_itemsets(B.invoice_baskets(lines), min_support=0.2)
    sets = {tuple(r["items"]): r["freq"] for r in B.frequent_itemsets(model).collect()}
    rules = B.label_rules(B.association_rules(B.frequent_itemsets(model)), B.code_labels(lines)).collect()
    assert rules
    for r in rules:
        whole = tuple(sorted(r["antecedent"] + [r["consequent"]]))
        assert abs(r["confidence"] - sets[whole] / sets[tuple(r["antecedent"])]) < 1e-12
        labels = {"A": "apple", "B": "BAG ", "C": "C"}
        assert r["antecedent_labels"] == [labels[c] for c in r["antecedent"]]
        assert r["consequent_label"] == labels[r["consequent"]]


def test_code_labels_take_the_greatest_description(spark):
    got = {r["stock_code"]: (r["label"], r["n_descriptions"]) for r in B.code_labels(_retail(spark, ROWS)).collect()}
    assert got["A"] == ("apple", 2) and got["B"] == ("BAG ", 2)
    assert "C" not in got


def test_rule_order_is_confidence_then_antecedent_then_consequent(spark):
    df = spark.createDataFrame(
        [(["B"], "A", 0.5), (["A", "C"], "B", 0.5), (["A"], "C", 0.5), (["A"], "B", 0.5), (["Z"], "A", 0.9)],
        "antecedent array<string>, consequent string, confidence double",
    )
    got = [(r["antecedent"], r["consequent"]) for r in df.orderBy(*B.rule_order()).collect()]
    assert got == [(["Z"], "A"), (["A"], "B"), (["A"], "C"), (["A", "C"], "B"), (["B"], "A")]


def test_sample_share_is_the_same_at_every_size(spark, sf_small, sf_mid):
    from tessera.plans.retail import SAMPLE_FRACTION, sampled_frequent_itemsets

    for tables in (sf_small, sf_mid):
        row = sampled_frequent_itemsets(spark, tables).orderBy("items").first()
        assert row["freq_est"] == round(row["sample_freq"] / SAMPLE_FRACTION)


def test_suggestions_match_brute_force(spark):
    baskets = B.invoice_baskets(_retail(spark, ROWS))
    itemsets = B.frequent_itemsets(B.fit_itemsets(baskets, min_support=0.2))
    rules = B.association_rules(itemsets)
    want = {}
    for basket in baskets.collect():
        for r in rules.collect():
            if set(r["antecedent"]) <= set(basket["items"]) and r["consequent"] not in basket["items"]:
                key = basket["invoice_no"], r["consequent"]
                want[key] = max(want.get(key, 0), r["confidence"])
    got = B.suggestions(baskets, itemsets, rules, 10).collect()
    assert {(r["invoice_no"], r["stock_code"]): r["confidence"] for r in got} == want and want
    best = B.suggestions(baskets, itemsets, rules, 1).collect()
    for r in best:
        assert (-r["confidence"], r["stock_code"]) == min((-c, code) for (n, code), c in want.items() if n == r["invoice_no"])


def test_suggestions_do_not_carry_the_codes_of_their_basket(spark):
    baskets = spark.createDataFrame([("1", ["A"]), ("2", ["A"]), ("3", ["A", "B"])], "invoice_no string, items array<string>")
    itemsets = spark.createDataFrame([(["A"], 3), (["B"], 1), (["A", "B"], 1)], "items array<string>, freq long")
    found = B.suggestions(baskets, itemsets, B.association_rules(itemsets), 5)
    assert sorted(map(tuple, found.collect())) == [("1", "B", 1 / 3, 1), ("2", "B", 1 / 3, 1)]
    ranking = next(x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in x and "row_number" in x)
    assert "_items" not in ranking
