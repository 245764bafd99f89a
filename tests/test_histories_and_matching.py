"""Refund matching, purchase sequences, description histories and closed baskets against plain simulations."""

import random
from collections import deque
from itertools import product

import pytest

from tessera.operators.history import ValueHistory
from tessera.operators.matching import first_in_first_out
from tessera.operators.sequences import frequent_sequences
from tessera.plans import customers
from tessera.sources.retail import RETAIL_SCHEMA
from tessera.streaming import closing


def test_refunds_take_the_oldest_units_that_are_left(spark):
    # Made-up moves: 40 keys with random purchases and refunds.
    draw = random.Random(1)
    moves, want = [], []
    for key in range(40):
        left = deque()
        for at in range(draw.randint(1, 30)):
            units, name = draw.randint(1, 9), f"i{at}"
            if draw.random() < 0.6:
                moves.append((key, at, name, units, 0))
                left.append([name, units])
                continue
            moves.append((key, at, name, 0, units))
            while units and left:
                taken = min(units, left[0][1])
                want.append((key, name, left[0][0], taken))
                units, left[0][1] = units - taken, left[0][1] - taken
                if not left[0][1]:
                    left.popleft()
            if units:
                want.append((key, name, None, units))
    frame = spark.createDataFrame(moves, "key int, at int, name string, bought long, returned long")
    got = first_in_first_out(frame, ["key"], ["at"], "bought", "returned", "name")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_sequences_equal_trying_all_of_them(spark):
    # Made-up purchases of 12 customers; several items can share a time.
    draw = random.Random(2)
    events = {(c, draw.choice("abcd"), draw.randint(1, 6)) for c in range(12) for _ in range(7)}

    def follows(customer, sequence):
        end = 0
        for item in sequence:
            end = min((at for c, i, at in events if c == customer and i == item and at > end), default=None)
            if end is None:
                return False
        return True

    want = {}
    for size in range(2, 7):
        for sequence in product("abcd", repeat=size):
            n = sum(follows(c, sequence) for c in range(12))
            if n >= 4:
                want[sequence] = n
    frame = spark.createDataFrame([*events, *list(events)[:5]], "customer int, item string, at int")
    got = {tuple(r["sequence"]): r["n_customers"] for r in frequent_sequences(frame, 1 / 3).collect()}
    assert got == want and max(map(len, want)) > 2
    assert frequent_sequences(frame.where("false"), 0.2).isEmpty()


def test_late_rows_split_and_join_spells_whatever_the_batches(spark, scratch_dir):
    draw = random.Random(3)
    rows = [(draw.choice("pq"), draw.randint(1, 25), draw.choice(["old", "new"])) for _ in range(60)]
    seen = {}
    for code, at, text in rows:
        seen[code, at] = max(text, seen.get((code, at), ""))
    want, last = [], {}
    for (code, at), text in sorted(seen.items()):
        if last.get(code, [None] * 4)[3] != text:
            if code in last:
                last[code][2] = at
            last[code] = [code, at, None, text]
            want.append(last[code])
    for name, step in (("one", 60), ("many", 13)):
        history = ValueHistory(f"{scratch_dir}/{name}", "code", "at", "text")
        for i in range(0, 60, step):
            batch = spark.createDataFrame(rows[i:i + step], "code string, at int, text string")
            assert history.merge(batch, str(i)) and not history.merge(batch, str(i))
        assert sorted([list(r) for r in history.read(spark).collect()]) == sorted(want, key=lambda r: r[:2])


def test_closed_baskets_are_written_once_and_late_lines_reported(spark, scratch_dir):
    # Made-up shop lines, one list per file, given as invoice, code and hour of the month.
    files = [
        [("1", "B", 0), ("1", "A", 5), ("2", "C", 6), ("3", "X", 6)],
        [("1", "C", 20), ("4", "D", 40), ("3", "Y", 30)],
        [("2", "E", 8), ("1", "D", 21), ("5", "F", 100)],
        [("5", "G", 99), ("1", "A", 44), ("6", "H", 200)],
    ]
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "checkpoint"))
    for i, lines in enumerate(files):
        rows = [(n, code, None, 1, f"1/{1 + hour // 24}/2022 {hour % 24}:00", 1.0, 1, "x") for n, code, hour in lines]
        spark.createDataFrame(rows, RETAIL_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        closing.stream_closed_invoices(spark, source, out, checkpoint)
    baskets = [(r["invoice_no"], (r["first_ts"].day - 1) * 24 + r["first_ts"].hour, "".join(r["items"]))
               for r in closing.read_closed_invoices(spark, out).collect()]
    assert sorted(baskets) == [("1", 0, "ABCD"), ("2", 6, "C"), ("3", 6, "X"), ("3", 30, "Y"), ("4", 40, "D"), ("5", 99, "FG")]
    late = {(r["invoice_no"], r["items"][0]) for r in closing.read_closed_invoices(spark, out, late=True).collect()}
    assert late == {("2", "E"), ("1", "A")}


def test_no_line_of_the_first_batch_is_late_whatever_its_year(spark, scratch_dir):
    rows = [(str(n), "A", None, 1, f"1/{1 + n % 9}/1969 8:00", 1.0, 1, "x") for n in range(900)]
    spark.createDataFrame(rows, RETAIL_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in")
    closing.stream_closed_invoices(spark, *(f"{scratch_dir}/{name}" for name in ("in", "out", "checkpoint")))
    assert closing.read_closed_invoices(spark, f"{scratch_dir}/out").count() == 800
    assert closing.read_closed_invoices(spark, f"{scratch_dir}/out", late=True).isEmpty()


def test_purchases_without_a_refund_are_left_out_before_they_are_put_in_order(spark, scratch_dir):
    # Made-up shop lines: only code A is returned.
    lines = [("1", "A", 5), ("2", "A", -2), ("3", "B", 4), ("4", "C", 1)]
    rows = [(n, code, None, units, f"1/{n}/2022 8:00", 1.0, 1, "x") for n, code, units in lines]
    spark.createDataFrame(rows, RETAIL_SCHEMA).write.parquet(f"{scratch_dir}/retail_lines.parquet")
    matched = customers.refund_matching(spark, scratch_dir)
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan[plan.index("Window"):]
    assert [tuple(r) for r in matched.collect()] == [(1, "A", "2", "1", 2)]


@pytest.mark.parametrize("shown,late", [(50, []), (110, [(30, "b")]), (130, [(30, "b")])])
def test_lines_after_the_closing_time_are_late_even_if_their_own_day_is_not_over(shown, late):
    baskets = closing.OpenBaskets(0, [(0, 10, {"a"})], 100)
    closed = baskets.close(shown)
    assert closed == ([] if shown < 110 else [(0, {"a"})])
    assert baskets.add([(30, "b")], shown) == late
