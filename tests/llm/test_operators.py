"""The training-data operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    encoding, fixity, language, licenses, line_dedup, near_duplicates, neighbours, packing, quality, toxicity,
)
from tessera.llm.queries import tokenizer_file

WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("n", "rt", "s", "lm", "")]
ODD = [None, "", " \n\t\n ", "word", "two  spaces\r\n\n and\ttabs ", "don't 123 ☃☃ é İΣ x", "a " * 3000]


def prose(seed, n):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(WORDS) for _ in range(min(12, n - i))) for i in range(0, n, 12))


def documents(spark, texts, **columns):
    rows = [(i, t, "en", "host", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, content string")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [*ODD, prose(1, 300), prose(1, 300)])


def test_byte_bpe_equals_tiktoken_and_round_trips(odd):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding(
        "own", pat_str=encoding.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={t: i for i, t in enumerate(encoding.parse_ranks(ranks))})
    got = {r["doc_id"]: r for r in encoding.encode_and_decode(odd, ranks).collect()}
    for row in odd.collect():
        text = row["text"] or ""
        assert np.frombuffer(got[row["doc_id"]]["ids"], "<i4").tolist() == coder.encode_ordinary(text)
        assert bytes(got[row["doc_id"]]["decoded"]) == text.encode()


def test_packing_is_gapless_and_tight(odd):
    rows = packing.pack_documents(odd, tokenizer_file("word_bpe_49k.json").decode(), capacity=512).collect()
    assert {r["doc_id"] for r in rows} == set(range(9))
    used = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == used.get(row["sequence_id"], 0)
        used[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(used.values()) <= 512 and len(used) <= sum(used.values()) // 512 + 2


def test_packed_ids_are_those_of_the_tokenizer(spark):
    model = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    texts = [*ODD, "~ a~b ~~ c | d", "x\u00a0~ \u0301e e\u0301 ~", prose(60, 900), prose(61, 500) + " ~home " + prose(62, 500), "It's 12.5,a.b ,c"]
    want = {}
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(doc, n, at): zlib.crc32(ids[at : at + 512]) for n, at in enumerate(range(0, len(ids), 512))}
    rows = packing.pack_documents(documents(spark, texts), model, capacity=512).collect()
    assert {(r["doc_id"], r["piece"], r["start"]): r["ids_crc32"] for r in rows} == want


def test_plan_is_best_fit_decreasing():
    draw = random.Random(5)
    lengths = [draw.randint(1, 40) for _ in range(500)]
    gaps = []
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is None:
            gaps.append(40 - n)
        else:
            gaps[gaps.index(fit)] -= n
    plan = packing.plan_sequences({n: lengths.count(n) for n in set(lengths)}, 40)
    assert plan[:, 3].max() + 1 <= len(gaps)


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(2, 400).split(" ")
    near = base.copy()
    near[100] = near[300] = "changed"
    docs = documents(spark, [prose(3, 400), " ".join(base), " ".join(near), " ".join(base), None, "", prose(4, 60)])
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5, 6]


def test_near_copies_are_compared_however_few_of_their_samples_agree(spark):
    # Just above the threshold, with one band in common but only 16 of 30 samples.
    words = [f"w{x}" for x in np.random.default_rng(1347).integers(0, 10**6, 66)]
    docs = documents(spark, [" ".join(words[:60]), " ".join(words[:54] + words[60:])])
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()} == {0: 0, 1: 0}
    assert [r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()] == [0]


def test_near_copies_are_found_among_many_texts_that_are_almost_as_similar(spark):
    template = prose(700, 269).replace("\n", " ")
    texts = [f"{template} {prose(seed, 31)}" for seed in range(1000, 1600)]
    docs = documents(spark, [*texts, *(f"{text} end" for text in texts)])
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: i % 600 for i in range(1200)}


def test_no_near_copy_of_a_large_band_depends_on_the_leaders(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    monkeypatch.setattr(near_duplicates, "RARE", 1)
    template = prose(700, 269).replace("\n", " ")
    texts = [f"{template} {prose(seed, 31)}" for seed in range(1000, 1300)]
    docs = documents(spark, [*texts, *(f"{text} end" for text in texts)])
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: i % 300 for i in range(600)}


def test_one_of_each_near_copy_stays_whatever_the_leaders(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    monkeypatch.setattr(near_duplicates, "RARE", 1)
    template = prose(701, 269).replace("\n", " ")
    texts = [f"{template} {prose(seed, 31)}" for seed in range(2000, 2200)]
    kept = near_duplicates.without_near_duplicates(documents(spark, [*texts, *(f"{text} end" for text in texts)]))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(200))


def test_a_similar_line_is_found_behind_nearer_ones_that_only_seem_similar(spark, monkeypatch):
    words = [a + b for a in WORDS[:30] for b in WORDS[:20]]
    line, common = words[:300], words[300:]
    unlike = [line[: 43 * i] + line[43 * (i + 1) :] for i in range(6)]
    texts = [" ".join(common * 50), " ".join(line)]
    texts += [" ".join(kept + common[43 * i :][: 300 - len(kept)]) for i, kept in enumerate(unlike)]
    texts.append(" ".join(line[1:]))
    compared, all_pairs = [], line_dedup._all_pairs
    monkeypatch.setattr(line_dedup, "_all_pairs", lambda *a: compared.append(all_pairs(*a)) or compared[0])
    assert [tuple(r) for r in line_dedup.removed_lines(documents(spark, texts)).collect()] == [(8, [0])]
    assert compared and (8, 1) in {(r["later"]["doc_id"], r["earlier"]["doc_id"]) for r in compared[0].collect()}


def test_copies_of_a_line_in_different_tasks_are_not_compared_word_by_word(spark, monkeypatch):
    compared, line_words = [], line_dedup._line_words
    monkeypatch.setattr(line_dedup, "_line_words", lambda docs, lines, ranks: compared.append(lines.count()) or line_words(docs, lines, ranks))
    docs = documents(spark, [prose(9, 12)] * 8).repartition(8, "doc_id")
    assert sorted(tuple(r) for r in line_dedup.removed_lines(docs).collect()) == [(i, [0]) for i in range(1, 8)]
    assert compared == [0]


def test_line_removal_equals_brute_force(spark):
    draw = random.Random(6)
    lines = [prose(seed, draw.choice([1, 3, 12])) for seed in range(60)]
    for line in lines[:40]:
        words = line.split(" ")
        words[draw.randrange(len(words))] = draw.choice(WORDS)
        lines.append(" ".join(draw.sample(words, len(words))))
    texts = ["\n".join(draw.choices(lines, k=6)) for _ in range(40)] + ["", None]
    seen, want = [], set()
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = set(re.findall(r"\w+", line))
            if words:
                if any(len(words & other) >= 0.8 * len(words | other) for other in seen):
                    want.add((doc, number))
                seen.append(words)
    docs = documents(spark, texts)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns


def test_quality_counts_and_frequent_lines(spark, odd):
    counts = {r["doc_id"]: r for r in quality.judge(odd).collect()}
    assert [counts[i]["n_words"] for i in range(5)] == [0, 0, 0, 1, 4]
    assert counts[6]["n_repeat_words"] == 3000 and counts[6]["base_failed"] and not counts[6]["kept"]
    assert counts[7]["kept"] and counts[8]["kept"]
    notice = "all rights reserved by the made up host"
    docs = documents(spark, [f"{notice}\n{prose(seed, 60)}" for seed in range(30)] + [prose(99, 60)])
    cleaned = quality.clean(docs).collect()
    assert len(cleaned) == 31 and not any(notice in r["text"] for r in cleaned)


def test_lines_of_a_shared_template_are_frequent_and_those_of_exact_copies_are_not(spark):
    template = prose(100, 120)
    pages = [f"{template}\n{prose(seed, 6)}" for seed in range(200, 240)]
    docs = documents(spark, pages + [prose(101, 60)] * 40 + [prose(seed, 60) for seed in range(300, 320)])
    kept = {r["doc_id"] for r in quality.judge(docs).where("kept").collect()}
    assert kept == set(range(40, 100))


def test_every_occurrence_of_a_frequent_line_counts_as_lost(spark):
    short = [prose(seed, 5) for seed in range(400, 410)]
    own = [prose(seed, 3) for seed in range(410, 420)]
    # Each short line stands three times, always between other lines, so few windows repeat.
    order = [short[(i * step) % 10] for step in (1, 3, 7) for i in range(10)]
    mixed = "\n".join(f"{line}\n{own[i // 3]}" if i % 3 == 0 else line for i, line in enumerate(order))
    docs = documents(spark, [mixed] + ["\n".join([*short, prose(seed, 60)]) for seed in range(500, 530)])
    row = quality.judge(docs).where("doc_id = 0").first()
    assert not row["base_failed"] and len(row["removed_lines"]) == 10 and not row["kept"]


def test_language_is_found_and_texts_without_letters_are_not(spark):
    tokens = encoding.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = ["the house and the garden with a tree", "das haus und der garten mit einem baum"] * 20
    known = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    model = language.fit(known, tokens)
    asked = documents(spark, ["the tree and the house", "der baum und das haus", None, "12 !", "z" * 500])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(asked, model).collect()}
    assert (got[0], got[1], got[2], got[3]) == ("en", "de", "und", "und") and got[4] in ("en", "de")


def test_rare_languages_are_learned_and_copies_count_once(spark):
    tokens = encoding.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rare = ["das haus und der garten mit einem baum", "der baum steht im garten und das haus ist alt"]
    common = [f"the house and the garden with a tree {prose(seed, 4)}" for seed in range(600)]
    known = documents(spark, common + rare).withColumn("lang", F.when(F.col("text").isin(rare), "de").otherwise("en"))
    model = language.fit(known, tokens, max_documents=30)
    asked = documents(spark, ["der baum und das haus", "the tree and the house"])
    assert [r["lang_pred"] for r in language.identify(asked, model).orderBy("doc_id").collect()] == ["de", "en"]
    copied = language.fit(known.union(known.where("lang = 'de'")), tokens, max_documents=30)
    assert np.allclose(copied.probs, model.probs)


def test_forward_sums_all_segmentations():
    import pyarrow as pa

    table = language.PieceTable([b"ab", b"bc", b"abc"])
    words = language.letter_words(pa.array(["abc"]))
    probs = np.zeros((len(table.keys), 1))
    entry = {p: i for i, p in enumerate(table.pieces, 1)}
    for piece, p in ((b"a", 0.1), (b"b", 0.2), (b"c", 0.3), (b"ab", 0.05), (b"bc", 0.04), (b"abc", 0.01)):
        probs[entry[piece]] = p
    got = np.exp(language.word_log_probs(words, table, probs))[0, 0]
    assert got == pytest.approx(0.1 * 0.2 * 0.3 + 0.05 * 0.3 + 0.1 * 0.04 + 0.01)


def test_maximal_passages_match_the_recursive_definition():
    def passages(scores, start=0):
        """The best run first, then the same on both sides of it."""
        sums = [(sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, _, i, j = max(sums)
        return passages(scores[:i], start) + [(start + i, start + j)] + passages(scores[j:], start + j)

    draw = random.Random(8)
    for _ in range(100):
        scores = [draw.choice([-1, 1]) * draw.uniform(0.1, 5) for _ in range(12)]
        assert [r[:2] for r in toxicity.maximal_passages(np.array(scores))] == passages(scores)


def test_toxic_documents_score_higher(spark):
    texts = [prose(i, 80) + (" vilwort grubwort" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert min(got[i] for i in range(300, 400, 4)) > max(got[i] for i in range(300, 402) if i % 4 or i == 400)


def test_a_text_scores_the_same_after_any_other(spark):
    model = toxicity.ToxicityModel(np.repeat([[1.0], [99.0]], 1 << 19, axis=1), np.zeros((3, 1 << 16)))
    docs = documents(spark, ["vilwort", "vilwort", "vilwort vilwort"]).coalesce(1)
    rows = toxicity.score(docs, model).orderBy("doc_id").collect()
    assert rows[0]["score"] == rows[1]["score"] and [len(r["passages"]) for r in rows[:2]] == [1, 1]
    assert [p["end"] for p in rows[2]["passages"]] == [1]


def test_nearest_vectors_reach_the_stated_recall(spark):
    draw = np.random.default_rng(9)
    data = draw.normal(size=(3000, 16)).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=10)
    got = {(r["query_id"], r["vec_id"]) for r in found.collect()}
    exact = data.astype("f8") @ data.astype("f8").T
    np.fill_diagonal(exact, -np.inf)
    want = {(q, int(v)) for q in range(0, 3000, 50) for v in np.argsort(-exact[q])[:10]}
    assert len(got & want) >= 0.9 * len(want)


def test_licences_are_found_and_inherited(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/c/LICENSE", notice),
             ("a/b/c/d/y.txt", None), ("z.txt", ""), ("a/own.txt", f"text\n{notice}")]
    got = {r["path"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/x.txt": "MIT", "a/b/c/LICENSE": "Apache-2.0", "a/b/c/d/y.txt": "Apache-2.0",
                   "z.txt": None, "a/own.txt": "Apache-2.0"}


# Made-up source files with the notices that such files usually carry, wrapped as usual.
GPL_HEADER = """/*
 * made-up tool
 * Copyright (C) 2020 Some Body
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""
MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
import made_up
"""
APACHE_HEADER = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     http://www.apache.org/licenses/LICENSE-2.0
package made.up;
"""


def test_wrapped_headers_and_whole_licence_files_are_told_apart(spark):
    full = {r["license"]: r["passage"] for r in licenses.templates(spark).where("length(passage) > 600").collect()}
    assert len(full) == 11
    files = [(f"{name}/COPYING.txt", f"Copyright (c) 2020 Some Body\n\n{text}") for name, text in full.items()]
    want = {path: path.split("/")[0] for path, _ in files}
    headers = {"GPL-3.0": GPL_HEADER.format(3), "GPL-2.0": GPL_HEADER.format(2), "MPL-2.0": MPL_HEADER, "Apache-2.0": APACHE_HEADER}
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT"):
        headers[name] = "".join(f" * {line}\n" for line in full[name].splitlines()) + "code();\n" + prose(50, 300)
    for name, text in headers.items():
        files += [(f"MIT/src/{name}.c", text), (f"MIT/src/crlf-{name}.c", text.replace("\n", "\r\n")),
                  (f"MIT/src/in-prose-{name}.c", f"{prose(51, 50)}\n\n{text}\n{prose(52, 50)}")]
        want |= {path: name for path, _ in files[-3:]}
    files += [("GPL-3.0/src/deep/plain.c", "int x;"), ("GPL-3.0/src/talk.txt", "the licence of this tool was discussed\n" + prose(53, 90))]
    want |= {path: "GPL-3.0" for path, _ in files[-2:]}
    files += [("none/talk.txt", "she had no permission to copy it\n" + prose(54, 90)), (None, full["MIT"]), ("none/talk.txt", None)]
    want["none/talk.txt"] = None
    found = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == want and len(found) == len(want)


def test_no_files_have_no_licences(spark):
    assert licenses.file_licenses(spark.createDataFrame([], "path string, text string")).isEmpty()


def test_audit_finds_exactly_the_damage(spark):
    records = [(a, i * 1000, f"record {a} {i}") for a in range(3) for i in range(2000)]
    damaged = [r for r in records if r[:2] != (1, 5000)] + [(2, 77, "more")]
    damaged[10] = (*damaged[10][:2], "broken")
    schema = "archive long, offset long, record string"
    got = fixity.damaged_records(spark.createDataFrame(records, schema), spark.createDataFrame(damaged, schema))
    assert {tuple(r) for r in got.collect()} == {(1, 5000, "missing"), (2, 77, "extra"), (0, 10000, "changed")}


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_take_empty_and_odd_tables(spark, odd, stage):
    import corpus_pipeline

    _, function = corpus_pipeline.STAGES[stage]
    assert function(spark, odd.where("false"), "").count() == 0
    result = function(spark, odd, "")
    assert result.count() <= 9 and (stage == 4 or result.columns == odd.columns)


def test_sampling_finds_nearly_all_that_the_exact_mode_finds(spark):
    # A crowd of texts whose similarities to each other lie on both sides of the threshold.
    template, draw = prose(800, 150).split(), random.Random(12)
    texts = []
    for _ in range(500):
        words = template.copy()
        for at in draw.sample(range(150), draw.choice([0, 1, 2, 2, 3])):
            words[at] = f"w{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    linked = [
        {r["doc_id"] for r in near_duplicates.duplicate_classes(docs, exact=exact).where("doc_id <> class_id").collect()}
        for exact in (False, True)]
    sets = [{tuple(text.split()[i : i + 5]) for i in range(146)} for text in texts]
    plain = {i for i in range(500) for j in range(i) if len(sets[i] & sets[j]) >= 0.85 * len(sets[i] | sets[j])}
    assert plain <= linked[1] and len(linked[0] & linked[1]) >= 0.9 * len(linked[1]) and 50 < len(plain) < 490


def test_a_text_of_millions_of_lines_keeps_its_line_numbers(spark):
    docs = spark.sql("SELECT 0L AS doc_id, concat(repeat('\n', 4300000), 'one two three\nfour\none three two') AS text")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(0, 4300002)]


def test_lines_of_frequent_words_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 8)
    test_line_removal_equals_brute_force(spark)


def test_unlearned_scripts_marks_and_very_long_texts_keep_a_language(spark, monkeypatch):
    tokens = encoding.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = ["the house and the garden with a tree", "das haus und der garten mit einem baum"] * 20
    known = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    model = language.fit(known, tokens)
    foreign, marks = "the tree and the house " + "გამარჯობა" * 9, "❤️ 123"
    long = " ".join(f"the{i:x}" for i in range(300_000)).translate(str.maketrans("0123456789", "ghijklmnop")) + " the tree and the house"
    asked = documents(spark, [foreign, marks, long])
    monkeypatch.setattr(language, "WORDS_AT_ONCE", 1000)
    got = [(r["lang_pred"], r["score"]) for r in language.identify(asked, model).orderBy("doc_id").collect()]
    assert [x for x, _ in got] == ["en", "und", "en"] and all(0 <= score <= 1 for _, score in got)


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_columns_of_any_name(spark, odd, stage):
    import corpus_pipeline

    names = ["n_words", "lines", "kept", "removed_lines", "_row", "_text", "_host", "node", "size", "number", "removed", "score", "lang_pred", "length", "a.b"]
    docs = odd.select("*", *(F.lit(name).alias(name) for name in names))
    result = corpus_pipeline.STAGES[stage][1](spark, docs, "")
    assert result.count() > 0
    if stage < 4:
        assert result.columns == docs.columns and {r["kept"] for r in result.collect()} == {"kept"}
