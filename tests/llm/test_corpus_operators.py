"""Corpus operators against brute force and round trips."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentforge.llm import (components, decontamination, license_scan, line_dedup, packing, sharding, simhash_dedup)


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randint(0, vocabulary)}" for _ in range(n))


# ----- benchmark decontamination -----

def test_contamination_equals_a_search_of_every_window(spark, documents, odd_documents):
    rng = random.Random(1)
    texts = [sentence(rng, 60, 30) for _ in range(40)] + [None, "", "W1 w2"]
    items = [("i10", texts[3][40:120].upper()), ("i9", "w1, W2!"), ("i2", sentence(rng, 12)), ("i10", texts[5]), ("i3", None)]
    found = decontamination.contamination(spark, documents(texts), spark.createDataFrame(items, "item_id string, text string"),
                                          window=6).collect()
    words = [decontamination.index_words((t or "").encode()) for t in texts]
    for row in found:
        doc, hit, names = words[row["doc_id"]], set(), set()
        for name, text in items:
            item = decontamination.index_words((text or "").encode())
            for i in range(max(1, len(item) - 5) if item else 0):
                window = item[i:i + 6]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(doc), len(hit), sorted(names))
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.contamination(spark, odd_documents, none).where("n_hit = 0").count() == 11


def test_words_near_each_other(spark, documents):
    index = decontamination.build_index(documents(["a x x b", "b x x x x a", "a", "b a"]))
    found = decontamination.search(index, [("near", [b"a", b"b"])], within=3)
    assert sorted(r["id"] for r in found.collect()) == [0, 3]


def test_passages_with_changed_words_are_near(spark, documents):
    item = [f"t{i}" for i in range(40)]
    replaced = ["new" if i % 10 == 4 else w for i, w in enumerate(item)]
    added, left_out = [*item[:14], "new", *item[14:20]], [w for i, w in enumerate(item[:20]) if i != 13]
    twice = ["new" if i % 10 in (2, 6) else w for i, w in enumerate(item)]
    texts = [" ".join(["before", *words, "after"]) for words in (replaced, added[10:], left_out[10:], twice, item[::-1], item)]
    texts += [" ".join(item[10:15]), " ".join(item[15:20]), "x y", "y", None]
    items = spark.createDataFrame([("long", " ".join(item)), ("short", "x y"), ("none", None)], "item_id string, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"])
             for r in decontamination.contamination(spark, documents(texts), items, within=1).collect()}
    near = {0: ["long"], 1: ["long"], 2: ["long"], 5: ["long"], 8: ["short"]}
    exact = {5: ["long"], 8: ["short"]}
    assert found == {i: (exact.get(i, []), near.get(i, [])) for i in range(len(texts))}
    assert decontamination.contamination(spark, documents(texts), items.limit(0), within=1).where("size(near_items) = 0").count() == 11


# ----- packing -----

def test_packed_pieces_restore_every_document(spark, odd_documents, documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(2)
    docs = odd_documents.union(documents([". ".join(sentence(rng, 9) for _ in range(20)) for _ in range(30)])
                               .withColumn("doc_id", F.col("doc_id") + 100))
    pieces = packing.pack_documents(docs, ranks, width=256).toPandas()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoding = packing.ByteTokenizer(ranks).encoding
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["tokens"]), "<u4")
        assert ids[-1] == 0 and encoding.decode(ids[:-1].tolist()) == texts[doc_id]
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 256
    assert set(pieces["doc_id"]) == set(texts)


def test_added_tokens_have_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    ours = packing.ByteTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made up for the test: texts that spell the end-of-text mark.
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a<|endoftext|", "it's  x <|endoftext|>y", ""):
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ours.ids("<|endoftext|>"), "<u4").tolist() == [50256]


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(3)
    width, fee = 16, 2.0
    for _ in range(40):
        cuts = np.concatenate([[0], rng.integers(1, 6, 14).cumsum()])
        penalty = rng.integers(0, 5, len(cuts)).astype(float)
        least_width = 1 << max(0, width.bit_length() - 5)

        def cost(a, b):
            size = int(cuts[b] - cuts[a])
            exact = size >= least_width and size & (size - 1) == 0
            return np.inf if size > width else (0 if exact else width - size) + penalty[b] + fee

        best = [0.0]
        for j in range(1, len(cuts)):
            best.append(min(best[i] + cost(i, j) for i in range(j)))
        chain = [0, *np.searchsorted(cuts, packing.best_cuts(cuts, penalty, width, fee))]
        assert sum(cost(a, b) for a, b in zip(chain, chain[1:])) == pytest.approx(best[-1])


# ----- sharding -----

def test_shards_have_gapless_slots_and_grow_into_themselves(spark):
    docs = spark.range(6000).select(F.when(F.col("id") > 20, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    placed = sharding.assign_shards(docs, sharding.grid(24)).cache()
    for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect():
        assert r["n"] == r["m"] + 1 == r["d"]
    for n in (24, 27):
        now, then = (sharding.shard_of(F.col("doc_id").cast("string"), sharding.grid(k)) for k in (n, n + 1))
        moved = docs.select(now.alias("a"), then.alias("b")).where("a <> b")
        assert {r["b"] for r in moved.collect()} == {n}


def test_a_changed_weight_moves_documents_only_into_its_region(spark):
    before = [sharding.Shard(f"r{i // 4}", f"k{i // 2}", i) for i in range(8)]
    after = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in before]
    key = F.col("id").cast("string")
    moved = spark.range(4000).select(sharding.shard_of(key, before).alias("a"), sharding.shard_of(key, after).alias("b")).where("a <> b")
    assert moved.count() > 0 and moved.where("b < 4").count() == 0


# ----- line dedup and licences -----

def test_boilerplate_is_relative_to_the_site(spark):
    pages = [(i, "a", f"menu\npage {i} of a\n menu ") for i in range(30)] + [(90 + i, "b", f"page {i} of b\nmenu") for i in range(3)]
    pages += [(50, None, "menu"), (51, "a", None), (52, "a", "menu"), *((60 + i, "a", "copied text") for i in range(40))]
    df = spark.createDataFrame(pages, "page_id long, site string, text string")
    got = {r["page_id"]: r["text"] for r in line_dedup.drop_boilerplate(df, "site", max_share=0.5, keep_repeats=True).collect()}
    want = {i: f"page {i} of a" if i < 30 else t for i, _, t in pages}
    assert got == want


def test_one_share_decides_for_sites_of_every_size(spark):
    pages = [(f"{n} pages", f"own {i}\n" + ("menu" if i < max(3, n // 8) else f"other {i}")) for n in (2, 8, 24, 240) for i in range(n)]
    df = spark.createDataFrame(pages, "site string, text string")
    out = line_dedup.drop_boilerplate(df, "site", dropped_col="n").groupBy("site").agg(F.sum("n")).collect()
    assert dict(map(tuple, out)) == {"2 pages": 0, "8 pages": 3, "24 pages": 3, "240 pages": 30}


def test_pages_of_boilerplate_alone_become_empty(spark):
    pages = [(i, "a", f"menu\npage {i}") for i in range(5)] + [(5, "a", "menu\nmenu"), (6, "a", None), (7, "a", "")]
    df = spark.createDataFrame(pages, "page_id long, site string, text string")
    got = {r["page_id"]: (r["text"], r["n"]) for r in line_dedup.drop_boilerplate(df, "site", dropped_col="n").collect()}
    assert got == {**{i: (f"page {i}", 1) for i in range(5)}, 5: ("", 2), 6: (None, 0), 7: ("", 0)}


def test_near_copies_of_a_page_are_no_boilerplate(spark):
    rng = random.Random(11)
    article, news = [sentence(rng, 12) for _ in range(10)], [sentence(rng, 40) for _ in range(3)]
    texts = ["menu\n" + "\n".join(sentence(rng, 12) for _ in range(5)) for _ in range(160)]
    for i in range(40):
        lines, words = list(article), "\n".join(news).split(" ")
        lines[i % 10] = sentence(rng, 12)
        words[rng.choice([3, 50, 100])] = f"changed{i}"
        texts += ["\n".join(lines), " ".join(words)]
    df = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "page_id long, site string, text string")
    got = {r["page_id"]: r["text"] for r in line_dedup.drop_boilerplate(df, "site", merge_near_copies=True).collect()}
    assert got == {i: t.removeprefix("menu\n") for i, t in enumerate(texts)}


def test_licences_are_stated_or_inherited(spark):
    files = [("x/LICENSE", "Apache License, Version 2.0\nlicensed under the Apache License, version 2.0"), ("x/a.py", "code"),
             ("x/y/b.py", "prose\nReleased under the MIT licence. Released under the MIT License"), ("x/y/z/c.py", None),
             ("x/y/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("w/d.py", "the license"), (None, "q")]
    df = spark.createDataFrame([(i, *f) for i, f in enumerate(files)], "id long, path string, text string")
    out = license_scan.scan_licenses(spark, df, F.col("path"), F.col("text"), "id").collect()
    assert {r["id"]: r["license"] for r in out} == {0: "Apache-2.0", 1: "Apache-2.0", 2: "MIT", 3: "GPL-3.0", 4: "GPL-3.0", 5: None, 6: None}


def test_licences_are_found_beside_other_text(spark):
    texts = {
        "Copyright (c) 2024 A. Writer. All rights reserved. Released under the MIT License.": "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction": "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance': "Apache-2.0",
        "Our work, as ever: This work is licensed under the GNU Affero General Public License, version 3, and so on": "AGPL-3.0",
        "MIT License": "MIT", "# SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "a licence to roam, and a version of this work": None}
    files = [(i, f"d{i}/a", t) for i, t in enumerate([*texts, *(f"plain text {i}" for i in range(40))])]
    df = spark.createDataFrame(files, "id long, path string, text string")
    out = license_scan.scan_licenses(spark, df, F.col("path"), F.col("text"), "id").where(f"id < {len(texts)}").collect()
    assert {r["id"]: r["license"] for r in out} == dict(enumerate(texts.values()))


# ----- near duplicates -----

def test_all_near_fingerprints_are_found(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 60, dtype=np.int64)
    values = {int(v) for v in base}
    for v in base:
        for bits in (1, 2, 3, 4):
            flips = rng.choice(64, bits, replace=False)
            values.add(int(np.int64(v) ^ np.bitwise_xor.reduce(np.left_shift(np.uint64(1), flips.astype(np.uint64))).view(np.int64)))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in simhash_dedup.near_fingerprints(df).distinct().collect()}
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert got == want


def test_groups_of_near_duplicates(spark, documents, odd_documents):
    rng = random.Random(7)
    texts = [sentence(rng, 900) for _ in range(4)]
    texts += [texts[0].upper(), texts[1], texts[2] + " end"]
    groups = simhash_dedup.near_duplicate_groups(spark, documents(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0, 5: 1, 6: 2}
    odd = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in
           simhash_dedup.near_duplicate_groups(spark, odd_documents).collect()}
    assert odd[0] == odd[1] == odd[2] == (0, 0) and odd[3] == odd[4] and len(odd) == 11


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, k) for k in range(100, 150)] + [(7, 7), (None, 3), (501, 500), (500, 501)]
    roots = components.connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()
    assert Counter(r["root"] for r in roots) == {0: 60, 100: 50, 500: 1}


def test_joins_of_all_documents_bypass_the_driver(spark, documents):
    links = spark.range(9).selectExpr("id + 1 AS a", "id AS b")
    for joined in (simhash_dedup.near_fingerprints(spark.range(9).toDF("fingerprint")), components.large_star(links),
                   components.small_star(links), simhash_dedup.near_duplicate_groups(spark, documents(["a b c d", "a b c"]))):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
