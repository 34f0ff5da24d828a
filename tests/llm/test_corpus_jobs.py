"""Corpus jobs and pipeline stages over small tables that the tests write."""

import hashlib
import random
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rentforge.llm import jobs, line_dedup

ITEM = "which of the seven lakes lies highest above the level of the sea in spring"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeinorstlm") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Documents with copies, nulls and passages of a benchmark item; every fifth one is rude (made up)."""
    rng, rows = random.Random(12), []
    for i in range(120):
        text = prose(rng, rng.randint(60, 120))
        if i % 5 == 0:
            text += " grubblefink"
        if i % 7 == 0:
            text = text.replace(" ", " ## ")
        if i % 11 == 0:
            text += " " + ITEM.upper()
        rows.append((i, text, ["xa", "xb"][i % 2], f"site{i % 3}"))
    rows += [(200, rows[1][1], "xa", "site1"), (201, None, None, None), (202, "", "xa", "site1"), (203, "one", "xb", "site2")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 7 != 0), int(i % 5 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("lakes", ITEM), ("short", "grubblefink"), ("empty", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r[1] for r in rows}


def test_contamination_job(spark, base):
    folder, texts = base
    item = ITEM.split()
    windows = {"lakes": [item[i:i + 10] for i in range(len(item) - 9)], "short": [["grubblefink"]]}
    for r in jobs.benchmark_contamination(spark, folder).collect():
        words = (texts[r["doc_id"]] or "").lower().replace("#", " ").split()
        hit, items = set(), set()
        for name, own in windows.items():
            for w in own:
                for at in range(len(words) - len(w) + 1):
                    if words[at:at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        items.add(name)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), len(hit), len(items), bool(hit))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_near_duplicate_job(spark, base):
    folder, texts = base
    prints = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        changed = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if changed == group:
            break
        group = changed
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicates(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert group[200] == 1


def test_models_hold_out_the_same_ids_and_score_every_row(spark, base):
    folder, texts = base
    for job, modulus, remainder in ((jobs.toxicity_scores, 5, 0), (jobs.languages, 5, 0), (jobs.quality_scores, 3, 1)):
        rows = job(spark, folder).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(texts)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % modulus == remainder) for r in rows)
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_placement_and_rules_cover_every_row(spark, base):
    folder, texts = base
    placed = {r["doc_id"]: r for r in jobs.shard_placement(spark, folder).collect()}
    assert {i: r["size"] for i, r in placed.items()} == {i: len((t or "").encode()) + 8 for i, t in texts.items()}
    assert all(r["grown_shard"] in (r["shard"], 24) for r in placed.values())
    verdicts = {r["doc_id"]: r for r in jobs.quality_verdicts(spark, folder).collect()}
    assert {i: r["n_words"] for i, r in verdicts.items()} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r["base_failed"] and not r["kept"] for r in verdicts.values() if r["n_words"] < 50)


def test_one_row_of_repeated_and_missing_ids_stays(spark, base):
    text = prose(random.Random(3), 80)
    rows = [(1, text), (1, text), (None, text), (2, text), (None, "another text altogether"), (None, ITEM), (5, None)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, _row string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, base[0])
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, [r for r in docs.collect() if r["text"] != text or r["doc_id"] == 1][1:]))
    clean = corpus_pipeline.drop_contaminated(spark, docs, base[0])
    assert clean.count() == 6 and clean.where(F.col("text") == ITEM).count() == 0
    none = docs.limit(0)
    assert corpus_pipeline.drop_near_duplicates(spark, none, base[0]).count() == 0
    assert corpus_pipeline.drop_contaminated(spark, none, base[0]).count() == 0


def test_pipeline_stages_in_turn(spark, base):
    folder, texts = base
    docs = jobs.table(spark, folder, "documents")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert not {r["doc_id"] for r in good.collect()} & {i for i in range(120) if i % 7 == 0}
    assert corpus_pipeline.drop_site_boilerplate(spark, good, folder).columns == docs.columns
    packed = corpus_pipeline.pack(spark, good, folder)
    assert packed.select("doc_id").distinct().count() == good.count()


def test_columns_named_like_those_in_use(spark):
    lines = "\n".join(["menu", "imprint"])
    pages = spark.createDataFrame([(f"{lines}\nstory number {i}", "a.example", "x", "y", "z") for i in range(8)],
                                  "text string, site string, _site string, _found string, _kept string")
    out = line_dedup.drop_boilerplate(pages, "site")
    assert out.columns == pages.columns
    assert sorted(r["text"] for r in out.collect()) == [f"story number {i}" for i in range(8)]
    assert {tuple(r)[2:] for r in out.collect()} == {("x", "y", "z")}


def test_removing_near_duplicates_bypasses_the_driver(spark, base):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, base[0])
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString() and left.count() == 1
