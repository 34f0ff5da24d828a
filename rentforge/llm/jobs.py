"""Corpus jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.

Each job takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm import (decontamination, language_id, license_scan, line_dedup, packing, quality_gam, quality_rules,
                           sharding, simhash_dedup, source_mixing, toxicity, whitening)
from rentforge.llm.text import id_remainder, written


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item.

    ``n_near_items`` counts the items that occur exactly or with single words changed, added or left out.
    """
    found = decontamination.contamination(spark, table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"),
                                          within=1)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 1,024 tokens."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document among 24, and where a 25th shard would leave it."""
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, sharding.grid(24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id").cast("string"), sharding.grid(25)).alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_quality_rules(docs, table(spark, base_dir, "labels"),
                                            keep=id_remainder("doc_id", 5) != 0)
    return quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ids."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(docs, table(spark, base_dir, "labels"), keep=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the ids."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    model = language_id.fit_language_model(docs, keep=~held_out)
    return language_id.identify_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ids."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    model = quality_gam.fit_quality_model(docs, table(spark, base_dir, "labels"), keep=~held_out)
    return quality_gam.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pages_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every web page without the lines that its host repeats."""
    pages = table(spark, base_dir, "pages").select(
        "page_id", "url", line_dedup.host(F.col("url")).alias("host"), line_dedup.visible_lines(F.col("html")).alias("text"))
    # The lines are counted first and filtered afterwards; the pages are parsed once for both.
    return line_dedup.drop_boilerplate(written(spark, pages, "page-texts"), "host", dropped_col="n_dropped")


def page_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence of every web page, stated on it or inherited from its part of the site."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    path = F.regexp_replace(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""), "/$", "")
    return license_scan.scan_licenses(spark, pages, path, line_dedup.visible_lines(F.col("html")), "page_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicate_groups(spark, table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 4) -> DataFrame:
    """Every embedding along the directions in which embeddings differ most, in units of their deviation."""
    vectors = whitening.steps(table(spark, base_dir, "embeddings"), "embedding", "steps").select("vec_id", "steps")
    model = whitening.fit_whitening(spark, vectors.select("steps"), components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whitening.whiten(vectors, "steps", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times all words takes, by source weights 3, 1, 2."""
    mixed = source_mixing.mix_sources(spark, table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
