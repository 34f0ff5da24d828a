"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that its predecessor
kept, and the folder of the tables. Its result is written as Parquet and read
again as the next stage's documents. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm.decontamination import contamination
from rentforge.llm.jobs import table
from rentforge.llm.line_dedup import drop_boilerplate
from rentforge.llm.packing import pack_documents
from rentforge.llm.quality_gam import fit_quality_model, score_quality
from rentforge.llm.simhash_dedup import near_duplicate_groups
from rentforge.llm.text import shuffled, unused, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the additive model rates as likelier bad than good."""
    model = fit_quality_model(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    score = unused(docs, "_quality")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a large share of a source's documents repeat."""
    return drop_boilerplate(docs, "source", merge_near_copies=True, keep_repeats=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without an id come last. Of rows that repeat an id, one stays.
    """
    place, row = unused(docs, "_place"), unused(docs, "_row")
    # Written, because numbers given to rows change when a lost executor's work is repeated.
    numbered = written(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    ranked = numbered.select(F.struct(F.col("doc_id").isNull(), "doc_id", row).alias(place), "text")
    groups = near_duplicate_groups(spark, ranked, place)
    others = groups.where(F.col(place) != F.col("component_id")).select(F.col(place)[row].alias(row))
    return numbered.join(shuffled(others), row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, with or without an id."""
    # Equal texts are hit alike, so the text's digest can stand for the document.
    digest, hit = F.md5(F.col("text").cast("binary")), unused(docs, "_hit")
    found = contamination(spark, docs.select(digest.alias(hit), "text"), table(spark, sf_dir, "benchmark"), hit)
    return docs.join(shuffled(found.where("n_hit > 0").select(hit)), digest == F.col(hit), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the last stage's sequences are returned."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
