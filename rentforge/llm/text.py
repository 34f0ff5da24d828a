"""Helpers shared by the corpus operators: text columns, labels and written steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.session import scratch_path

# Maps A-Z to a-z and leaves every other byte, so UTF-8 sequences stay whole.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


# Rows of an Arrow batch that are held as Python objects at once.
ROWS_AT_ONCE = 500


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def utf8_list(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes an empty text."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The same one after the other, a few hundred rows at a time."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        yield from utf8_list(texts.slice(at, ROWS_AT_ONCE))


def with_text_columns(df: DataFrame, text: Column, schema: T.StructType,
                      compute: Callable[[list[bytes]], list[np.ndarray]]) -> DataFrame:
    """Add columns computed from whole texts, one Arrow batch at a time.

    ``compute`` gets the texts of a batch and returns one array per field of
    ``schema``. Only the text travels to Python; existing columns of the same
    name are replaced.
    """
    fields = [f.name for f in schema]

    def evaluate(texts: pa.Array) -> pa.Array:
        parts = [compute(utf8_list(texts.slice(at, ROWS_AT_ONCE))) for at in range(0, max(1, len(texts)), ROWS_AT_ONCE)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(v)) for v in zip(*parts)], names=fields)

    # Marked as non-deterministic so that a later filter does not run it again.
    udf = F.arrow_udf(evaluate, schema).asNondeterministic()
    computed = unused(df, "_computed_from_text")
    added = df.withColumn(computed, udf(text))
    return added.withColumns({f: F.col(computed)[f] for f in fields}).drop(computed)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    keep: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents of at most ``max_rows`` labelled ids, chosen by the hash of their ids.

    ``keep`` restricts the ids that may be learned from. Returns the id as ``id``, the
    ``text``, its hash with the id as ``draw``, and ``label``; null labels are left out and
    an id with several labels counts with the largest one. Ids may repeat, see
    :func:`one_per_id`.
    """
    ids = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    if keep is not None:
        ids = ids.where(keep)
    ids = (ids.groupBy(id_col).agg(F.max(label).alias("label"))
           .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    # At most max_rows pairs of numbers are broadcast.
    return docs.select(id_col, text_col).join(F.broadcast(ids), id_col).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"), "label")


def one_per_id(sample: DataFrame, *columns: str) -> DataFrame:
    """``draw`` and ``columns`` of the row with the least ``draw`` of each ``id``, in the order of ``draw``.

    What is learned from such rows does not depend on how a table is stored, and
    repeated ids send no more rows than others to the driver.
    """
    least = F.min(F.struct("draw", *columns)).alias("row")
    return sample.groupBy("id").agg(least).select("row.*").orderBy("draw", *columns)


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: the usual hold-out key."""
    return F.crc32(F.col(id_col).cast("string")) % modulus


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by shuffling both sides.

    Spark sends a join side of up to 10 compressed MB through the driver. Narrow rows
    pack so well that this can be half a million of them, which then fill its memory.
    """
    return df.hint("merge")


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back, so that it is computed once
    and a lost executor costs no earlier work."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
