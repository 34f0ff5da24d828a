"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits. Two that differ in at most three bits differ in at
most one bit of their first or of their second half. On each half, the codewords
of a Hamming code are the anchors: every 31-bit value lies within one bit of
exactly one of them. A fingerprint goes to its own anchor once, and is copied to
every anchor within the covering radius plus one bit; fingerprints that meet at
an anchor are compared in full. So every link is found, without comparing all
fingerprints and without a limit on how many share an anchor.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.components import connected_components
from rentforge.llm.text import ASCII_LOWER, shuffled, with_text_columns, written

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
MAX_BITS = 3
# Bit i of a half belongs to the parity checks named by the binary digits of i + 1.
PARITY_MASKS = [sum(1 << i for i in range(31) if (i + 1) >> j & 1) for j in range(5)]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Majority of the shingles' XXH64 hashes, bit by bit; zero without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, min(n, at + SHINGLES_AT_ONCE))
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                              zip(starts[part].tolist(), ends[part].tolist())), "<u8", part.stop - part.start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: Column, shingle_words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """Add the signed 64-bit fingerprint of the whole text; null counts as empty."""
    return with_text_columns(docs, text, T.StructType([T.StructField(name, T.LongType())]),
                             lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.int64)])


def anchors(fp: str, half: int) -> str:
    """SQL for the anchors of one half: first the fingerprint's own, then those one bit further."""
    value = f"(shiftrightunsigned({fp}, {32 * half}) & {2**31 - 1}L)"
    syndrome = " + ".join(f"(bit_count({value} & {m}L) % 2) * {1 << j}" for j, m in enumerate(PARITY_MASKS))
    flip = "if({0} = 0, 0L, shiftleft(1L, {0} - 1))"
    at = f"{value} ^ {flip.format('i')} ^ {flip.format(f'(i ^ ({syndrome}))')}"
    return f"transform(sequence(0, 31), i -> ({at}) | {half << 40}L)"


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    both = F.expr(f"array({anchors('fingerprint', 0)}, {anchors('fingerprint', 1)})")
    near = fingerprints.select("fingerprint", F.explode(both).alias("around"))
    own = near.select(F.col("fingerprint").alias("a"), F.col("around")[0].alias("anchor"))
    copies = near.select(F.col("fingerprint").alias("b"), F.explode(F.array_distinct("around")).alias("anchor"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return own.join(shuffled(copies), "anchor").where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    a group is all that links reach. Returns one row per input row with the id,
    ``fingerprint`` and ``component_id``, the smallest id of the group. Ids may be of any
    type that can be compared. Null and
    empty texts have fingerprint zero and are linked like others; exact copies
    are compared once. Rows without an id belong to a group but never name it.
    """
    marked = written(spark, with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")),
                                             F.col("body"), shingle_words).drop("body"), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    # Each fingerprint is copied many times next, so few of them should share a task.
    dealt = classes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    roots = connected_components(spark, near_fingerprints(dealt, max_bits))
    # A component's root fingerprint has no row of its own among the roots.
    members = roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root")
    named = members.join(shuffled(classes), "fingerprint")
    least = named.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = members.join(shuffled(least), "root").select("fingerprint", "group_id")
    groups = classes.join(shuffled(linked), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    # Joins with a written table can be split where one text has very many copies.
    return marked.join(shuffled(written(spark, groups, "groups")), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
