"""Mixing sources of documents to target weights, measured in words.

Each source gets a budget in proportion to its weight, at most a given multiple of
its own size. Whole repeats of the source use up most of it. What is left is a
subset-sum problem over document lengths, which needs only the number of documents
per length: first the same share of every length is taken, so that the mix keeps
the source's lengths, then a bounded knapsack by dynamic programming fits the rest
of the budget. Last, a seeded hash picks the documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.text import with_text_columns, written

# Words of the budget that the knapsack may settle; the longest documents that fit come before it.
KNAPSACK_WORDS = 1 << 17
# Documents of one source and length that a task ranks at most, on average.
GROUP_ROWS = 50_000


def targets(sizes: dict, weights: Sequence[float], share: float, most: float) -> dict:
    """Words wanted of each source.

    ``sizes`` are words by source. Sources in code-point order, null last, weigh
    ``weights``, which repeat. ``share`` of all words is dealt out by weight; no source
    gets over ``most`` times its size, and what it can't take goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, open_ = share * sum(sizes.values()), {}, list(names)
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * per_weight > most * sizes[s]]
        if not full:
            return out | {s: weight[s] * per_weight for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come nearest to ``budget``."""
    order = np.argsort(-lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int(lengths @ counts)
    taken = counts * 0
    if total and budget > 0:
        # The same share of every length, in whole numbers.
        taken = np.array([int(c) * min(budget, total) // total for c in counts])
        left = budget - int(lengths @ taken)
        for i, size in enumerate(lengths):
            more = min(counts[i] - taken[i], max(0, left - KNAPSACK_WORDS) // size) if size else 0
            taken[i] += more
            left -= int(more * size)
        for i, n in _knapsack(lengths, counts - taken, left):
            taken[i] += n
    out = np.empty_like(taken)
    out[order] = taken
    return out


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Numbers of further documents by position, with a sum nearest to ``budget``, the lower one on ties.

    Bit ``s`` of ``sums`` says that ``s`` words can be reached with the bundles so far.
    """
    fitting = [int(s) for s, c in zip(lengths, counts) if c and s]
    if budget <= 0 or not fitting:
        return []
    # One document too many may come nearer, unless it misses by more than taking none.
    reach = budget + min(max(fitting), budget)
    sums, steps = 1, []
    for i, (size, n) in enumerate(zip(lengths.tolist(), counts.tolist())):
        n = min(n, reach // size) if size else 0
        bundle = 1
        while n and not sums >> budget & 1:
            k = min(bundle, n)
            steps.append((sums, i, k, k * size))
            sums = (sums | sums << k * size) & ((1 << reach + 1) - 1)
            n, bundle = n - k, bundle * 2
    below = (sums & ((1 << budget + 1) - 1)).bit_length() - 1
    above = sums >> budget
    at = budget + (above & -above).bit_length() - 1 if above else None
    at = at if at is not None and at - budget < budget - below else below
    chosen = []
    for before, i, k, words in reversed(steps):
        if not before >> at & 1:
            chosen.append((i, k))
            at -= words
    return chosen


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: int = 2,
                seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many times each document enters the mix.

    Returns per document the id, ``source``, ``size`` in words (null text: none),
    ``source_size``, ``target`` and ``taken``, its words in the mix. Rows with equal ids
    are documents of their own. The choice depends on ids, sizes and the seed alone.
    """
    sized = with_text_columns(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text")), F.col("text"),
        T.StructType([T.StructField("size", T.LongType())]), lambda texts: [np.array([len(t.split()) for t in texts], dtype=np.int64)])
    sized = written(spark, sized.select("id", "source", "size", F.xxhash64(F.lit(seed), "id").alias("draw")), "document-sizes")
    counts = written(spark, sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    # One row per source, as many as there are weights to think about.
    sizes = {r["source"]: r["words"] for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    wanted = targets(sizes, weights, share, most)

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        source = pdf["source"].iloc[0]
        words = sizes[source]
        repeats = min(most, int(wanted[source] // words)) if words else 0
        more = fit_budget(pdf["size"].to_numpy(), pdf["n"].to_numpy(), round(wanted[source] - repeats * words))
        return pdf.assign(source_size=words, target=wanted[source], repeats=repeats, more=more if repeats < most else 0)

    schema = "source string, size long, n long, source_size long, target double, repeats long, more long"
    plans = written(spark, counts.groupBy("source").applyInPandas(plan, schema), "length-plans")

    # Documents of one source and length are dealt to parts by their draw; full parts come
    # first, and only the part at the boundary is ranked.
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))
    parts = F.ceil(F.col("n") / GROUP_ROWS)
    dealt = sized.alias("d").join(plans.alias("p"), same).select("d.*", "source_size", "target", "repeats", "more",
                                                                F.pmod("draw", parts).alias("part"))
    per_part = dealt.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("here"), F.first("more").alias("more"))
    before = F.sum("here").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("here")
    quota = per_part.select(F.col("source").alias("s"), F.col("size").alias("l"), F.col("part").alias("q"), "here",
                            F.greatest(F.lit(0), F.least("here", F.col("more") - before)).alias("quota"))
    placed = dealt.join(quota, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")) & (F.col("part") == F.col("q")))
    partly = (F.col("quota") > 0) & (F.col("quota") < F.col("here"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "id"))
    whole = placed.where(~partly).withColumn("extra", (F.col("quota") > 0).cast("int"))
    ranked = placed.where(partly).withColumn("extra", (rank <= F.col("quota")).cast("int"))
    return whole.unionByName(ranked).select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                                            ((F.col("repeats") + F.col("extra")) * F.col("size")).alias("taken"))
