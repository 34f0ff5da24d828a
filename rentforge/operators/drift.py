"""Population Stability Index between an expected and an actual sample.

Edges are quantiles of the expected sample at ``0, 1/bins, ..., 1`` (exact,
interpolated), deduplicated, then the outer two replaced by -inf and +inf.
Bins are left-closed. Both samples are reduced to counts per (feature, bin)
with a literal edge list, so the work is one pass per side and the state of a
streaming version is just these counters. Shares are floored at 1e-4 and not
renormalised; empty bins still contribute.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.quantiles import exact_quantiles


def long_values(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """``(extra..., feature, value)`` with null and NaN values dropped."""
    present = [f for f in features if f in df.columns]
    long = df.select(*extra, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in present])))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def psi_edges(expected_long: DataFrame, bins: int = P.PSI_BINS) -> dict[str, list[float]]:
    """Per feature, the distinct quantile edges with the outer ones made infinite."""
    probs = [i / bins for i in range(bins + 1)]
    names = [f"e{i}" for i in range(bins + 1)]
    rows = exact_quantiles(expected_long, "value", probs, ["feature"], names=names).collect()
    out = {}
    for r in rows:
        edges = sorted(set(float(r[nm]) for nm in names))
        if len(edges) >= 2:
            edges[0], edges[-1] = -math.inf, math.inf
        out[r["feature"]] = edges
    return out


def bin_index(edges: Mapping[str, Sequence[float]], feature_col: str = "feature",
              value_col: str = "value") -> Column:
    """0-based left-closed bin of the value: the number of inner edges at or below it."""
    pairs = []
    for f, e in edges.items():
        inner = list(e[1:-1])
        pairs += [F.lit(f), F.array(*[F.lit(float(x)) for x in inner]).cast("array<double>")]
    edge_map = F.create_map(*pairs)
    inner_edges = F.element_at(edge_map, F.col(feature_col))
    return F.size(F.filter(inner_edges, lambda x: x <= F.col(value_col))).cast("int")


def bin_counts(long: DataFrame, edges: Mapping[str, Sequence[float]], extra: Sequence[str] = ()) -> DataFrame:
    known = long.where(F.col("feature").isin(list(edges)))
    return (known.withColumn("bin", bin_index(edges))
            .groupBy(*extra, "feature", "bin").agg(F.count(F.lit(1)).alias("count")))


def bin_grid(spark: SparkSession, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    rows = [(f, b) for f, e in edges.items() for b in range(max(len(e) - 1, 1))]
    return spark.createDataFrame(rows, "feature string, bin int")


def psi_from_counts(spark: SparkSession, expected: DataFrame, actual: DataFrame,
                    edges: Mapping[str, Sequence[float]], extra: Sequence[str] = (),
                    floor: float = P.PSI_FLOOR) -> DataFrame:
    """PSI per feature (and per ``extra`` key of the actual side) from bin counts.

    Only features present on the actual side appear. Count tables hold one
    row per feature and bin, so these joins are between small tables.
    """
    grid = bin_grid(spark, edges)
    n_exp = expected.groupBy("feature").agg(F.sum("count").alias("n_expected"))
    exp = (grid.join(expected.select("feature", "bin", F.col("count").alias("ce")), ["feature", "bin"], "left")
           .join(n_exp, "feature", "left"))
    keys = actual.select(*extra, "feature").distinct()
    n_act = actual.groupBy(*extra, "feature").agg(F.sum("count").alias("n_actual"))
    full = (keys.join(exp, "feature", "inner")
            .join(actual.select(*extra, "feature", "bin", F.col("count").alias("ca")),
                  list(extra) + ["feature", "bin"], "left")
            .join(n_act, list(extra) + ["feature"], "left"))
    e_share = F.greatest(F.coalesce(F.col("ce"), F.lit(0)) / F.col("n_expected"), F.lit(floor))
    a_share = F.greatest(F.coalesce(F.col("ca"), F.lit(0)) / F.col("n_actual"), F.lit(floor))
    term = (a_share - e_share) * F.log(a_share / e_share)
    psi = full.groupBy(*extra, "feature").agg(
        F.first("n_expected").cast("long").alias("n_expected"),
        F.first("n_actual").cast("long").alias("n_actual"),
        F.sum(term).alias("psi"))
    few = F.element_at(F.create_map(*[v for f, e in edges.items()
                                      for v in (F.lit(f), F.lit(len(e) <= 2))]), F.col("feature"))
    return psi.select(*extra, "feature", "n_expected", "n_actual",
                      F.when(few, F.lit(0.0)).otherwise(F.col("psi")).alias("psi"))


def stability(psi: str | Column = "psi") -> Column:
    p = F.col(psi) if isinstance(psi, str) else psi
    return (F.when(p < P.PSI_STABLE, "STABLE").when(p < P.PSI_MODERATE, "MODERATE").otherwise("SHIFTED"))


def psi_report(expected_df: DataFrame, actual_df: DataFrame, features: Sequence[str],
               bins: int = P.PSI_BINS) -> DataFrame:
    """PSI per feature between two frames; features with no actual value are left out."""
    spark = expected_df.sparkSession
    exp_long = long_values(expected_df, features)
    edges = psi_edges(exp_long, bins)
    act_long = long_values(actual_df, features)
    return psi_from_counts(spark, bin_counts(exp_long, edges), bin_counts(act_long, edges), edges)
