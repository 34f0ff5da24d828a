"""Leakage-aware train/test splits with exact sizes.

Membership is decided by a seeded md5 hash of a row key or a group key, so it
depends only on the seed and the data, never on partitioning or row order.
Exact sizes ("the k smallest hashes") avoid a global sort: rows are counted
per hash bucket (at most 65,536 numbers reach the driver), the bucket holding
the boundary is found, and only that bucket is ranked. Group-level splits work
on the distinct groups and attach labels with a join whose small side is the
group table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_quantile_values

_BUCKET_BITS = 16
_HASH_BITS = 60
# Distinct groups up to this count are broadcast when labels are joined back.
MAX_BROADCAST_GROUPS = 2_000_000


def flag_smallest(df: DataFrame, hash_col: str, k: int, flag_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Set ``flag_col`` on exactly the ``k`` rows with the smallest hash.

    Ties of the hash are broken by ``tiebreak`` columns; rows equal in all of
    them are interchangeable, so the result is the same multiset of rows.
    """
    shift = _HASH_BITS - _BUCKET_BITS
    bucketed = df.withColumn("__bucket", F.shiftright(F.col(hash_col), shift))
    if k <= 0:
        return df.withColumn(flag_col, F.lit(False))
    counts = sorted((r["__bucket"], r["n"]) for r in
                    bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    seen, boundary, need = 0, None, 0
    for bucket, n in counts:
        if seen + n >= k:
            boundary, need = bucket, k - seen
            break
        seen += n
    if boundary is None:
        return df.withColumn(flag_col, F.lit(True))
    outside = bucketed.where(F.col("__bucket") != F.lit(boundary)).withColumn(
        flag_col, F.col("__bucket") < F.lit(boundary))
    order = [F.col(hash_col)] + [F.col(c).asc_nulls_first() for c in tiebreak]
    inside = (bucketed.where(F.col("__bucket") == F.lit(boundary))
              .withColumn("__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(*order)))
              .withColumn(flag_col, F.col("__rn") <= F.lit(need)).drop("__rn"))
    return outside.unionByName(inside).drop("__bucket")


def split_random(df: DataFrame, test_size: float = 0.2, seed: int = P.SEED,
                 key_cols: Sequence[str] = tuple(P.IDENTITY), split_col: str = "split") -> DataFrame:
    """Exactly ``ceil(test_size * n)`` rows are ``test``; the rest ``train``."""
    n = df.count()
    k = math.ceil(test_size * n)
    hashed = df.withColumn("__h", X.seeded_hash(seed, *(X.micros(df, c) for c in key_cols)))
    tiebreak = list(key_cols) + [c for c in df.columns if c not in key_cols]
    flagged = flag_smallest(hashed, "__h", k, "__test", tiebreak)
    return flagged.withColumn(split_col, F.when(F.col("__test"), "test").otherwise("train")).drop("__h", "__test")


def group_table(df: DataFrame, group_col: str) -> DataFrame:
    """Distinct groups (null is a group of its own) with their row counts."""
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("__rows"))


def attach_group_labels(df: DataFrame, labels: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Join group-level labels back to the rows, null group included."""
    small = F.broadcast(labels) if n_groups <= MAX_BROADCAST_GROUPS else labels
    lab = small.withColumnRenamed(group_col, "__g")
    joined = df.join(lab, df[group_col].eqNullSafe(lab["__g"]), "left")
    return joined.drop("__g")


def grouped_labels(groups: DataFrame, group_col: str, test_size: float, seed: int,
                   label: str = "test", other: str = "train", split_col: str = "split") -> tuple[DataFrame, int]:
    """Label exactly ``ceil(test_size * G)`` of the ``G`` groups with ``label``."""
    g = groups.count()
    k = math.ceil(test_size * g)
    hashed = groups.withColumn("__h", X.seeded_hash(seed, X.micros(groups, group_col)))
    flagged = flag_smallest(hashed, "__h", k, "__test", [group_col])
    out = flagged.select(group_col, F.when(F.col("__test"), label).otherwise(other).alias(split_col))
    return out, g


def split_grouped(df: DataFrame, group_col: str = "postal_code", test_size: float = 0.2,
                  seed: int = P.SEED, split_col: str = "split") -> DataFrame:
    """Hold out whole groups: ``ceil(test_size * G)`` groups are test."""
    groups = group_table(df, group_col).select(group_col)
    labels, g = grouped_labels(groups, group_col, test_size, seed, split_col=split_col)
    return attach_group_labels(df, labels, group_col, g)


def default_holdout(df: DataFrame, region_col: str = "district", n: int = 3) -> list[str]:
    """The first ``n`` distinct non-null regions in code-point order."""
    rows = (df.where(F.col(region_col).isNotNull()).select(region_col).distinct()
            .orderBy(region_col).limit(n).collect())
    return [r[0] for r in rows]


def split_region_holdout(df: DataFrame, region_col: str = "district", holdout: Sequence[str] | None = None,
                         split_col: str = "split", check: bool = True) -> DataFrame:
    """Rows of the listed regions are test; everything else, nulls included, is train."""
    holdout = list(holdout) if holdout is not None else default_holdout(df, region_col)
    is_test = F.coalesce(F.col(region_col).isin(holdout), F.lit(False)) if holdout else F.lit(False)
    out = df.withColumn(split_col, F.when(is_test, "test").otherwise("train"))
    if check and out.where(F.col(split_col) == "test").limit(1).count() == 0:
        raise ValueError("region holdout selects no test rows")
    return out


def temporal_cutoff(df: DataFrame, time_col: str, test_size: float = 0.2):
    """Timestamp at the interpolated ``1 - test_size`` quantile, truncated to the microsecond."""
    from datetime import datetime, timedelta, timezone

    _, (q,) = exact_quantile_values(df, F.unix_micros(F.col(time_col)), [1.0 - test_size])
    if q is None:
        return None
    micros = math.floor(q)
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def split_temporal(df: DataFrame, time_col: str = P.TIME_COL, test_start=None, test_size: float = 0.2,
                   split_col: str = "split", check: bool = True) -> DataFrame:
    """Rows at or after the cutoff are test; earlier and missing times are train."""
    cutoff = test_start if test_start is not None else temporal_cutoff(df, time_col, test_size)
    if cutoff is None:
        raise ValueError("temporal split needs at least one timestamp")
    c = F.lit(cutoff).cast("timestamp")
    is_test = F.coalesce(F.col(time_col) >= c, F.lit(False))
    out = df.withColumn(split_col, F.when(is_test, "test").otherwise("train")).withColumn("cutoff", c)
    if check and out.where(F.col(split_col) == "test").limit(1).count() == 0:
        raise ValueError("temporal split selects no test rows")
    return out


def split_three_way(df: DataFrame, group_col: str = "postal_code", test_size: float = 0.2,
                    calibration_size: float = 0.2, seed: int = P.SEED, second_seed: int = P.SECOND_SEED,
                    split_col: str = "split") -> DataFrame:
    """Group-disjoint train / calibration / test sets.

    ``ceil(test_size * G)`` groups are test; of the remaining ``R`` groups,
    ``ceil(calibration_size * R)`` are calibration; the rest train.
    """
    groups = group_table(df, group_col).select(group_col)
    first, g = grouped_labels(groups, group_col, test_size, seed, split_col="__s1")
    first = first.persist()
    rest = first.where(F.col("__s1") == "train").select(group_col)
    second, _ = grouped_labels(rest, group_col, calibration_size, second_seed,
                               label="calibration", other="train", split_col="__s2")
    tests = first.where(F.col("__s1") == "test").select(group_col, F.lit("test").alias(split_col))
    labels = tests.unionByName(second.withColumnRenamed("__s2", split_col))
    out = attach_group_labels(df, labels, group_col, g)
    return out


def snake_fold(position: Column, k: int) -> Column:
    """Fold of the ``position``-th largest group when dealing in snake order."""
    rnd = F.floor(position / k)
    idx = position % k
    return F.when(rnd % 2 == 0, idx).otherwise(F.lit(k - 1) - idx).cast("int")


def group_kfold(df: DataFrame, group_col: str = "postal_code", k: int = P.CV_FOLDS,
                fold_col: str = "fold") -> DataFrame:
    """Assign groups to ``k`` disjoint folds balanced by row count.

    Groups are ranked by size (then key) and dealt in snake order 0..k-1,
    k-1..0, ...; every fold then differs from ``n / k`` rows by at most the
    size of the largest group. The window runs over the small group table.
    """
    groups = group_table(df, group_col)
    g = groups.count()
    w = Window.orderBy(F.col("__rows").desc(), F.col(group_col).asc_nulls_first())
    labels = groups.withColumn("__pos", F.row_number().over(w) - 1).select(
        group_col, snake_fold(F.col("__pos"), k).alias(fold_col))
    return attach_group_labels(df, labels, group_col, g)
