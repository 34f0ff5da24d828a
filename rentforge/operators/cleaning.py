"""Cleaning operators: imputation, deduplication, outliers, ranges and the recipe.

Fitted statistics (medians, quartiles, modes) are computed with one aggregation
over all columns, collected as a handful of numbers and applied as literals, so
applying them is a narrow map with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_quantile_values, exact_quantiles


def numeric_fill_values(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """Exact median or mean of each column over its non-missing values."""
    if strategy == "mean":
        row = df.agg(*[F.avg(X.nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if strategy != "median":
        raise ValueError(f"unknown numeric strategy: {strategy}")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])))
    med = exact_quantiles(long, "value", [0.5], ["column"], names=["median"]).collect()
    found = {r["column"]: r["median"] for r in med}
    return {c: found.get(c) for c in cols}


def impute_numeric(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill missing numeric values by median or mean, or drop incomplete rows (``drop``).

    Integer columns are returned as doubles so that a fractional fill fits.
    """
    cols = [c for c in cols if c in df.columns]
    if strategy == "drop":
        cond = None
        for c in cols:
            ok = ~X.is_missing(F.col(c).cast("double"))
            cond = ok if cond is None else cond & ok
        out = df.where(cond) if cond is not None else df
        return out.withColumns({c: F.col(c).cast("double") for c in cols})
    fills = numeric_fill_values(df, cols, strategy)
    return df.withColumns({
        c: (F.when(X.is_missing(F.col(c).cast("double")), F.lit(fills[c]).cast("double"))
            .otherwise(F.col(c).cast("double")))
        for c in cols})


def most_frequent_values(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Counts are combined per (column, value) before the shuffle, so the work is
    bounded by the vocabularies, not the rows.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("neg"), F.col("value"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute_categorical(df: DataFrame, cols: Sequence[str], strategy: str = "mode") -> DataFrame:
    """Fill missing categories with the most frequent value, ``'unknown'``, or drop rows."""
    cols = [c for c in cols if c in df.columns]
    if strategy == "drop":
        return df.dropna(subset=cols)
    if strategy == "unknown":
        fills = {c: "unknown" for c in cols}
    elif strategy == "mode":
        fills = most_frequent_values(df, cols)
    else:
        raise ValueError(f"unknown categorical strategy: {strategy}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c])) for c in cols if fills[c] is not None})


def deduplicate(df: DataFrame, key_cols: Sequence[str], order_col: str, keep: str = "first") -> DataFrame:
    """Reduce each key to its earliest (``first``) or latest (``last``) row, or drop
    keys seen more than once (``none``).

    Written as an aggregation rather than a window so that partial aggregation
    collapses a hot key on the map side before the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    # Ordering by (order column, whole row) makes the pick among ties deterministic.
    ordered = F.struct(F.col(order_col).alias("__o"), row.alias("__r"))
    grouped = df.groupBy(*key_cols)
    if keep == "first":
        picked = grouped.agg(F.min(ordered).alias("__m")).select(F.col("__m.__r").alias("__r"))
    elif keep == "last":
        picked = grouped.agg(F.max(ordered).alias("__m")).select(F.col("__m.__r").alias("__r"))
    elif keep == "none":
        picked = grouped.agg(F.count(F.lit(1)).alias("__n"), F.any_value(row).alias("__r")).where("__n = 1")
    else:
        raise ValueError(f"unknown keep mode: {keep}")
    return picked.select("__r.*")


def deduplicate_all_modes(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """The results of all three modes of :func:`deduplicate`, by one pass and one shuffle.

    Column ``mode`` comes first. Each key gives its earliest and its latest row, and
    its only row a third time.
    """
    row = F.struct(*df.columns)
    ordered = F.struct(F.col(order_col).alias("__o"), row.alias("__r"))
    ends = df.groupBy(*key_cols).agg(F.min(ordered).alias("__first"), F.max(ordered).alias("__last"),
                                     F.count(F.lit(1)).alias("__n"))
    picks = F.array(F.struct(F.lit("first").alias("mode"), F.col("__first.__r").alias("row")),
                    F.struct(F.lit("last").alias("mode"), F.col("__last.__r").alias("row")),
                    F.when(F.col("__n") == 1, F.struct(F.lit("none").alias("mode"), F.col("__first.__r").alias("row"))))
    return (ends.select(F.explode(F.array_compact(picks)).alias("__p"))
            .select("__p.mode", *[F.col("__p.row")[c].alias(c) for c in df.columns]))


def iqr_fences(df: DataFrame, column: str, factor: float = P.OUTLIER_FACTOR) -> tuple[float | None, float | None]:
    _, (q1, q3) = exact_quantile_values(df, column, [0.25, 0.75])
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr


def zscore_fences(df: DataFrame, column: str, factor: float = P.OUTLIER_FACTOR) -> tuple[float | None, float | None]:
    v = X.nan_to_null(F.col(column).cast("double"))
    row = df.agg(F.avg(v).alias("m"), F.stddev_samp(v).alias("s")).first()
    if row["m"] is None or row["s"] is None:
        return None, None
    return row["m"] - factor * row["s"], row["m"] + factor * row["s"]


def apply_fences(df: DataFrame, column: str, lower: float | None, upper: float | None,
                 action: str = "cap") -> DataFrame:
    """Clip into the fences (``cap``) or drop rows outside them (``remove``).

    ``remove`` drops rows with a missing value too, but only when at least one
    value lies outside the fences; otherwise nothing is dropped.
    """
    if lower is None:
        return df
    v = F.col(column)
    if action == "cap":
        return df.withColumn(column, X.clip(v, lower, upper))
    if action != "remove":
        raise ValueError(f"unknown outlier action: {action}")
    outside = (v < F.lit(lower)) | (v > F.lit(upper))
    if df.where(outside).limit(1).count() == 0:
        return df
    return df.where(v.isNotNull() & ~F.isnan(v) & ~outside)


def handle_outliers(df: DataFrame, column: str, method: str = "iqr", factor: float = P.OUTLIER_FACTOR,
                    action: str = "cap", fences_from: DataFrame | None = None) -> tuple[DataFrame, float, float]:
    """Outlier handling by IQR or z-score fences; fences may come from another frame."""
    source = fences_from if fences_from is not None else df
    if method == "iqr":
        lower, upper = iqr_fences(source, column, factor)
    elif method == "zscore":
        lower, upper = zscore_fences(source, column, factor)
    else:
        raise ValueError(f"unknown outlier method: {method}")
    return apply_fences(df, column, lower, upper, action), lower, upper


def enforce_range(df: DataFrame, column: str, min_val: float | None = None, max_val: float | None = None,
                  action: str = "remove") -> DataFrame:
    """Inclusive bounds: ``remove`` keeps valid non-null values, ``cap`` clips, ``nan`` blanks."""
    v = F.col(column)
    ok = v.isNotNull() & ~F.isnan(v)
    if min_val is not None:
        ok = ok & (v >= F.lit(min_val))
    if max_val is not None:
        ok = ok & (v <= F.lit(max_val))
    if action == "remove":
        return df.where(ok)
    if action == "cap":
        return df.withColumn(column, X.clip(v, min_val, max_val))
    if action == "nan":
        return df.withColumn(column, F.when(ok, v).otherwise(F.lit(None).cast(dict(df.dtypes)[column])))
    raise ValueError(f"unknown range action: {action}")


STEP_NAMES = [
    (1, "missing_target"), (2, "range_base_rent"), (3, "range_living_space"),
    (4, "range_rooms"), (5, "cap_base_rent"), (6, "duplicates"),
]


def _inside(c: str, lo: float, hi: float):
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v) & (v >= F.lit(lo)) & (v <= F.lit(hi))


def tag_cleaning_steps(df: DataFrame, target: str = P.TARGET, area: str = "living_space",
                       rooms: str = "rooms") -> DataFrame:
    """Add ``__step``: the first row-removing step (1-4) a row fails, 0 if it passes all."""
    y = F.col(target)
    failed_step = (F.when(y.isNull() | F.isnan(y), 1)
                   .when(~_inside(target, *P.CLEAN_TARGET_RANGE), 2)
                   .when(~_inside(area, *P.CLEAN_AREA_RANGE), 3)
                   .when(~_inside(rooms, *P.CLEAN_ROOMS_RANGE), 4)
                   .otherwise(0))
    return df.withColumn("__step", failed_step)


def cleaning_recipe(df: DataFrame, target: str = P.TARGET, area: str = "living_space",
                    rooms: str = "rooms", with_audit: bool = False):
    """Standard cleaning of offers.

    Steps: drop a missing target; keep target, area and rooms inside their
    inclusive ranges; cap the target at 3 x IQR fences of the survivors; drop
    exact duplicate rows. With ``with_audit`` also returns the audit table
    ``(step_no, step, rows_before, rows_affected)`` of the steps that changed rows.
    """
    tagged = tag_cleaning_steps(df, target, area, rooms)
    survivors = tagged.where("__step = 0").drop("__step")
    y = F.col(target)
    lower, upper = iqr_fences(survivors, target, P.OUTLIER_FACTOR)
    capped = survivors.withColumn(target, X.clip(y, lower, upper)) if lower is not None else survivors
    cleaned = capped.dropDuplicates()
    if not with_audit:
        return cleaned

    counts = {r["__step"]: r["n"] for r in tagged.groupBy("__step").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_capped = survivors.where((y < F.lit(lower)) | (y > F.lit(upper))).count() if lower is not None else 0
    n_dup = duplicate_after(capped)
    rows = []
    before = sum(counts.values())
    for no, name in STEP_NAMES:
        affected = counts.get(no, 0) if no <= 4 else (n_capped if no == 5 else n_dup)
        if affected:
            rows.append((no, name, before, affected))
        if no != 5:
            before -= affected
    audit = df.sparkSession.createDataFrame(
        rows, "step_no int, step string, rows_before bigint, rows_affected bigint")
    return cleaned, audit


def duplicate_after(df: DataFrame) -> int:
    from rentforge.operators.quality import duplicate_rows
    row = duplicate_rows(df).first()
    return int(row["duplicates"]) if row else 0
