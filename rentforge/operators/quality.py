"""Data-quality checks as single-pass aggregations returning small report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_median


def schema_check(spark: SparkSession, tables: Mapping[str, DataFrame],
                 required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table and required column telling whether the column is present."""
    rows = []
    for source, df in tables.items():
        present = set(df.columns)
        for c in required[source]:
            rows.append((source, c, c in present))
    schema = "source string, column_name string, present boolean"
    return spark.createDataFrame(rows, schema)


def _missing(df: DataFrame, c: str) -> F.Column:
    dtype = dict(df.dtypes)[c]
    if dtype in ("double", "float"):
        return X.is_missing(c)
    return F.col(c).isNull()


def missing_profile(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Share of missing values per column (NaN counts as missing), flagged above ``threshold``."""
    aggs = [F.avg(_missing(df, c).cast("double")).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_share"))
                        for c in df.columns])
    long = wide.select(F.inline(entries))
    share = F.coalesce(F.col("null_share"), F.lit(0.0))
    return long.select("column_name", share.alias("null_share"),
                       (share > F.lit(threshold)).alias("flagged"))


def duplicate_rows(df: DataFrame, key_cols: Sequence[str] | None = None) -> DataFrame:
    """``(n_rows, duplicates)`` where duplicates are rows beyond the first of each key.

    Nulls compare equal. Rows are grouped by a 256-bit digest of the key, so long
    texts are not shuffled, and repeated keys are combined before the shuffle.
    """
    key_cols = list(key_cols) if key_cols else df.columns
    per_key = df.groupBy(X.row_digest(df, key_cols).alias("__key")).agg(F.count(F.lit(1)).alias("__c"))
    return per_key.agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("n_rows"),
                       F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("long").alias("duplicates"))


def duplicate_count(df: DataFrame, key_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Duplicate counts and shares for several key sets, one row per key set."""
    parts = []
    for name, cols in key_sets.items():
        d = duplicate_rows(df, cols)
        parts.append(d.select(F.lit(name).alias("key_set"), "n_rows", "duplicates",
                              F.when(F.col("n_rows") > 0, F.col("duplicates") / F.col("n_rows"))
                              .alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_violations(df: DataFrame, ranges: Sequence[tuple[str, float | None, float | None]]) -> DataFrame:
    """Counts of values strictly below and above inclusive bounds; nulls are ignored."""
    aggs, entries = [], []
    for c, lo, hi in ranges:
        if c not in df.columns:
            continue
        v = F.col(c).cast("double")
        below = F.count_if(v < F.lit(lo)) if lo is not None else F.lit(0)
        above = F.count_if(v > F.lit(hi)) if hi is not None else F.lit(0)
        aggs += [below.cast("long").alias(f"{c}__b"), above.cast("long").alias(f"{c}__a")]
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(lo).cast("double").alias("min_val"), F.lit(hi).cast("double").alias("max_val"),
            F.col(f"{c}__b").alias("n_below"), F.col(f"{c}__a").alias("n_above"),
            (F.col(f"{c}__b") + F.col(f"{c}__a")).alias("n_violations")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


TARGET_STATS = ["count", "missing", "min", "max", "mean", "median", "std", "n_negative", "n_zero"]


def target_profile(df: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Count, missing, min, max, mean, exact median, sample std, negatives and zeros."""
    median = exact_median(df, target)
    y = F.col(target).cast("double")
    return df.agg(
        F.count(y).alias("count"),
        F.count_if(y.isNull()).cast("long").alias("missing"),
        F.min(y).alias("min"), F.max(y).alias("max"), F.avg(y).alias("mean"),
        F.lit(median).cast("double").alias("median"),
        F.stddev_samp(y).alias("std"),
        F.count_if(y < 0).cast("long").alias("n_negative"),
        F.count_if(y == 0).cast("long").alias("n_zero"))


REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("issue", T.BooleanType()),
])


def validation_report(df: DataFrame, target: str = P.TARGET, missing_threshold: float = 0.5) -> DataFrame:
    """Standard checks and a verdict as rows of ``(check, column_name, value, issue)``.

    Flags columns with too many missing values, whole-row duplicates and a
    target with negative or zero values; the last row says whether the table
    is valid. Missing shares and the target statistics share one aggregation;
    the exact median and the duplicate count are the only other passes. Only
    the report reaches the driver.
    """
    has_target = target in df.columns
    aggs = [F.avg(_missing(df, c).cast("double")).alias(f"__miss_{i}") for i, c in enumerate(df.columns)]
    if has_target:
        y = F.col(target).cast("double")
        aggs += [F.count(y).alias("count"), F.count_if(y.isNull()).cast("long").alias("missing"),
                 F.min(y).alias("min"), F.max(y).alias("max"), F.avg(y).alias("mean"),
                 F.stddev_samp(y).alias("std"), F.count_if(y < 0).cast("long").alias("n_negative"),
                 F.count_if(y == 0).cast("long").alias("n_zero")]
    stats = df.agg(*aggs).first().asDict()
    rows = []
    for i, c in enumerate(df.columns):
        share = stats[f"__miss_{i}"] or 0.0
        if share > missing_threshold:
            rows.append(("missing_share", c, float(share), True))
    dup = duplicate_rows(df).first()
    dups = int(dup["duplicates"]) if dup else 0
    rows.append(("duplicates", None, float(dups), dups > 0))
    if has_target:
        stats["median"] = exact_median(df, target)
        for stat in TARGET_STATS:
            value = stats[stat]
            issue = stat in ("n_negative", "n_zero") and (value or 0) > 0
            rows.append((f"target_{stat}", target, None if value is None else float(value), issue))
    else:
        rows.append(("target_missing", target, None, True))
    valid = not any(r[3] for r in rows)
    rows.append(("valid", None, 1.0 if valid else 0.0, False))
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def request_checks(requests: DataFrame, rules=P.REQUEST_RULES) -> DataFrame:
    """Add ``accepted`` and ``reasons`` to each request by the service's input rules.

    A required field fails when null, NaN or outside its inclusive bounds; an
    optional field fails only when present and outside them. Reasons keep the
    order of the rules.
    """
    reasons = []
    for c, lo, hi, required in rules:
        v = F.col(c).cast("double")
        outside = (v < F.lit(lo)) | (v > F.lit(hi))
        fails = (X.is_missing(v) | outside) if required else (v.isNotNull() & ~F.isnan(v) & outside)
        reasons.append(F.when(fails, F.lit(c)))
    arr = F.array_compact(F.array(*reasons))
    return requests.withColumn("reasons", arr).withColumn("accepted", F.size("reasons") == 0)


def unique_requests(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per request id; client retries are identical copies."""
    return requests.dropDuplicates([id_col])


def request_contract(requests: DataFrame) -> DataFrame:
    checked = request_checks(unique_requests(requests))
    return checked.select("request_id", "accepted", "reasons")


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Valid requests, once per request id, with all their input fields."""
    checked = request_checks(unique_requests(requests))
    return checked.where("accepted").drop("accepted", "reasons")
