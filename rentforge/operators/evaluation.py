"""Accuracy metrics, error breakdowns and residual profiles as aggregations.

Every function takes a frame with an actual and an estimate column and
returns a small report frame. Means and moments come from one ``agg``; exact
medians come from the bracketed quantile helper, joined on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.quantiles import exact_quantiles

METRIC_COLUMNS = ["mae", "rmse", "r2", "median_ae", "pct_within_50", "pct_within_100", "pct_within_200"]


def join_on_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group tables on their group keys, nulls matching nulls."""
    group_cols = list(group_cols)
    if not group_cols:
        # Both sides hold exactly one row; a constant key makes the pairing explicit.
        a = left.withColumn("__one", F.lit(1))
        b = right.withColumn("__one", F.lit(1))
        return a.join(b, "__one", how).drop("__one")
    r = right
    for g in group_cols:
        r = r.withColumnRenamed(g, f"__r_{g}")
    cond = None
    for g in group_cols:
        c = left[g].eqNullSafe(r[f"__r_{g}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{g}" for g in group_cols])


def with_errors(df: DataFrame, actual: str, estimate: str) -> DataFrame:
    err = F.col(actual).cast("double") - F.col(estimate).cast("double")
    return df.withColumn("__err", err).withColumn("__abs", F.abs(err))


def regression_metrics(df: DataFrame, actual: str = "actual", estimate: str = "estimate",
                       group_cols: Sequence[str] = (), thresholds: Sequence[int] = tuple(P.ACCURACY_THRESHOLDS)) -> DataFrame:
    """MAE, RMSE, R^2, exact median absolute error and shares within thresholds.

    R^2 is ``1 - SSE / SST``; with all actuals equal it is 1 for a perfect fit
    and 0 otherwise.
    """
    group_cols = list(group_cols)
    e = with_errors(df, actual, estimate)
    y = F.col(actual).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("__abs").alias("mae"),
            F.sqrt(F.avg(F.col("__err") * F.col("__err"))).alias("rmse"),
            F.sum(F.col("__err") * F.col("__err")).alias("__sse"),
            (F.var_pop(y) * F.count(F.lit(1))).alias("__sst")]
    for t in thresholds:
        aggs.append((F.avg((F.col("__abs") <= F.lit(t)).cast("double")) * 100.0).alias(f"pct_within_{t}"))
    basic = e.groupBy(*group_cols).agg(*aggs)
    r2 = (F.when(F.col("__sst") > 0, 1.0 - F.col("__sse") / F.col("__sst"))
          .when(F.col("__sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    basic = basic.withColumn("r2", r2)
    med = exact_quantiles(e, "__abs", [0.5], group_cols, names=["median_ae"]).drop("n")
    out = join_on_groups(basic, med, group_cols)
    return out.select(*group_cols, "n", "mae", "rmse", "r2", "median_ae",
                      *[f"pct_within_{t}" for t in thresholds])


def error_segments(df: DataFrame, segment_col: str, actual: str = "actual", estimate: str = "estimate",
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Per segment: n, mean actual, MAE, exact median AE, mean and sample std of the error.

    Rows with a null segment are left out.
    """
    keys = list(group_cols) + [segment_col]
    e = with_errors(df.where(F.col(segment_col).isNotNull()), actual, estimate)
    basic = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(actual).cast("double")).alias("mean_actual"),
        F.avg("__abs").alias("mae"), F.avg("__err").alias("mean_error"),
        F.stddev_samp("__err").alias("std_error"))
    med = exact_quantiles(e, "__abs", [0.5], keys, names=["median_ae"]).drop("n")
    out = join_on_groups(basic, med, keys)
    std = F.when(F.col("n") > 1, F.col("std_error"))
    return out.select(*keys, "n", "mean_actual", "mae", "median_ae", "mean_error", std.alias("std_error"))


def residual_profile(df: DataFrame, actual: str = "actual", estimate: str = "estimate") -> DataFrame:
    """Mean, population std, extremes, quartiles, bias-adjusted skewness and excess kurtosis."""
    e = with_errors(df, actual, estimate)
    r = F.col("__err")
    basic = e.agg(F.count(r).alias("n"), F.avg(r).alias("mean"), F.stddev_pop(r).alias("std"),
                  F.min(r).alias("min"), F.max(r).alias("max"),
                  F.skewness(r).alias("__g1"), F.kurtosis(r).alias("__g2"))
    n = F.col("n").cast("double")
    g1 = F.when(n > 2, F.col("__g1") * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(n > 3, ((n + 1) * F.col("__g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    quart = exact_quantiles(e, "__err", [0.25, 0.5, 0.75], names=["q25", "q50", "q75"]).drop("n")
    out = join_on_groups(basic, quart, [])
    return out.select("n", "mean", "std", "min", "max", "q25", "q50", "q75",
                      g1.alias("skewness"), g2.alias("kurtosis"))


def worst_rows(df: DataFrame, k: int = 10, actual: str = "actual", estimate: str = "estimate",
               tiebreak: Sequence[str] = tuple(P.IDENTITY), extra: Sequence[str] = ("living_space", "rooms")) -> DataFrame:
    """The ``k`` rows with the largest absolute error, ranked 1..k (top-k, no global sort)."""
    e = df.withColumn("abs_error", F.abs(F.col(actual) - F.col(estimate)))
    order = [F.col("abs_error").desc()] + [F.col(c).asc() for c in tiebreak]
    top = e.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *tiebreak, actual, estimate, "abs_error", *extra)


def top_segments(df: DataFrame, segment_col: str, k: int = 10) -> list:
    """The ``k`` non-null segments with most rows, ties by segment ascending."""
    rows = (df.where(F.col(segment_col).isNotNull()).groupBy(segment_col).count()
            .orderBy(F.col("count").desc(), F.col(segment_col).asc()).limit(k).collect())
    return [r[0] for r in rows]
