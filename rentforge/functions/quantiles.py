"""Exact interpolated quantiles that scale to very large and skewed groups.

Spark's ``percentile`` is exact but keeps every distinct value of a group in
one aggregation buffer, which does not survive a group holding a large share
of a 100 TB table. Here each target rank is first bracketed with
``percentile_approx`` (a fixed-size mergeable sketch); a second pass counts the
values below each bracket and collects only the values strictly inside it.
While a bracket still holds more than ``max_inside`` values, it is narrowed
again, so what one task collects doesn't grow with the data. Groups small enough
to sort outright skip the sketch and are collected whole. The brackets are a few
numbers per group: up to MAX_LOCAL_GROUPS groups they are broadcast, so values
are counted where they are and not shuffled by group.

The result equals linear interpolation between neighbouring order statistics
at position ``p * (n - 1)`` (DuckDB ``quantile_cont``, NumPy ``linear``).
NaN and null values are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")
MAX_LOCAL_GROUPS = 50_000
_GRID = 64


def _finite_values(df: DataFrame, value: str | Column, group_cols: Sequence[str]) -> DataFrame:
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    return (df.select(*[F.col(g) for g in group_cols], x.alias("__x"))
            .where(F.col("__x").isNotNull() & ~F.isnan("__x")))


def _pick(k: Column, c_lt: Column, c_eq_lo: Column, mid: Column, c_eq_hi: Column,
          lo: Column, hi: Column) -> Column:
    """Value of 0-based rank ``k`` given the counts around one bracket."""
    j = k - c_lt - c_eq_lo
    fail = F.raise_error(F.lit("quantile bracket missed its rank"))
    return (F.when(k < c_lt, fail.cast("double"))
            .when(k < c_lt + c_eq_lo, lo)
            .when(j < F.size(mid), F.element_at(mid, (j + 1).cast("int")))
            .when(j < F.size(mid) + c_eq_hi, hi)
            .otherwise(fail.cast("double")))


def _with_brackets(data: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Every value with the brackets of its group; null groups match."""
    d, s = data.alias("d"), stats.alias("s")
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(f"d.{g}").eqNullSafe(F.col(f"s.{g}"))
    return d.join(s, cond, "inner").select(
        *[F.col(f"d.{g}").alias(g) for g in group_cols], "d.__x",
        *[F.col(f"s.{c}") for c in stats.columns if c not in group_cols])


def _narrowed(data: DataFrame, known: list, schema, group_cols: Sequence[str], probs: Sequence[float],
              small_group: int, max_inside: int) -> list[tuple]:
    """Brackets that hold at most ``max_inside`` values each, or a single repeated value."""
    at = {name: i for i, name in enumerate(schema.names)}
    rows = [list(r) for r in known]
    steps = [i / _GRID for i in range(_GRID + 1)]
    while any(r[at["__n"]] > max(small_group, max_inside) for r in rows):
        big = [r for r in rows if r[at["__n"]] > max(small_group, max_inside)]
        x = F.col("__x")
        aggs = []
        for i in range(len(probs)):
            inside = (x > F.col(f"__lo{i}")) & (x < F.col(f"__hi{i}"))
            aggs += [F.count_if(x <= F.col(f"__lo{i}")).alias(f"__below{i}"), F.count_if(inside).alias(f"__in{i}"),
                     F.percentile_approx(F.when(inside, x), steps, 100 * _GRID).alias(f"__grid{i}")]
        local = F.broadcast(data.sparkSession.createDataFrame([tuple(r) for r in big], schema))
        counted = _with_brackets(data, local, group_cols).groupBy(*group_cols).agg(*aggs).collect()
        by_group = {tuple(r[g] for g in group_cols): r for r in counted}
        changed = False
        for r in big:
            found = by_group[tuple(r[at[g]] for g in group_cols)]
            for i, p in enumerate(probs):
                n_inside = found[f"__in{i}"]
                if n_inside <= max_inside:
                    continue
                first = int(p * (r[at["__n"]] - 1)) - found[f"__below{i}"]
                grid, share = found[f"__grid{i}"], _GRID / n_inside
                low, high = min(_GRID, int(first * share) - 1), int((first + 2) * share) + 2
                new = (grid[low] if low >= 0 else r[at[f"__lo{i}"]],
                       grid[high] if high <= _GRID else r[at[f"__hi{i}"]])
                changed |= new != (r[at[f"__lo{i}"]], r[at[f"__hi{i}"]])
                r[at[f"__lo{i}"]], r[at[f"__hi{i}"]] = new
        if not changed:
            break
    return [tuple(r) for r in rows]


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    group_cols: Sequence[str] = (), accuracy: int = 10000,
                    small_group: int = 20000, names: Sequence[str] | None = None,
                    max_inside: int = 1_000_000,
                    level: Callable[[Column], Column] | None = None) -> DataFrame:
    """Exact interpolated quantiles per group.

    Returns one row per group (or one row overall) with the group columns,
    ``n`` (count of non-null, non-NaN values) and one column per probability,
    named by ``names`` or ``q0``, ``q1``, ... Groups with no value are absent.

    ``level`` turns a group's ``n`` into its own probability, for quantiles that
    depend on the number of values. It may differ from ``probs`` by up to ``2 / n``.
    """
    group_cols = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    data = _finite_values(df, value, group_cols)
    eps = 1.0 / accuracy
    probe = []
    for p in probs:
        probe += [max(0.0, p - 3 * eps), min(1.0, p + 3 * eps)]

    stats = data.groupBy(*group_cols).agg(
        F.count("__x").alias("__n"),
        F.percentile_approx("__x", probe, accuracy).alias("__probe"))
    small = F.col("__n") <= small_group
    bracket_cols = []
    for i in range(len(probs)):
        bracket_cols.append(F.when(small, F.lit(-_INF)).otherwise(F.col("__probe")[2 * i]).alias(f"__lo{i}"))
        bracket_cols.append(F.when(small, F.lit(_INF)).otherwise(F.col("__probe")[2 * i + 1]).alias(f"__hi{i}"))
    stats = stats.select(*group_cols, "__n", *bracket_cols)

    if group_cols:
        known = stats.limit(MAX_LOCAL_GROUPS + 1).collect()
        if len(known) <= MAX_LOCAL_GROUPS:
            known = _narrowed(data, known, stats.schema, group_cols, probs, small_group, max_inside)
            stats = F.broadcast(df.sparkSession.createDataFrame(known, stats.schema))
        joined = _with_brackets(data, stats, group_cols)
    else:
        known = _narrowed(data, stats.collect(), stats.schema, [], probs, small_group, max_inside)
        stats = df.sparkSession.createDataFrame(known, stats.schema)
        row = stats.first()
        if row is None or row["__n"] == 0:
            return df.sparkSession.createDataFrame(
                [], "n bigint, " + ", ".join(f"{n} double" for n in names))
        joined = data.select("__x", *[F.lit(row[c]).alias(c) for c in stats.columns])

    keys = group_cols + [c for c in stats.columns if c not in group_cols]
    x = F.col("__x")
    aggs = []
    for i in range(len(probs)):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        aggs += [
            F.count_if(x < lo).alias(f"__clt{i}"),
            F.count_if(x == lo).alias(f"__ceqlo{i}"),
            F.count_if((x == hi) & (hi > lo)).alias(f"__ceqhi{i}"),
            F.array_sort(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"__mid{i}"),
        ]
    counted = joined.groupBy(*keys).agg(*aggs)

    n = F.col("__n")
    outs = []
    for i, p in enumerate(probs):
        pos = (F.lit(float(p)) if level is None else level(n)) * (n - 1).cast("double")
        k0 = F.floor(pos).cast("long")
        k1 = F.least(k0 + 1, n - 1)
        args = [F.col(f"__clt{i}"), F.col(f"__ceqlo{i}"), F.col(f"__mid{i}"),
                F.col(f"__ceqhi{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}")]
        v0 = _pick(k0, *args)
        v1 = _pick(k1, *args)
        frac = pos - k0.cast("double")
        outs.append(F.when(frac == 0, v0).otherwise(v0 + frac * (v1 - v0)).alias(names[i]))
    return counted.select(*group_cols, n.alias("n"), *outs)


def exact_quantile_values(df: DataFrame, value: str | Column, probs: Sequence[float],
                          **kwargs) -> tuple[int, list[float | None]]:
    """Global exact quantiles collected as Python numbers: ``(n, [q...])``."""
    row = exact_quantiles(df, value, probs, **kwargs).first()
    if row is None:
        return 0, [None] * len(probs)
    return int(row["n"]), [row[i + 1] for i in range(len(probs))]


def exact_median(df: DataFrame, value: str | Column, **kwargs) -> float | None:
    return exact_quantile_values(df, value, [0.5], **kwargs)[1][0]


def exact_running_medians(changes: DataFrame, times: Sequence[int], bins: int = 1000) -> DataFrame:
    """Exact medians of a changing collection of numbers at several ``times``.

    ``changes`` has ``(time, value, change)``: how many copies of ``value`` join
    (positive) or leave (negative) at ``time``. Returns ``(time, n, median)`` for
    each of ``times`` at which the collection isn't empty; a change counts from its
    own time on. Values are counted once per bin and time of change; only the bins
    that hold a median are then read value by value, so rows aren't repeated for
    every later time.
    """
    spark = changes.sparkSession
    net = changes.groupBy("time", "value").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    edges = net.agg(F.percentile_approx("value", [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    binned = Bucketizer(splits=[-_INF, *sorted(set(edges) or {0.0}), _INF], inputCol="value", outputCol="bin").transform(net)
    counts = binned.groupBy("time", "bin").agg(F.sum("change").alias("change")).collect()
    changed = np.array([r["time"] for r in counts], np.int64)
    place = np.array([r["bin"] for r in counts], np.int64)
    change = np.array([r["change"] for r in counts], np.int64)
    wanted = set()
    for time in times:
        known = changed <= time
        upto = np.cumsum(np.bincount(place[known], change[known], len(edges) + 2).round().astype(np.int64))
        n = int(upto[-1])
        for rank in {(n - 1) // 2, n // 2} if n else ():
            at = int(np.searchsorted(upto, rank, side="right"))
            wanted.add((time, n, rank - int(upto[at - 1] if at else 0), float(at)))
    # At most two rows for each time.
    ranks = F.broadcast(spark.createDataFrame(sorted(wanted), "at long, n long, rank long, bin double"))
    inside = binned.join(ranks, "bin").where(F.col("time") <= F.col("at")).groupBy("at", "n", "bin", "rank", "value").agg(
        F.sum("change").alias("copies"))
    upto = F.sum("copies").over(Window.partitionBy("at", "bin", "rank").orderBy("value"))
    middle = inside.withColumn("upto", upto).where(F.col("upto") > F.col("rank")).groupBy("at", "n", "bin", "rank").agg(
        F.min("value").alias("value"))
    return middle.groupBy(F.col("at").alias("time"), "n").agg(F.avg("value").alias("median"))


def approx_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                     group_cols: Sequence[str] = (), accuracy: int = 10000,
                     names: Sequence[str] | None = None) -> DataFrame:
    """One-pass approximate quantiles (rank error at most ``n / accuracy``)."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    data = _finite_values(df, value, group_cols)
    agg = data.groupBy(*group_cols).agg(
        F.count("__x").alias("n"),
        F.percentile_approx("__x", list(probs), accuracy).alias("__q"))
    return agg.select(*group_cols, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
