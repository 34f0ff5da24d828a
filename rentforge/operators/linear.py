"""Linear regression on the learned feature vector via distributed Gram statistics.

The design matrix is the scaled numerics followed by one-hot slots. Its
Gram statistics (``Z'Z``, ``Z'y`` and sums) need only built-in aggregations:
global sums for numeric pairs, per-category sums for numeric-by-slot entries
and co-occurrence counts for slot pairs of two features. Each of these is
combined on the map side, so one pass handles any number of rows, and the
result is bounded by the vocabularies. The small ``d x d`` problem is then
solved on the driver:

* ordinary least squares: minimum-norm solution (``lstsq``),
* ridge: ``(C + alpha I) w = c`` with an unpenalised intercept. The feature with
  most categories is eliminated first: a row has one of them at most, so their block
  is diagonal, and only the other features' ``d x d`` problem is left,
* lasso / elastic net: coordinate descent on the covariance form
  (Friedman, Hastie and Tibshirani, 2010).

The fitted model is a single SQL expression, so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentforge.operators.preprocess import FittedPreprocessor, cat_col, num_col, sql_double, sql_weights


@dataclass
class GramStats:
    n: float
    z_sum: np.ndarray
    zz: np.ndarray
    zy: np.ndarray
    y_sum: float
    yy: float

    def centered(self):
        zbar = self.z_sum / self.n
        ybar = self.y_sum / self.n
        C = self.zz - self.n * np.outer(zbar, zbar)
        c = self.zy - self.n * zbar * ybar
        syy = self.yy - self.n * ybar * ybar
        return zbar, ybar, C, c, syy


def gram_statistics(df: DataFrame, prep: FittedPreprocessor, label: str) -> GramStats:
    """Gram statistics of the preprocessed design matrix of ``df``."""
    data = prep.prepared(df).withColumn("__y", F.col(label).cast("double"))
    nums = [num_col(f) for f in prep.numeric]
    positions = prep.positions()
    d = len(positions)
    slot_pos = {(f, v): p for p, f, v in positions if v is not None}
    k = len(nums)

    aggs = [F.count(F.lit(1)).alias("n"), F.sum("__y").alias("y"), F.sum(F.col("__y") * F.col("__y")).alias("yy")]
    for i, a in enumerate(nums):
        aggs.append(F.sum(a).alias(f"s{i}"))
        aggs.append(F.sum(F.col(a) * F.col("__y")).alias(f"sy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(a) * F.col(nums[j])).alias(f"p{i}_{j}"))
    g = data.agg(*aggs).first()
    n = float(g["n"])
    z_sum, zz, zy = np.zeros(d), np.zeros((d, d)), np.zeros(d)
    for i in range(k):
        z_sum[i] = g[f"s{i}"] or 0.0
        zy[i] = g[f"sy{i}"] or 0.0
        for j in range(i, k):
            zz[i, j] = zz[j, i] = g[f"p{i}_{j}"] or 0.0

    cats = [f for f in prep.categorical if prep.slots(f)]
    if cats:
        singles = data.select(*nums, "__y", F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(cat_col(f)).alias("value")) for f in cats])))
        per_value = singles.groupBy("feature", "value").agg(
            F.count(F.lit(1)).alias("c"), F.sum("__y").alias("y"), *[F.sum(a).alias(f"s{i}") for i, a in enumerate(nums)])
        for r in per_value.collect():
            p = slot_pos.get((r["feature"], r["value"]))
            if p is None:
                continue
            z_sum[p] += r["c"]
            zz[p, p] += r["c"]
            zy[p] += r["y"] or 0.0
            for i in range(k):
                zz[i, p] = zz[p, i] = zz[i, p] + (r[f"s{i}"] or 0.0)
        pairs = list(combinations(cats, 2))
        if pairs:
            pair_rows = data.select(F.inline(F.array(*[
                F.struct(F.lit(a).alias("fa"), F.col(cat_col(a)).alias("va"),
                         F.lit(b).alias("fb"), F.col(cat_col(b)).alias("vb")) for a, b in pairs])))
            for r in pair_rows.groupBy("fa", "va", "fb", "vb").count().collect():
                pa, pb = slot_pos.get((r["fa"], r["va"])), slot_pos.get((r["fb"], r["vb"]))
                if pa is None or pb is None:
                    continue
                zz[pa, pb] += r["count"]
                zz[pb, pa] += r["count"]
    return GramStats(n=n, z_sum=z_sum, zz=zz, zy=zy, y_sum=float(g["y"] or 0.0), yy=float(g["yy"] or 0.0))


def solve_ols(stats: GramStats) -> tuple[float, np.ndarray]:
    zbar, ybar, C, c, _ = stats.centered()
    w = np.linalg.lstsq(C, c, rcond=None)[0]
    return float(ybar - zbar @ w), w


def sums_by_category(df: DataFrame, prep: FittedPreprocessor, others: FittedPreprocessor, feature: str,
                     label: str) -> DataFrame:
    """Per category of ``feature`` that has a slot: sums over its rows of one, of the other slots and of the label.

    Only sums that are not zero are kept: ``at`` has their positions, ``total`` the sums.
    """
    size = len(others.feature_names())
    rows = df.withColumns({"__category": prep.category(feature), "__label": F.col(label).cast("double")})
    ends = rows.select("__category", F.inline(F.array(
        F.struct(F.lit(0).alias("position"), F.lit(1.0).alias("value")),
        F.struct(F.lit(size + 1).alias("position"), F.col("__label").alias("value")))))
    if size:
        ends = ends.union(others.long_form(rows, ["__category"]).withColumn("position", F.col("position") + 1))
    totals = ends.groupBy("__category", "position").agg(F.sum("value").alias("value"))
    entries = F.collect_list(F.struct("position", "value"))
    return (totals.where(F.col("__category") != prep.categories[feature][0]).groupBy("__category").agg(entries.alias("e"))
            .select(F.col("__category").alias("category"), F.col("e.position").alias("at"), F.col("e.value").alias("total")))


def fit_ridge(df: DataFrame, prep: FittedPreprocessor, label: str, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of ridge regression, for any number of categories in one of the features."""
    largest = max(prep.categorical, key=lambda f: len(prep.slots(f)), default=None)
    others = replace(prep, categorical=[f for f in prep.categorical if f != largest])
    stats = gram_statistics(df, others, label)
    size = len(stats.z_sum)
    # Rows and columns: intercept, slots of the other features, label.
    system = np.zeros((size + 1, size + 2))
    system[0] = [stats.n, *stats.z_sum, stats.y_sum]
    system[1:, 0], system[1:, 1:-1], system[1:, -1] = stats.z_sum, stats.zz + alpha * np.eye(size), stats.zy
    if largest is None or not prep.slots(largest):
        solved = np.linalg.solve(system[:, :-1], system[:, -1])
        return float(solved[0]), solved[1:]
    sums = sums_by_category(df, prep, others, largest, label).checkpoint()

    def eliminated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = np.zeros((size + 1, size + 2))
        for pdf in batches:
            for at, total in zip(pdf["at"], pdf["total"]):
                row = np.zeros(size + 2)
                row[at] = total
                held = np.flatnonzero(row)
                inner = held[held <= size]
                taken[np.ix_(inner, held)] += np.outer(row[inner], row[held]) / (row[0] + alpha)
        yield pd.DataFrame({"row": np.arange(size + 1), "sums": list(taken)})

    parts = sums.mapInPandas(eliminated, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "x"))
    taken = parts.groupBy("row", "column").agg(F.sum("x").alias("x")).toPandas()
    system[taken["row"], taken["column"]] -= taken["x"]
    solved = np.linalg.solve(system[:, :-1], system[:, -1])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The label's sum less what the other slots explain.
        signs = np.append(-solved, 1.0)
        for pdf in batches:
            count = np.array([total[at == 0][0] for at, total in zip(pdf["at"], pdf["total"])])
            rest = np.array([signs[at] @ total for at, total in zip(pdf["at"], pdf["total"])])
            yield pd.DataFrame({"category": pdf["category"], "weight": rest / (count + alpha)})

    own = sums.mapInPandas(weigh, "category string, weight double").toPandas().set_index("category")["weight"]
    inner = dict(zip(others.feature_names(), solved[1:]))
    weights = [inner[f"num__{f}"] for f in prep.numeric]
    for f in prep.categorical:
        weights += own[prep.slots(f)].tolist() if f == largest else [inner[f"cat__{f}_{v}"] for v in prep.slots(f)]
    return float(solved[0]), np.array(weights)


def solve_elastic_net(stats: GramStats, alpha: float, l1_ratio: float, tol: float = 1e-12,
                      max_sweeps: int = 100000) -> tuple[float, np.ndarray]:
    """Minimise ``(1/2n)|y - b - Zw|^2 + alpha*r*|w|_1 + alpha*(1-r)/2*|w|^2``."""
    zbar, ybar, C, c, syy = stats.centered()
    n = stats.n
    d = len(c)
    w = np.zeros(d)
    Cw = np.zeros(d)
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    diag = np.diag(C) / n

    def objective(w):
        return (syy - 2 * w @ c + w @ C @ w) / (2 * n) + l1 * np.abs(w).sum() + 0.5 * l2 * (w @ w)

    prev = objective(w)
    for _ in range(max_sweeps):
        max_step = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = (c[j] - Cw[j]) / n + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2)
            step = new - w[j]
            if step != 0.0:
                Cw += C[:, j] * step
                w[j] = new
                max_step = max(max_step, abs(step))
        cur = objective(w)
        if max_step < 1e-9 or abs(prev - cur) <= tol * max(1.0, abs(cur)):
            break
        prev = cur
    return float(ybar - zbar @ w), w


@dataclass
class LinearFit:
    prep: FittedPreprocessor
    intercept: float
    weights: np.ndarray

    def sql_expression(self) -> str:
        terms = [sql_double(self.intercept)]
        for i, f in enumerate(self.prep.numeric):
            terms.append(f"{sql_double(self.weights[i])} * `{num_col(f)}`")
        pos = len(self.prep.numeric)
        for f in self.prep.categorical:
            slots = self.prep.slots(f)
            if slots:
                weights = dict(zip(slots, self.weights[pos:pos + len(slots)].tolist()))
                terms.append(f"coalesce({sql_weights(weights, cat_col(f))}, 0D)")
            pos += len(slots)
        return " + ".join(terms)

    def stage(self, prediction_col: str = "prediction") -> SQLTransformer:
        return SQLTransformer(statement=f"SELECT *, {self.sql_expression()} AS `{prediction_col}` FROM __THIS__")

    def predict_column(self) -> Column:
        return F.expr(self.sql_expression())


def fit_linear(df: DataFrame, prep: FittedPreprocessor, label: str, kind: str = "ols",
               alpha: float = 1.0, l1_ratio: float = 0.5) -> LinearFit:
    """Fit ``ols``, ``ridge``, ``lasso`` or ``elasticnet`` on the preprocessed design matrix."""
    if kind == "ridge":
        return LinearFit(prep, *fit_ridge(df, prep, label, alpha))
    stats = gram_statistics(df, prep, label)
    if kind == "ols":
        b, w = solve_ols(stats)
    elif kind == "lasso":
        b, w = solve_elastic_net(stats, alpha, 1.0)
    elif kind == "elasticnet":
        b, w = solve_elastic_net(stats, alpha, l1_ratio)
    else:
        raise ValueError(f"unknown linear model: {kind}")
    return LinearFit(prep, b, w)
