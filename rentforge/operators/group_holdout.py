"""Hold out each group in turn, without a pass over the data per group.

Ridge regression and its preprocessing need only sums: counts, products of
columns and co-occurrences of categories. They are added up once per group; the
training sums of a hold-out are the total less the group's own. Numerics enter as
their known value and a missing flag, so every hold-out can apply its own fills
and scales afterwards. Medians without a group come from counts per bucket of
values, followed by a look into the one bucket that holds the middle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentforge.functions import expressions as X
from rentforge.functions.quantiles import approx_quantiles, exact_quantiles
from rentforge.operators.evaluation import join_on_groups, with_errors
from rentforge.operators.preprocess import UNKNOWN

BUCKETS = 256


def medians_without_each_group(df: DataFrame, columns: Sequence[str], group_col: str) -> pd.DataFrame:
    """Exact interpolated median of each column over all rows outside each non-null group.

    One value per group (rows) and column; NaN where no value is left.
    """
    long = df.select(F.col(group_col).alias("g"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in columns]))).where(~X.is_missing("x"))
    steps = [i / BUCKETS for i in range(1, BUCKETS)]
    edges = {r["c"]: sorted(set(r[2:])) for r in approx_quantiles(long, "x", steps, ["c"]).collect()}
    bucket = F.lit(0)
    for c, bounds in edges.items():
        place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda e: e < F.col("x")))
        bucket = F.when(F.col("c") == c, place).otherwise(bucket)
    counts = long.groupBy("c", "x", "g").agg(F.count(F.lit(1)).alias("n")).withColumn("b", bucket).persist()
    groups = [r[0] for r in df.where(F.col(group_col).isNotNull()).select(group_col).distinct().collect()]
    per_bucket = counts.groupBy("c", "b", "g").agg(F.sum("n").alias("n")).toPandas()

    wanted = []  # (column, bucket, group, rank within the bucket)
    for c, part in per_bucket.groupby("c"):
        total = np.bincount(part["b"], part["n"], len(edges[c]) + 1)
        own = {g: np.bincount(p["b"], p["n"], len(total)) for g, p in part.groupby("g")}
        for g in groups:
            ends = np.cumsum(total - own.get(g, 0))
            for rank in {int(ends[-1] - 1) // 2, int(ends[-1]) // 2} if ends[-1] else ():
                b = int(np.searchsorted(ends, rank, side="right"))
                wanted.append((c, b, g, int(rank - (ends[b - 1] if b else 0))))
    ranks = pd.DataFrame(wanted, columns=["c", "b", "g", "rank"])

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        c, b = pdf["c"].iloc[0], pdf["b"].iloc[0]
        x, at = np.unique(pdf["x"], return_inverse=True)
        total, out = np.bincount(at, pdf["n"], len(x)), []
        for r in ranks[(ranks["c"] == c) & (ranks["b"] == b)].itertuples():
            own = (pdf["g"] == r.g).to_numpy()
            left = np.cumsum(total - np.bincount(at[own], pdf["n"][own], len(x)))
            out.append((c, r.g, x[np.searchsorted(left, r.rank, side="right")]))
        return pd.DataFrame(out, columns=["c", "g", "x"])

    places = df.sparkSession.createDataFrame([*{(c, b) for c, b, *_ in wanted}] or [("", -1)], "c string, b int")
    found = counts.join(F.broadcast(places), ["c", "b"]).groupBy("c", "b").applyInPandas(pick, "c string, g string, x double")
    middle = found.toPandas().groupby(["g", "c"])["x"].mean().unstack("c")
    counts.unpersist()
    return middle.reindex(index=pd.Index(groups, dtype=object), columns=list(columns))


def _gram_entries(df: DataFrame, group_col: str, numeric: dict[str, float], categorical: Sequence[str], label: str) -> DataFrame:
    """Sums of products per group as ``(g, a, b, value)``, over columns named in ``a`` and ``b``.

    Columns are the constant, the label, each numeric's value (less a centre) and
    missing flag, and a flag per category, named ``feature=value``.
    """
    plain = {"": F.lit(1.0), "y": F.col(label).cast("double")}
    for f, centre in numeric.items():
        x = F.col(f).cast("double")
        plain[f] = F.when(X.is_missing(x), 0.0).otherwise(x - F.lit(centre))
        plain[f"{f}?"] = X.is_missing(x).cast("double")
    names = list(plain)
    data = df.select(F.col(group_col).alias("g"), *[c.alias(f"p{i}") for i, c in enumerate(plain.values())],
                     *[F.concat(F.lit(f"{f}="), F.coalesce(F.col(f), F.lit(UNKNOWN))).alias(f"c{i}")
                       for i, f in enumerate(categorical)])

    def sums(keyed: DataFrame, keys: list[str], products: dict[tuple[str, str], F.Column]) -> DataFrame:
        sums = keyed.groupBy("g", *keys).agg(*[F.sum(p).alias(f"s{i}") for i, p in enumerate(products.values())])
        entries = [F.struct((F.col(a) if a in keys else F.lit(a)).alias("a"), F.lit(b).alias("b"), F.col(f"s{i}").alias("value"))
                   for i, (a, b) in enumerate(products)]
        return sums.select("g", F.inline(F.array(*entries)))

    square = {(names[i], names[j]): F.col(f"p{i}") * F.col(f"p{j}") for i in range(len(names)) for j in range(i, len(names))}
    single = data.select("g", *[f"p{i}" for i in range(len(names))],
                         F.explode(F.array(*[f"c{i}" for i in range(len(categorical))])).alias("v"))
    pairs = data.select("g", F.inline(F.array(*[
        F.struct(F.col(f"c{i}").alias("a"), F.col(f"c{j}").alias("b")) for i, j in combinations_with_replacement(range(len(categorical)), 2)])))
    return (sums(data, [], square)
            .union(sums(single, ["v"], {("v", b): F.col(f"p{i}") for i, b in enumerate(names)}))
            .union(pairs.groupBy("g", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("value"))))


def ridge_without_each_group(df: DataFrame, group_col: str, numeric: Sequence[str], categorical: Sequence[str], label: str,
                             alpha: float = 1.0) -> DataFrame:
    """Ridge fits on all rows outside each non-null group, with preprocessing learnt from those rows.

    Rows ``(g, n_train, name, fill, weight)``: the intercept has an empty name, a
    numeric its own with the fill of missing values, a category ``feature=value``.
    The label's training median is the fill of the row named after the label.
    """
    middle = medians_without_each_group(df, [*numeric, label], group_col)
    centres = {f: float(np.nan_to_num(middle[f].mean())) for f in numeric}
    entries = _gram_entries(df, group_col, centres, categorical, label).persist()
    total = entries.groupBy("a", "b").agg(F.sum("value").alias("value")).toPandas()
    names = sorted({*total["a"], *total["b"]})
    place = pd.Index(names)

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(names), len(names)))
        a, b = place.get_indexer(rows["a"]), place.get_indexer(rows["b"])
        out[a, b] = rows["value"]
        out[b, a] = rows["value"]
        return out

    shared = df.sparkSession.sparkContext.broadcast((matrix(total), middle))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        whole, medians = shared.value
        g = pdf["g"].iloc[0]
        gram = whole - matrix(pdf)
        one, y = place.get_loc(""), place.get_loc("y")
        n = round(gram[one, one])
        if n == 0:
            return pd.DataFrame(columns=["g", "n_train", "name", "fill", "weight"])
        # Every design column as a mix of the summed columns.
        mix, slots, fills = [], [], []
        for f in numeric:
            column = np.zeros(len(names))
            fill = float(np.nan_to_num(medians.at[g, f]))
            column[place.get_loc(f)], column[place.get_loc(f"{f}?")] = 1.0, fill - centres[f]
            mean = column @ gram[:, one] / n
            spread = column @ gram @ column / n - mean * mean
            scale = np.sqrt(spread) if spread > 1e-12 * max(mean * mean, 1.0) else 1.0
            column[one] = -mean
            mix.append(column / scale)
            slots.append(f)
            fills.append(fill)
        for f in categorical:
            seen = [v for v in names if v.startswith(f"{f}=") and gram[place.get_loc(v), one] > 0.5]
            for v in seen[1:]:
                mix.append(np.eye(1, len(names), place.get_loc(v))[0])
                slots.append(v)
                fills.append(None)
        mix = np.array(mix)
        means, label_mean = mix @ gram[:, one] / n, gram[y, one] / n
        inner = mix @ gram @ mix.T - n * np.outer(means, means)
        weights = np.linalg.solve(inner + alpha * np.eye(len(mix)), mix @ gram[:, y] - n * means * label_mean)
        # Back to raw columns: the constant part of the scaled numerics joins the intercept.
        raw = weights @ mix
        intercept = label_mean - weights @ means + raw[one] - sum(raw[place.get_loc(f)] * centres[f] for f in numeric)
        weight = [raw[place.get_loc(s)] for s in slots]
        return pd.DataFrame({"g": g, "n_train": n, "name": ["", label, *slots], "fill": [None, medians.at[g, label], *fills],
                             "weight": [intercept, 0.0, *weight]})

    schema = "g string, n_train long, name string, fill double, weight double"
    fits = entries.where("g IS NOT NULL").groupBy("g").applyInPandas(fit, schema).checkpoint()
    entries.unpersist()
    return fits


def errors_without_each_group(df: DataFrame, group_col: str, numeric: Sequence[str], categorical: Sequence[str], label: str,
                              alpha: float = 1.0) -> DataFrame:
    """Errors on each non-null group of a ridge model, and of a median guess, that never saw it."""
    fits = ridge_without_each_group(df, group_col, numeric, categorical, label, alpha).withColumnRenamed("g", "__g")
    plain = fits.where(~F.contains("name", F.lit("="))).groupBy("__g").agg(
        F.first("n_train").alias("n_train"), F.map_from_entries(F.collect_list(F.struct("name", F.struct("fill", "weight")))).alias("w"))
    rows = df.join(F.broadcast(plain), F.col(group_col) == F.col("__g"))
    estimate = F.col("w")[""]["weight"]
    for f in numeric:
        x = F.col(f).cast("double")
        estimate = estimate + F.when(X.is_missing(x), F.col("w")[f]["fill"]).otherwise(x) * F.col("w")[f]["weight"]
    for f in categorical:
        slots = fits.where(F.col("name").startswith(f"{f}=")).select(
            "__g", F.col("name").alias(f"__{f}"), F.col("weight").alias(f"__w_{f}"))
        rows = rows.withColumn(f"__{f}", F.concat(F.lit(f"{f}="), F.coalesce(f, F.lit(UNKNOWN))))
        rows = rows.join(F.broadcast(slots), ["__g", f"__{f}"], "left")
        estimate = estimate + F.coalesce(f"__w_{f}", F.lit(0.0))
    scored = with_errors(rows.select(F.col("__g").alias(group_col), "n_train", F.col(label).alias("actual"), estimate.alias("estimate"),
                                     F.col("w")[label]["fill"].alias("guess")), "actual", "estimate").persist()
    report = scored.groupBy(group_col).agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg("__abs").alias("mae"),
        F.sqrt(F.avg(F.col("__err") ** 2)).alias("rmse"), F.avg("__err").alias("mean_error"),
        F.avg(F.abs(F.col("actual") - F.col("guess"))).alias("baseline_mae"))
    middle = exact_quantiles(scored, "__abs", [0.5], [group_col], names=["median_ae"]).drop("n")
    return join_on_groups(report, middle, [group_col]).select(
        group_col, "n_train", "n_test", "mae", "rmse", "median_ae", "mean_error", "baseline_mae")
