"""Imported tree ensembles: scoring and path-dependent Shapley values.

An ensemble arrives as a node table (one row per node). Its size is fixed by
the model, not by the data, so it is checked against a bound, flattened into
NumPy arrays once and shipped to executors as a broadcast variable. Rows are
scored per Arrow batch by ``mapInPandas``: every tree of the model advances
one level per step for the whole batch, so the Python work per batch is a
few dozen vectorised gathers regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest node table accepted for broadcasting to every executor.
MAX_BROADCAST_NODES = 5_000_000


@dataclass
class TreeEnsemble:
    """Flat arrays of one ensemble; node ``i`` of the model is position ``i``."""

    model_id: int
    name: str
    expm1: bool
    features: list[str]
    feature: np.ndarray       # index into ``features``; -1 on leaves
    threshold: np.ndarray
    default_left: np.ndarray
    left: np.ndarray          # flat index of the left child; self on leaves
    right: np.ndarray
    leaf_value: np.ndarray    # 0 on split nodes
    cover: np.ndarray
    roots: np.ndarray         # flat index of each tree's root
    depth: int                # longest root-to-leaf path
    tree_of: np.ndarray       # tree position of every node
    order: list               # per tree, its nodes in parent-before-child order
    compiled: object = None   # lookup tables of the trees small enough to tabulate

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def _walk(self, X: np.ndarray, root: int) -> np.ndarray:
        # Leaves point to themselves, so rows that reached one simply stay.
        n = X.shape[0]
        node = np.full(n, root, dtype=np.int64)
        rows = np.arange(n)
        for _ in range(self.depth):
            f = self.feature[node]
            if not (f >= 0).any():
                break
            x = X[rows, np.maximum(f, 0)]
            with np.errstate(invalid="ignore"):
                go_left = np.where(np.isnan(x), self.default_left[node], x <= self.threshold[node])
            node = np.where(go_left, self.left[node], self.right[node])
        return node

    def raw_sum(self, X: np.ndarray) -> np.ndarray:
        """Sum of reached leaves; tabulated trees by lookup, the rest by walking."""
        if self.compiled is None:
            self.compiled = compile_trees(self)
        comp = self.compiled
        total = comp.raw_sum(X) if comp.trees.size else np.zeros(X.shape[0])
        for k in comp.walked:
            total += self.leaf_value[self._walk(X, self.roots[k])]
        return total

    def estimate(self, X: np.ndarray) -> np.ndarray:
        raw = self.raw_sum(X)
        return np.expm1(raw) if self.expm1 else raw

    def subset_values(self, X: np.ndarray, trees: Sequence[int] | None = None) -> np.ndarray:
        """``v(S)`` of all or the given ``trees`` for every feature subset ``S`` (bit ``i`` = feature ``i``), shape ``(2^M, n)``.

        ``v(S)`` is the expected raw sum when features in ``S`` take the row's
        values and the others are unknown: at a split on a feature outside
        ``S`` both branches count, weighted by child cover over node cover.
        """
        n, m = X.shape[0], len(self.features)
        n_sets = 1 << m
        in_set = np.array([[(s >> f) & 1 for f in range(m)] for s in range(n_sets)], dtype=bool)
        values = np.zeros((n_sets, n))
        for tree_order in self.order if trees is None else [self.order[k] for k in trees]:
            # Only the current tree's open nodes hold weights at any time.
            weight = {int(tree_order[0]): np.ones((n_sets, n))}
            for j in tree_order:
                w = weight.pop(int(j), None)
                if w is None:
                    continue
                f = self.feature[j]
                if f < 0:
                    values += w * self.leaf_value[j]
                    continue
                x = X[:, f]
                with np.errstate(invalid="ignore"):
                    go_left = np.where(np.isnan(x), self.default_left[j], x <= self.threshold[j])
                l, r = int(self.left[j]), int(self.right[j])
                c = float(self.cover[j])
                share_l = self.cover[l] / c if c > 0 else 0.5
                share_r = self.cover[r] / c if c > 0 else 0.5
                follow = in_set[:, f][:, None]
                weight[l] = weight.get(l, 0.0) + w * np.where(follow, go_left[None, :], share_l)
                weight[r] = weight.get(r, 0.0) + w * np.where(follow, ~go_left[None, :], share_r)
        return values


# Trees whose lookup table would exceed this many cells are walked instead.
MAX_TABLE_CELLS = 1 << 16


@dataclass
class CompiledTrees:
    """Trees as lookup tables over per-feature threshold bins.

    A value's bin is the number of the model's thresholds below it (NaN has a
    bin of its own), found once per feature with a binary search. Each tree maps
    those bins to its own coarser bins, combines them into a cell and reads the
    leaf value of that cell. This replaces a level-by-level walk with a few
    large gathers.
    """

    thresholds: list      # per feature, sorted distinct thresholds
    maps: list            # per feature, (trees, len(thresholds) + 2) local bins
    strides: list         # per feature, (trees,) cell strides
    offsets: np.ndarray   # start of each tree's table in ``values``
    values: np.ndarray
    trees: np.ndarray     # tree positions held as tables
    walked: np.ndarray    # tree positions left to walking
    contributions: np.ndarray | None = None  # per feature, its Shapley value in every cell of ``values``

    def cells(self, X: np.ndarray, chunk_cells: int = 4_000_000) -> Iterator[tuple[slice, np.ndarray]]:
        """Stretches of rows with the place in ``values`` that each tree reaches for them."""
        n = X.shape[0]
        bins = []
        for f, u in enumerate(self.thresholds):
            x = X[:, f]
            b = np.searchsorted(u, x, side="left")
            b[np.isnan(x)] = len(u) + 1
            bins.append(b)
        step = max(1, chunk_cells // max(1, len(self.trees)))
        for start in range(0, n, step):
            sl = slice(start, start + step)
            cell = np.zeros((len(self.trees), min(step, n - start)), dtype=np.int64)
            for f in range(len(self.thresholds)):
                cell += self.maps[f][:, bins[f][sl]] * self.strides[f][:, None]
            yield sl, self.offsets[:, None] + cell

    def raw_sum(self, X: np.ndarray) -> np.ndarray:
        total = np.zeros(X.shape[0])
        for rows, cell in self.cells(X):
            total[rows] = self.values[cell].sum(axis=0)
        return total

    def shapley(self, X: np.ndarray) -> np.ndarray:
        """Shapley values of the tabulated trees, shape ``(features, rows)``."""
        phi = np.zeros((X.shape[1], X.shape[0]))
        for rows, cell in self.cells(X):
            for i, table in enumerate(self.contributions):
                phi[i, rows] = table[cell].sum(axis=0)
        return phi


# Models with more inputs than this are walked: one gather per input and tree would cost more.
MAX_TABLE_FEATURES = 16


def compile_trees(ens: "TreeEnsemble", max_cells: int = MAX_TABLE_CELLS,
                  max_features: int = MAX_TABLE_FEATURES, with_contributions: bool = False) -> CompiledTrees:
    """Lookup tables of the trees, on request with the Shapley values of every cell."""
    m = len(ens.features)
    if m > max_features:
        empty = np.zeros(0, dtype=np.int64)
        return CompiledTrees([np.zeros(0)] * m, [np.zeros((0, 2), dtype=np.int64)] * m,
                             [empty] * m, empty, np.zeros(0), empty, np.arange(len(ens.roots)))
    per_tree = []
    for k, nodes in enumerate(ens.order):
        splits = [j for j in nodes if ens.feature[j] >= 0]
        local = {}
        ok = True
        for j in splits:
            t = ens.threshold[j]
            if not np.isfinite(t):
                ok = False
                break
            local.setdefault(int(ens.feature[j]), set()).add(float(t))
        sizes = [len(local[f]) + 2 if f in local else 1 for f in range(m)]
        cells = int(np.prod(sizes))
        per_tree.append((k, ok and cells <= max_cells, {f: sorted(v) for f, v in local.items()}, sizes))
    tab = [t for t in per_tree if t[1]]
    walked = np.array([t[0] for t in per_tree if not t[1]], dtype=np.int64)
    uniq = [np.array(sorted({v for t in tab for v in t[2].get(f, [])}), dtype=float) for f in range(m)]
    maps = [np.zeros((len(tab), len(uniq[f]) + 2), dtype=np.int64) for f in range(m)]
    strides = [np.zeros(len(tab), dtype=np.int64) for _ in range(m)]
    offsets, values, pos = np.zeros(len(tab), dtype=np.int64), [], 0
    contributions = [np.zeros((m, 0))]
    for i, (k, _, local, sizes) in enumerate(tab):
        reps = []
        stride = 1
        for f in reversed(range(m)):
            strides[f][i] = stride
            stride *= sizes[f]
        for f in range(m):
            if f in local:
                idx = np.searchsorted(uniq[f], np.array(local[f]))
                maps[f][i, :len(uniq[f]) + 1] = np.searchsorted(idx, np.arange(len(uniq[f]) + 1), side="left")
                maps[f][i, len(uniq[f]) + 1] = len(local[f]) + 1
                reps.append(np.array(local[f] + [np.inf, np.nan]))
            else:
                reps.append(np.array([0.0]))
        used = [f for f in range(m) if f in local]
        grid = np.zeros((int(np.prod(sizes)), m))
        if used:
            mesh = np.meshgrid(*[reps[f] for f in used], indexing="ij")
            for f, g in zip(used, mesh):
                grid[:, f] = g.ravel()
        leaves = ens._walk(grid, ens.roots[k])
        offsets[i] = pos
        values.append(ens.leaf_value[leaves])
        if with_contributions:
            contributions.append(shapley_from_subsets(ens.subset_values(grid, [k]), m))
        pos += len(leaves)
    return CompiledTrees(uniq, maps, strides, offsets,
                         np.concatenate(values) if values else np.zeros(0),
                         np.array([t[0] for t in tab], dtype=np.int64), walked,
                         np.concatenate(contributions, axis=1) if with_contributions else None)


def shapley_from_subsets(values: np.ndarray, m: int) -> np.ndarray:
    """Exact Shapley values of ``m`` players from ``v(S)`` for all subsets, shape ``(m, n)``."""
    phi = np.zeros((m, values.shape[1]))
    for i in range(m):
        others = [f for f in range(m) if f != i]
        for k in range(m):
            weight = factorial(k) * factorial(m - k - 1) / factorial(m)
            for subset in combinations(others, k):
                s = sum(1 << f for f in subset)
                phi[i] += weight * (values[s | (1 << i)] - values[s])
    return phi


def _flatten(model_row: dict, nodes: pd.DataFrame) -> TreeEnsemble:
    """Flat arrays of one model's node table.

    Tolerates damaged tables: a node without a split feature is a leaf; a
    missing leaf value counts as 0; a missing child leads to an extra dead-end
    leaf worth 0; a missing threshold or default direction sends values right.
    """
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    features = list(model_row["features"])
    fidx = {f: i for i, f in enumerate(features)}
    key = {(t, n): i for i, (t, n) in enumerate(zip(nodes.tree_id, nodes.node_id))}
    size = len(nodes)
    dead = size  # the shared dead-end leaf
    feature = np.full(size + 1, -1, dtype=np.int64)
    left = np.arange(size + 1)
    right = np.arange(size + 1)

    def child(t, c):
        if c is None or pd.isna(c):
            return dead
        return key.get((t, int(c)), dead)

    for i, (t, sf, lc, rc) in enumerate(zip(nodes.tree_id, nodes.split_feature, nodes.left_child, nodes.right_child)):
        if sf is None or (isinstance(sf, float) and np.isnan(sf)):
            continue
        if sf not in fidx:
            raise ValueError(f"model {model_row['model_id']} splits on unknown feature {sf!r}")
        feature[i] = fidx[sf]
        left[i] = child(t, lc)
        right[i] = child(t, rc)
    tree_ids = sorted(nodes.tree_id.unique())
    roots = np.array([key.get((t, 0), dead) for t in tree_ids])
    tree_pos = {t: k for k, t in enumerate(tree_ids)}
    tree_of = np.array([tree_pos[t] for t in nodes.tree_id] + [-1])
    # Breadth-first order per tree gives parents before children; also the depth.
    order, depth = [], 0
    for root in roots:
        tree_order, level, frontier, seen = [], 0, [root], set()
        while frontier:
            frontier = [j for j in frontier if j not in seen or j == dead]
            seen.update(frontier)
            tree_order.extend(frontier)
            frontier = [c for j in frontier if feature[j] >= 0 for c in (left[j], right[j])]
            if frontier:
                level += 1
        order.append(np.array(tree_order))
        depth = max(depth, level)
    threshold = np.append(nodes.threshold.astype("float64").to_numpy(), np.nan)
    default_left = np.append(nodes.default_left.astype("boolean").fillna(False).to_numpy(dtype=bool), False)
    leaf_value = np.append(nodes.leaf_value.astype("float64").fillna(0.0).to_numpy(), 0.0)
    cover = np.append(nodes.cover.astype("float64").fillna(0.0).to_numpy(), 0.0)
    return TreeEnsemble(
        model_id=int(model_row["model_id"]), name=model_row["name"], expm1=bool(model_row["expm1"]),
        features=features, feature=feature, threshold=threshold, default_left=default_left,
        left=left, right=right, leaf_value=np.where(feature < 0, leaf_value, 0.0), cover=cover,
        roots=roots, depth=depth, tree_of=tree_of, order=order)


def load_ensembles(models: DataFrame, nodes: DataFrame, model_ids: Sequence[int] | None = None,
                   max_nodes: int = MAX_BROADCAST_NODES) -> dict[int, TreeEnsemble]:
    """Collect the node tables of the chosen models into flat ensembles.

    The node count is checked first: model state is broadcast, so it must be
    bounded; a larger table raises instead of overwhelming the driver.
    """
    if model_ids is not None:
        ids = [int(m) for m in model_ids]
        models = models.where(F.col("model_id").isin(ids))
        nodes = nodes.where(F.col("model_id").isin(ids))
    n_nodes = nodes.count()
    if n_nodes > max_nodes:
        raise ValueError(f"{n_nodes} tree nodes exceed the broadcast bound of {max_nodes}")
    # Rows repeating a (model, tree, node) key are copies; the table is bounded, so drop them here.
    node_pdf = nodes.toPandas().drop_duplicates(["model_id", "tree_id", "node_id"])
    out = {}
    for row in models.collect():
        part = node_pdf[node_pdf.model_id == row["model_id"]]
        ens = _flatten(row.asDict(), part)
        ens.compiled = compile_trees(ens)
        out[int(row["model_id"])] = ens
    if model_ids is not None:
        missing = set(int(m) for m in model_ids) - set(out)
        if missing:
            raise ValueError(f"unknown tree models: {sorted(missing)}")
    return out


SPREAD_BYTES = 64 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over at least the cluster's default parallelism before a CPU-heavy kernel.

    Large inputs already have many partitions and pass unchanged; a small
    input held in one file would otherwise run the kernel in a single task.
    The planner's size estimate decides, so no job runs.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < target * SPREAD_BYTES:
        return df.repartition(target)
    return df


def feature_matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Float matrix of the given columns; null becomes NaN (missing)."""
    return np.column_stack([pd.to_numeric(pdf[c], errors="coerce").astype("float64").to_numpy()
                            for c in columns]) if len(pdf) else np.zeros((0, len(columns)))


def score_ensembles(df: DataFrame, ensembles: dict[int, TreeEnsemble],
                    feature_cols: dict[str, str] | None = None, keep: Sequence[str] | None = None,
                    with_model_id: bool = True) -> DataFrame:
    """Score every row with every ensemble: one output row per model and input row.

    ``feature_cols`` maps a model feature to the input column holding it
    (default: same name). Output: ``model_id`` (optional), the kept columns,
    ``raw_sum`` (sum of reached leaves) and ``estimate`` (``expm1`` of it when
    the model is on a log scale).
    """
    spark = df.sparkSession
    keep = list(keep) if keep is not None else list(df.columns)
    first = next(iter(ensembles.values()))
    feature_cols = feature_cols or {f: f for f in first.features}
    sources = [feature_cols.get(f, f) for f in first.features]
    for e in ensembles.values():
        if e.features != first.features:
            raise ValueError("ensembles scored together must share their feature list")
    needed = list(dict.fromkeys(keep + sources))
    inp = spread(df.select(*needed))
    in_fields = {f.name: f for f in inp.schema.fields}
    out_fields = ([T.StructField("model_id", T.LongType())] if with_model_id else []) + \
        [in_fields[c] for c in keep] + \
        [T.StructField("raw_sum", T.DoubleType()), T.StructField("estimate", T.DoubleType())]
    schema = T.StructType(out_fields)
    shared = spark.sparkContext.broadcast(ensembles)

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for pdf in batches:
            X = feature_matrix(pdf, sources)
            for mid, ens in models.items():
                raw = ens.raw_sum(X)
                out = pdf[keep].copy()
                if with_model_id:
                    out.insert(0, "model_id", mid)
                out["raw_sum"] = raw
                out["estimate"] = np.expm1(raw) if ens.expm1 else raw
                yield out

    return inp.mapInPandas(kernel, schema)


def tree_shap(df: DataFrame, ensemble: TreeEnsemble, id_cols: Sequence[str],
              feature_cols: dict[str, str] | None = None) -> DataFrame:
    """Path-dependent Shapley contribution of every feature for every row.

    Output: ``id_cols``, ``feature``, ``contribution``, ``expected_value``
    (``v`` of the empty set), ``raw_sum`` (the model's raw-scale sum) and
    ``rank`` (1 = largest absolute contribution of the row, ties by name).

    Contributions add up over trees, and a tree gives all rows in the same threshold
    bins the same ones. They are worked out once per cell of its lookup table.
    """
    spark = df.sparkSession
    ensemble = replace(ensemble, compiled=compile_trees(ensemble, with_contributions=True))
    expected = float(ensemble.subset_values(np.zeros((1, len(ensemble.features))))[0, 0])
    feature_cols = feature_cols or {f: f for f in ensemble.features}
    sources = [feature_cols.get(f, f) for f in ensemble.features]
    inp = spread(df.select(*list(dict.fromkeys(list(id_cols) + sources))))
    in_fields = {f.name: f for f in inp.schema.fields}
    schema = T.StructType([in_fields[c] for c in id_cols] + [
        T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("expected_value", T.DoubleType()), T.StructField("raw_sum", T.DoubleType()),
        T.StructField("rank", T.IntegerType())])
    shared = spark.sparkContext.broadcast(ensemble)
    names = list(ensemble.features)
    ids = list(id_cols)

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ens = shared.value
        m = len(names)
        for pdf in batches:
            if pdf.empty:
                continue
            X = feature_matrix(pdf, sources)
            phi, full = np.zeros((m, len(pdf))), ens.raw_sum(X)
            if ens.compiled.trees.size:
                phi += ens.compiled.shapley(X)
            if ens.compiled.walked.size:
                phi += shapley_from_subsets(ens.subset_values(X, ens.compiled.walked), m)
            # Rank 1 is the largest absolute contribution; ties by feature name.
            order = sorted(range(m), key=lambda i: names[i])
            keys = np.stack([-np.abs(phi[i]) for i in order], axis=1)
            ranks = np.empty((phi.shape[1], m), dtype=np.int32)
            ranks[np.arange(phi.shape[1])[:, None], np.argsort(keys, axis=1, kind="stable")] = np.arange(1, m + 1)
            for pos, i in enumerate(order):
                out = pdf[ids].copy()
                out["feature"] = names[i]
                out["contribution"] = phi[i]
                out["expected_value"] = expected
                out["raw_sum"] = full
                out["rank"] = ranks[:, pos]
                yield out

    return inp.mapInPandas(kernel, schema)


def _distinct_rows(a: np.ndarray):
    """Distinct rows of a float matrix (NaN equal to NaN) and the index of each row's copy."""
    if a.shape[1] == 0:
        return a[:1], np.zeros(a.shape[0], dtype=np.int64)
    view = np.ascontiguousarray(a).view(np.dtype((np.void, a.dtype.itemsize * a.shape[1]))).ravel()
    _, first, inverse = np.unique(view, return_index=True, return_inverse=True)
    return a[first], inverse.ravel()


# Rows explained together, and composite inputs scored at once.
ROWS_TOGETHER = 500_000
INPUTS_AT_ONCE = 500_000


def gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``rows``, but for the last one."""
    waiting, n = [], 0
    for pdf in batches:
        waiting.append(pdf)
        n += len(pdf)
        if n >= rows:
            yield pd.concat(waiting, ignore_index=True)
            waiting, n = [], 0
    if n:
        yield pd.concat(waiting, ignore_index=True)


def background_shapley(df: DataFrame, predict, background: np.ndarray, feature_cols: Sequence[str],
                       id_cols: Sequence[str]) -> DataFrame:
    """Exact Shapley values of any model against a fixed background sample.

    ``v(S)`` is the mean model output over background rows with the features
    outside ``S`` replaced by the background's values. ``predict`` maps a float
    matrix (columns in ``feature_cols`` order, NaN = missing) to outputs and is
    treated as a black box; each distinct composite input of many rows is scored once.
    Output: ``id_cols``, ``feature``, ``contribution``, ``base_value``, ``value``.
    """
    spark = df.sparkSession
    inp = spread(df.select(*list(dict.fromkeys(list(id_cols) + list(feature_cols)))))
    in_fields = {f.name: f for f in inp.schema.fields}
    schema = T.StructType([in_fields[c] for c in id_cols] + [
        T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()), T.StructField("value", T.DoubleType())])
    shared = spark.sparkContext.broadcast(cloudpickle.dumps((predict, np.asarray(background, dtype=float))))
    names, ids = list(feature_cols), list(id_cols)

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, B = cloudpickle.loads(shared.value)
        m, nb = len(names), B.shape[0]
        base = float(np.mean(f(B))) if nb else float("nan")
        for pdf in gathered(batches, ROWS_TOGETHER):
            X = feature_matrix(pdf, names)
            n = X.shape[0]
            values = np.empty((1 << m, n))
            values[0] = base
            values[(1 << m) - 1] = f(X)
            for s in range(1, (1 << m) - 1):
                inside = [j for j in range(m) if (s >> j) & 1]
                outside = [j for j in range(m) if not (s >> j) & 1]
                # Score each distinct pair (row values on S, background values off S) once.
                xs, x_inv = _distinct_rows(X[:, inside])
                bs, b_inv = _distinct_rows(B[:, outside])
                b_weight = np.bincount(b_inv, minlength=len(bs)) / nb
                outs, step = np.empty(len(xs)), max(1, INPUTS_AT_ONCE // max(1, len(bs)))
                for start in range(0, len(xs), step):
                    part = xs[start:start + step]
                    comp = np.empty((len(part) * len(bs), m))
                    comp[:, inside] = np.repeat(part, len(bs), axis=0)
                    comp[:, outside] = np.tile(bs, (len(part), 1))
                    outs[start:start + step] = f(comp).reshape(len(part), len(bs)) @ b_weight
                values[s] = outs[x_inv]
            phi = shapley_from_subsets(values, m)
            for i, name in enumerate(names):
                out = pdf[ids].copy()
                out["feature"] = name
                out["contribution"] = phi[i]
                out["base_value"] = base
                out["value"] = values[(1 << m) - 1]
                yield out

    return inp.mapInPandas(kernel, schema)


class SwitchedInputs:
    """Outputs of any model while the inputs of rows change one by one from a background row's to their own."""

    def __init__(self, predict):
        self.predict = predict

    def start(self, X: np.ndarray) -> None:
        self.own = X

    def background(self, b: np.ndarray) -> float:
        """Set all rows to ``b`` and return its output."""
        self.now = np.tile(b, (len(self.own), 1))
        return float(self.predict(b[None, :])[0])

    def switch(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Give each of ``rows`` its own value in one column; returns their outputs."""
        self.now[rows, columns] = self.own[rows, columns]
        return self.predict(self.now[rows])


# Largest table of ruled-out leaves, in bytes.
MAX_RULED_OUT = 1 << 28


class SwitchedTrees:
    """The same for a tree ensemble, without walking its trees anew for each change.

    A row reaches the leaf that no split on the way rules out. ``ruled_out`` holds, per
    input and threshold bin, how many splits rule out each leaf; a changed input changes
    these counts by the difference of two of its rows.
    """

    def __init__(self, ensemble: TreeEnsemble):
        self.ensemble = ensemble
        splits = np.flatnonzero(ensemble.feature >= 0)
        # The leaves below a node lie side by side.
        first, last, leaves = {}, {}, []
        for root in ensemble.roots:
            todo = [(int(root), False)]
            while todo:
                node, done = todo.pop()
                if done:
                    last[node] = len(leaves)
                    continue
                first[node] = len(leaves)
                if ensemble.feature[node] < 0:
                    leaves.append(node)
                    last[node] = len(leaves)
                else:
                    todo += [(node, True), (int(ensemble.right[node]), False), (int(ensemble.left[node]), False)]
        self.values = ensemble.leaf_value[leaves]
        self.thresholds = {int(f): np.unique(ensemble.threshold[splits[ensemble.feature[splits] == f]])
                           for f in np.unique(ensemble.feature[splits])}
        sizes = [len(t) + 2 for t in self.thresholds.values()]
        # Inputs that no split looks at share the first row, which rules out nothing.
        self.row = dict(zip(self.thresholds, np.cumsum([1, *sizes]).tolist()))
        self.ruled_out = np.zeros((1 + sum(sizes), len(leaves)), dtype=np.uint8)
        for j in splits:
            f, left, right = int(ensemble.feature[j]), int(ensemble.left[j]), int(ensemble.right[j])
            start, known = self.row[f], self.thresholds[f]
            cut = start + int(np.searchsorted(known, ensemble.threshold[j])) + 1
            missing = start + len(known) + 1
            self.ruled_out[start:cut, first[right]:last[right]] += 1
            self.ruled_out[cut:missing, first[left]:last[left]] += 1
            other = right if ensemble.default_left[j] else left
            self.ruled_out[missing, first[other]:last[other]] += 1

    @staticmethod
    def fits(ensemble: TreeEnsemble) -> bool:
        splits = int((ensemble.feature >= 0).sum())
        return ensemble.depth < 256 and 3 * splits * (splits + ensemble.n_trees) <= MAX_RULED_OUT

    def rows_of(self, X: np.ndarray) -> np.ndarray:
        out = np.zeros(X.shape, dtype=np.int64)
        for f, known in self.thresholds.items():
            x = X[:, f]
            out[:, f] = self.row[f] + np.where(np.isnan(x), len(known) + 1, np.searchsorted(known, x))
        return out

    def outputs(self, counts: np.ndarray) -> np.ndarray:
        reached = np.flatnonzero(counts == 0).reshape(len(counts), -1) - np.arange(len(counts))[:, None] * counts.shape[1]
        raw = self.values[np.ascontiguousarray(reached.T)].sum(axis=0)
        return np.expm1(raw) if self.ensemble.expm1 else raw

    def start(self, X: np.ndarray) -> None:
        self.own = self.rows_of(X)

    def background(self, b: np.ndarray) -> float:
        self.common = self.rows_of(b[None, :])[0]
        counts = self.ruled_out[self.common].sum(axis=0, dtype=np.uint8)
        self.counts = np.tile(counts, (len(self.own), 1))
        return float(self.outputs(counts[None, :])[0])

    def switch(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        now = self.counts[rows]
        now += self.ruled_out[self.own[rows, columns]]
        now -= self.ruled_out[self.common[columns]]
        self.counts[rows] = now
        return self.outputs(now)


def sampled_shapley(df: DataFrame, predict, background: np.ndarray, feature_names: Sequence[str],
                    vector_col: str, id_cols: Sequence[str], seed: int = 42, chunk: int = 256) -> DataFrame:
    """Permutation-sampled Shapley values over many encoded features.

    For every background row ``b`` one random order of the features where the
    row and ``b`` differ is walked, switching features from ``b``'s value to
    the row's; each switch credits the change of the model output to that
    feature (Strumbelj and Kononenko, 2014). Features equal in both rows get
    nothing, which keeps sparse one-hot vectors cheap. Averaged over all
    background rows, contributions plus ``base_value`` (the mean output over
    the background) equal the row's output exactly.

    ``predict`` is a function of a float matrix, or a :class:`TreeEnsemble`, which is much faster.
    ``vector_col`` holds the encoded vector as ``array<double>``. Output:
    ``id_cols``, ``feature``, ``contribution`` (non-zero ones only),
    ``base_value`` and ``value``.
    """
    spark = df.sparkSession
    inp = spread(df.select(*id_cols, vector_col))
    in_fields = {f.name: f for f in inp.schema.fields}
    schema = T.StructType([in_fields[c] for c in id_cols] + [
        T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()), T.StructField("value", T.DoubleType())])
    shared = spark.sparkContext.broadcast(
        cloudpickle.dumps((predict, np.asarray(background, dtype=float), list(feature_names))))
    ids = list(id_cols)

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, B, names = cloudpickle.loads(shared.value)
        f = model.estimate if isinstance(model, TreeEnsemble) else model
        inputs = SwitchedTrees(model) if f is not model and SwitchedTrees.fits(model) else SwitchedInputs(f)
        base = float(np.mean(f(B)))
        for pdf in batches:
            if pdf.empty:
                continue
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start:start + chunk]
                X = np.stack([np.asarray(v, dtype=float) for v in part[vector_col]])
                n, d = X.shape
                phi = np.zeros((n, d))
                # Seed per chunk from the row ids so the result does not depend on partitioning.
                key = int(pd.util.hash_pandas_object(part[ids], index=False).sum() % (2 ** 32))
                rng = np.random.default_rng([seed, key])
                inputs.start(X)
                for b in B:
                    diff = X != b[None, :]
                    r, c = np.nonzero(diff)
                    if not len(r):
                        continue
                    noise = rng.random((n, d))
                    # Each row's differing columns in random order.
                    c = c[np.lexsort((noise[r, c], r))]
                    width = np.bincount(r, minlength=n)
                    first = np.cumsum(width) - width
                    prev = np.full(n, inputs.background(b))
                    for k in range(width.max()):
                        rows = np.flatnonzero(width > k)
                        cols = c[first[rows] + k]
                        cur = inputs.switch(rows, cols)
                        phi[rows, cols] += cur - prev[rows]
                        prev[rows] = cur
                phi /= len(B)
                value = f(X)
                r, c = np.nonzero(phi)
                out = part[ids].iloc[r].reset_index(drop=True)
                out["feature"] = [names[j] for j in c]
                out["contribution"] = phi[r, c]
                out["base_value"] = base
                out["value"] = value[r]
                yield out

    return inp.mapInPandas(kernel, schema)
