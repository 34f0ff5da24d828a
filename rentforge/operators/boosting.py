"""Gradient-boosted regression trees over value bins, many models grown together.

Rows are reduced to small integer codes: the bin of a numeric value, the slot of
a category, 0 for a missing value. A tree grows best leaf first: each pass sums
residuals per leaf and code, finds the best split of every new leaf (with the
side that missing values take) and splits the better half of the open leaves.
All models of a search, each on its own data set and settings, share these passes.

Where the rows live decides only who adds up the sums:

* up to ``max_local_rows`` rows, the codes are broadcast and each model is one task;
* beyond that, rows stay where they are. Every pass is one aggregation over all
  growing models, and only the chosen splits reach the driver.

Residuals are rounded to a fixed unit, so sums are exact and both ways give the
same trees, whatever the partitioning.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentforge.functions.quantiles import approx_quantiles

MAX_BINS = 64
# Coded rows that one task may hold: about 100 bytes each.
MAX_LOCAL_ROWS = 1_000_000
# Coded rows that stay together when rows stay distributed.
BLOCK_ROWS = 50_000
# Trees after which estimates are worked out from the first blocks again, so that lost ones are found again quickly.
TREES_PER_RESTART = 20
# Leaves whose sums one task compares.
LEAVES_PER_TASK = 32


@dataclass(frozen=True)
class TreeSettings:
    n_trees: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = 20
    min_rows_per_leaf: int = 20
    row_sample: float = 1.0
    column_sample: float = 1.0
    seed: int = 42


# ----- codes -----

@dataclass
class Codes:
    """How the columns of a data set become codes, learnt from its training rows.

    ``edges`` are the upper bounds of a numeric column's bins, ``categories`` the
    known values of a categorical one. The first category has no slot of its own.
    """

    edges: dict[str, list[float]]
    categories: dict[str, list[str]]

    @property
    def columns(self) -> list[str]:
        return [*self.edges, *self.categories]

    def of(self, pdf: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(pdf), len(self.columns)), dtype=np.int32)
        for i, (c, edges) in enumerate(self.edges.items()):
            x = pd.to_numeric(pdf[c]).to_numpy(dtype=float, na_value=np.nan)
            out[:, i] = np.where(np.isnan(x), 0, np.searchsorted(edges, x) + 1)
        for i, (c, known) in enumerate(self.categories.items(), len(self.edges)):
            out[:, i] = pd.Index(known).get_indexer(pdf[c]) + 1
        return out


def fit_codes(train: DataFrame, numeric: Sequence[str], categories: dict[str, list[str]], bins: int = MAX_BINS) -> Codes:
    """Quantile bins of the numeric columns of ``train``, beside the given categories."""
    long = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x"))
                                           for c in numeric])))
    steps = [i / bins for i in range(1, bins)]
    found = {r["c"]: sorted(set(r[2:])) for r in approx_quantiles(long, "x", steps, ["c"]).collect()}
    return Codes({c: found.get(c, []) for c in numeric}, categories)


class Layout:
    """Places of all codes of a data set in one flat row of sums."""

    def __init__(self, codes: Codes):
        sizes = [len(e) + 2 for e in codes.edges.values()] + [len(k) + 1 for k in codes.categories.values()]
        self.start = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self.size = int(sum(sizes))
        self.sizes = sizes
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.code = np.arange(self.size) - self.start[self.column]
        self.by_value = self.column >= len(codes.edges)
        self.value_column = np.arange(len(sizes)) >= len(codes.edges)
        last = self.code == np.array(sizes)[self.column] - 1
        # A numeric cut leaves something above it; the first category has no slot.
        self.cuttable = (self.code > 0) & np.where(self.by_value, self.code > 1, ~last)

    def allowed(self, settings: TreeSettings, tree: int) -> np.ndarray:
        """Cuts that a tree may use: numeric columns and category slots drawn by the column sample."""
        if settings.column_sample >= 1:
            return self.cuttable
        draw = np.random.default_rng([settings.seed, tree]).random(self.size)
        draw = np.where(self.by_value, draw, draw[self.start[self.column]])
        return self.cuttable & (draw < settings.column_sample)


# ----- growing one tree -----

@dataclass
class Tree:
    """A growing tree. Children lie side by side: the right one follows the left one."""

    settings: TreeSettings
    feature: list = field(default_factory=lambda: [-1])
    cut: list = field(default_factory=lambda: [0])
    missing_left: list = field(default_factory=lambda: [False])
    left: list = field(default_factory=lambda: [0])
    value: list = field(default_factory=lambda: [0.0])
    cover: list = field(default_factory=lambda: [0])
    depth: list = field(default_factory=lambda: [0])
    fresh: list = field(default_factory=lambda: [0])
    splits: dict = field(default_factory=dict)

    def settle(self, codes: np.ndarray, node: np.ndarray, layout: Layout) -> np.ndarray:
        """The leaf of every row, starting from the nodes it was in."""
        feature, cut, missing_left, left = map(np.asarray, (self.feature, self.cut, self.missing_left, self.left))
        moving = np.flatnonzero(feature[node] >= 0)
        while moving.size:
            at = node[moving]
            f = feature[at]
            code = codes[moving, f]
            by_value = layout.value_column[f]
            goes_left = np.where(by_value, code != cut[at], np.where(code == 0, missing_left[at], code <= cut[at]))
            node[moving] = left[at] + ~goes_left
            moving = moving[feature[node[moving]] >= 0]
        return node

    def divide(self, node: int, rows: np.ndarray, columns: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a split node that go left and right; codes are given column by column."""
        f, cut = self.feature[node], self.cut[node]
        code = columns[f][rows]
        goes_left = code != cut if layout.value_column[f] else code <= cut
        if not layout.value_column[f] and not self.missing_left[node]:
            goes_left &= code > 0
        return rows[goes_left], rows[~goes_left]

    def members(self, leaves: list[int], rows: np.ndarray, columns: np.ndarray, layout: Layout) -> dict[int, np.ndarray]:
        """Which of ``rows`` are in each of ``leaves``; other branches are left aside."""
        leading = set(leaves)
        for node in reversed(range(len(self.feature))):
            if self.feature[node] >= 0 and leading & {self.left[node], self.left[node] + 1}:
                leading.add(node)
        found = {0: rows}
        for node in sorted(leading):
            if self.feature[node] >= 0:
                halves = self.divide(node, found.pop(node), columns, layout)
                found |= {child: half for child, half in enumerate(halves, self.left[node]) if child in leading}
        return found

    def extend(self, found: dict[int, tuple]) -> None:
        """Take the best splits of the fresh leaves and split the better half of all open leaves."""
        self.splits.update({leaf: s for leaf, s in found.items() if s[0] > 0})
        if 0 in found:
            self.value[0], self.cover[0] = found[0][4] / max(found[0][5], 1), found[0][5]
        self.fresh = []
        room = self.settings.num_leaves - (len(self.feature) + 1) // 2
        best = sorted(self.splits, key=lambda leaf: (-self.splits[leaf][0], leaf))[:min(room, (len(self.splits) + 1) // 2)]
        for leaf in best:
            _, feature, cut, missing_left, total, n, left_sum, left_n = self.splits.pop(leaf)
            self.feature[leaf], self.cut[leaf], self.missing_left[leaf] = feature, cut, missing_left
            self.left[leaf] = len(self.feature)
            for s, k in ((left_sum, left_n), (total - left_sum, n - left_n)):
                if k >= 2 * self.settings.min_rows_per_leaf and self.depth[leaf] + 1 < self.settings.max_depth:
                    self.fresh.append(len(self.feature))
                for column, x in ((self.feature, -1), (self.cut, 0), (self.missing_left, False), (self.left, 0),
                                  (self.value, s / k), (self.cover, k), (self.depth, self.depth[leaf] + 1)):
                    column.append(x)
        if len(best) == room:
            self.fresh = []
        elif not self.fresh and self.splits:
            self.extend({})


def sums_per_leaf(codes: np.ndarray, layout: Layout, leaf: np.ndarray, n_leaves: int, residual: np.ndarray) -> np.ndarray:
    """Residual sums and row counts by leaf and code, shape ``(2, leaves, codes)``."""
    sums = np.empty((2, n_leaves, layout.size))
    for c, (start, size) in enumerate(zip(layout.start, layout.sizes)):
        cell, column = leaf * size + codes[:, c], slice(start, start + size)
        sums[0, :, column] = np.bincount(cell, residual, n_leaves * size).reshape(n_leaves, size)
        sums[1, :, column] = np.bincount(cell, minlength=n_leaves * size).reshape(n_leaves, size)
    return sums


def best_splits(sums: np.ndarray, layout: Layout, allowed: np.ndarray, min_rows: int) -> list[tuple]:
    """Per leaf ``(gain, column, cut, missing left, sum, rows, left sum, left rows)`` of its best split."""
    first = slice(0, layout.start[1] if len(layout.start) > 1 else layout.size)
    total = sums[:, :, first].sum(axis=2)
    missing = sums[:, :, layout.start][:, :, layout.column]
    running = np.cumsum(sums, axis=2)
    below = running - running[:, :, layout.start][:, :, layout.column]
    # A category's rows go right, all others left.
    plain = np.where(layout.by_value, total[:, :, None] - sums, below)
    left = np.stack([plain, np.where(layout.by_value, plain, below + missing)], axis=2)
    right = total[:, :, None, None] - left
    fits = (left[1] >= min_rows) & (right[1] >= min_rows) & allowed
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - (total[0] ** 2 / total[1])[:, None, None]
    gain = np.where(fits, gain, -1.0).reshape(len(total[0]), -1)
    at = gain.argmax(axis=1)
    out = []
    for i, k in enumerate(at):
        side, code = divmod(int(k), layout.size)
        out.append((float(gain[i, k]) if gain[i, k] > 1e-9 else 0.0, int(layout.column[code]), int(layout.code[code]),
                    bool(side), float(total[0, i]), int(total[1, i]), float(left[0, i, side, code]),
                    int(left[1, i, side, code])))
    return out


def in_bag(key: np.ndarray, settings: TreeSettings, tree: int) -> np.ndarray:
    """Rows that a tree learns from, drawn by a hash of the row's key."""
    if settings.row_sample >= 1:
        return np.ones(len(key), dtype=bool)
    mixed = key.view(np.uint64) ^ np.uint64((settings.seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) / 2.0 ** 64 < settings.row_sample


# ----- many models -----

@dataclass
class Rows:
    """Coded rows of one data set; rows outside ``train`` are only estimated."""

    codes: np.ndarray
    y: np.ndarray
    key: np.ndarray
    train: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame) -> Rows:
        codes = np.frombuffer(b"".join(pdf["codes"]), dtype=np.int32).reshape(len(pdf), -1)
        return cls(codes, pdf["y"].to_numpy(), pdf["key"].to_numpy(), pdf["train"].to_numpy(dtype=bool))

    def learning(self, settings: TreeSettings, tree: int) -> np.ndarray:
        return self.train & in_bag(self.key, settings, tree)


@dataclass
class Block:
    """Coded rows of one data set that stay together, their codes column by column, and each model's estimates."""

    dataset: int
    rows: Rows
    estimates: np.ndarray


@dataclass
class DataSet:
    """A data set's codes and the mean and rounding unit of its training labels."""

    codes: Codes
    base: float = 0.0
    unit: float = 1.0

    def residual(self, y: np.ndarray, estimate: np.ndarray) -> np.ndarray:
        return np.rint((y - estimate) / self.unit) * self.unit


CODED = "dataset int, key long, y double, train boolean, codes binary"
FITTED = "model int, n_held_out long, mean_abs_error double, forest string"


def coded_rows(df: DataFrame, dataset: int, codes: Codes, label: str, train: str) -> DataFrame:
    """Rows of ``df`` as codes. ``train`` is an SQL condition that picks the rows to learn from."""
    key = F.xxhash64(*codes.columns, label)
    picked = df.select(key.alias("key"), F.col(label).cast("double").alias("y"), F.expr(train).alias("train"), *codes.columns)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [r.tobytes() for r in codes.of(pdf)]
            yield pd.DataFrame({"dataset": dataset, "key": pdf["key"], "y": pdf["y"], "train": pdf["train"], "codes": rows})

    return picked.mapInPandas(encode, CODED)


def blocks_of(coded: DataFrame, layouts: dict[int, Layout], first: dict[int, np.ndarray]) -> RDD:
    """Coded rows packed into blocks of one data set each, with the ``first`` estimates of its models."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[Rows]] = {}

        def block(dataset: int) -> pd.DataFrame:
            codes, y, key, train = (np.concatenate([getattr(p, c) for p in waiting[dataset]])
                                    for c in ("codes", "y", "key", "train"))
            del waiting[dataset]
            columns = np.ascontiguousarray(codes.T, dtype=np.min_scalar_type(max(layouts[dataset].sizes)))
            made = Block(dataset, Rows(columns, y, key, train), np.repeat(first[dataset][:, None], len(y), axis=1))
            return pd.DataFrame({"block": [pickle.dumps(made, pickle.HIGHEST_PROTOCOL)]})

        for pdf in batches:
            for dataset, part in pdf.groupby("dataset"):
                waiting.setdefault(dataset, []).append(Rows.of(part))
                if sum(len(p.y) for p in waiting[dataset]) >= BLOCK_ROWS:
                    yield block(dataset)
        for dataset in list(waiting):
            yield block(dataset)

    return coded.mapInPandas(pack, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))


def _forest_json(base: float, trees: list[Tree], rate: float) -> str:
    """All trees as flat lists; leaf values include the learning rate."""
    roots = np.concatenate([[0], np.cumsum([len(t.feature) for t in trees])]).tolist()
    return json.dumps({
        "base": base, "root": roots[:-1],
        "feature": [f for t in trees for f in t.feature], "cut": [c for t in trees for c in t.cut],
        "missing_left": [int(m) for t in trees for m in t.missing_left],
        "left": [c + r for t, r in zip(trees, roots) for c in t.left],
        "value": [v * rate for t in trees for v in t.value], "cover": [n for t in trees for n in t.cover]})


def grow_tree(columns: np.ndarray, layout: Layout, allowed: np.ndarray, settings: TreeSettings, residual: np.ndarray,
              learning: np.ndarray) -> tuple[Tree, dict[int, np.ndarray]]:
    """A tree on rows whose codes are given column by column, with the rows of each of its leaves.

    Only the smaller half of a split leaf is added up; the other half is what remains
    of the leaf's sums. Sums are exact, so this changes none.
    """
    tree = Tree(settings)
    # The rows to learn from stay in front of the others, in every leaf.
    members = {0: np.concatenate([np.flatnonzero(learning), np.flatnonzero(~learning)])}
    sums = {0: _sums_of([members[0][:int(learning.sum())]], columns, layout, residual)[:, 0]}
    while tree.fresh:
        found = best_splits(np.stack([sums[leaf] for leaf in tree.fresh], axis=1), layout, allowed, settings.min_rows_per_leaf)
        first_new = len(tree.feature)
        open_leaves = list(members)
        tree.extend(dict(zip(tree.fresh, found)))
        # A leaf may be split again at once, so its children are looked at as well.
        parents = [leaf for leaf in [*open_leaves, *range(first_new, len(tree.feature))] if tree.feature[leaf] >= 0]
        for leaf in parents:
            left = tree.left[leaf]
            members[left], members[left + 1] = tree.divide(leaf, members.pop(leaf), columns, layout)
        fresh = set(tree.fresh)
        wanted = [leaf for leaf in parents if fresh & {tree.left[leaf], tree.left[leaf] + 1}]
        smaller = [tree.left[leaf] + int(tree.cover[tree.left[leaf]] > tree.cover[tree.left[leaf] + 1]) for leaf in wanted]
        if wanted:
            added = _sums_of([members[leaf][:tree.cover[leaf]] for leaf in smaller], columns, layout, residual)
            for i, (leaf, child) in enumerate(zip(wanted, smaller)):
                sums[child] = added[:, i]
                sums[2 * tree.left[leaf] + 1 - child] = sums[leaf] - added[:, i]
        for leaf in parents:
            sums.pop(leaf, None)
    return tree, members


def _sums_of(groups: list[np.ndarray], columns: np.ndarray, layout: Layout, residual: np.ndarray) -> np.ndarray:
    """Sums per group of rows, as :func:`sums_per_leaf` gives them."""
    at = np.concatenate(groups)
    return sums_per_leaf(columns[:, at].T, layout, np.repeat(np.arange(len(groups)), [len(g) for g in groups]), len(groups),
                         residual[at])


def _fit_one(rows: Rows, data: DataSet, settings: TreeSettings) -> tuple[list[Tree], np.ndarray]:
    layout = Layout(data.codes)
    columns = np.ascontiguousarray(rows.codes.T)
    estimate = np.full(len(rows.y), data.base)
    trees = []
    for t in range(settings.n_trees):
        tree, members = grow_tree(columns, layout, layout.allowed(settings, t), settings, data.residual(rows.y, estimate),
                                  rows.learning(settings, t))
        for leaf, own in members.items():
            estimate[own] += settings.learning_rate * tree.value[leaf]
        trees.append(tree)
    return trees, estimate


def _fit_in_tasks(coded: DataFrame, data: dict[int, DataSet], models: list[tuple[int, TreeSettings]], log_scale: bool,
                  keep_trees: bool) -> DataFrame:
    """One task per model, on broadcast rows."""
    spark = coded.sparkSession
    local = {d: Rows.of(part) for d, part in coded.toPandas().groupby("dataset")}
    shared = spark.sparkContext.broadcast((local, data))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows_of, data_of = shared.value
        for pdf in batches:
            for m in pdf["id"]:
                dataset, settings = models[m]
                rows = rows_of[dataset]
                trees, estimate = _fit_one(rows, data_of[dataset], settings)
                error = _abs_error(rows.y[~rows.train], estimate[~rows.train], log_scale)
                forest = _forest_json(data_of[dataset].base, trees, settings.learning_rate) if keep_trees else None
                yield pd.DataFrame({"model": [m], "n_held_out": [len(error)], "forest": [forest],
                                    "mean_abs_error": [error.mean() if len(error) else None]})[
                    ["model", "n_held_out", "mean_abs_error", "forest"]]

    return spark.range(0, len(models), 1, len(models)).mapInPandas(fit, FITTED)


def _abs_error(y: np.ndarray, estimate: np.ndarray, log_scale: bool) -> np.ndarray:
    return np.abs(np.expm1(y) - np.expm1(estimate)) if log_scale else np.abs(y - estimate)


def _fit_across_partitions(coded: DataFrame, data: dict[int, DataSet], models: list[tuple[int, TreeSettings]],
                           log_scale: bool, keep_trees: bool) -> DataFrame:
    """All models advance together; each pass is one aggregation over the distributed rows."""
    spark = coded.sparkSession
    layouts = {d: Layout(s.codes) for d, s in data.items()}
    of_dataset = {d: [m for m, (own, _) in enumerate(models) if own == d] for d in data}
    shared = spark.sparkContext.broadcast((data, layouts, of_dataset, models))
    done: list[list[Tree]] = [[] for _ in models]
    first = blocks_of(coded, layouts, {d: np.full(len(own), data[d].base) for d, own in of_dataset.items()})
    first.persist(StorageLevel.MEMORY_AND_DISK)

    def advance(state: RDD, trees: dict[int, list[Tree]]) -> RDD:
        """Blocks whose estimates take the given trees in."""
        def update(block: Block) -> Block:
            _, layouts, of_dataset, _ = shared.value
            now, every = block.estimates.copy(), np.arange(len(block.rows.y))
            for j, m in enumerate(of_dataset[block.dataset]):
                for tree in trees.get(m, ()):
                    leaves = [leaf for leaf, f in enumerate(tree.feature) if f < 0]
                    for leaf, own in tree.members(leaves, every, block.rows.codes, layouts[block.dataset]).items():
                        now[j, own] += tree.settings.learning_rate * tree.value[leaf]
            return Block(block.dataset, block.rows, now)
        return state.map(update).persist(StorageLevel.MEMORY_AND_DISK)

    def splits_of(state: RDD, growing: dict[int, Tree], number: int) -> RDD:
        """The best split of every fresh leaf by model and leaf."""
        def add_up(blocks: Iterator[Block]) -> Iterator[tuple]:
            data, layouts, of_dataset, _ = shared.value
            sums: dict[int, np.ndarray] = {}
            for block in blocks:
                rows, layout = block.rows, layouts[block.dataset]
                for j, m in enumerate(of_dataset[block.dataset]):
                    if m in growing:
                        tree = growing[m]
                        learning = np.flatnonzero(rows.learning(tree.settings, number))
                        members = tree.members(tree.fresh, learning, rows.codes, layout)
                        residual = data[block.dataset].residual(rows.y, block.estimates[j])
                        sums[m] = sums.get(m, 0) + _sums_of([members[leaf] for leaf in tree.fresh], rows.codes, layout, residual)
            for m, total in sums.items():
                for i, leaf in enumerate(growing[m].fresh):
                    found = np.flatnonzero(total[1, i])
                    yield (m, leaf), (found, total[:, i, found])

        def choose(group: tuple) -> tuple:
            (m, leaf), parts = group
            data, layouts, _, models = shared.value
            dataset, settings = models[m]
            sums = np.zeros((2, 1, layouts[dataset].size))
            for codes, part in parts:
                sums[:, 0, codes] += part
            allowed = layouts[dataset].allowed(settings, number)
            return m, leaf, best_splits(sums, layouts[dataset], allowed, settings.min_rows_per_leaf)[0]

        leaves = sum(len(tree.fresh) for tree in growing.values())
        tasks = min(math.ceil(leaves / LEAVES_PER_TASK), spark.sparkContext.defaultParallelism)
        return state.mapPartitions(add_up).groupByKey(tasks).map(choose)

    state, before = first, None
    for t in range(max(s.n_trees for _, s in models)):
        trees = {m: Tree(s) for m, (_, s) in enumerate(models) if t < s.n_trees}
        growing = trees
        while growing:
            found: dict[int, dict] = {m: {} for m in growing}
            for m, leaf, split in splits_of(state, growing, t).collect():
                found[m][leaf] = split
            if before is not None:
                # The first pass has kept the new blocks.
                before.unpersist()
                before = None
            for m, splits in found.items():
                growing[m].extend(splits)
            growing = {m: tree for m, tree in growing.items() if tree.fresh}
        for m, tree in trees.items():
            done[m].append(tree)
        before = state if state is not first else None
        if (t + 1) % TREES_PER_RESTART == 0:
            state = advance(first, dict(enumerate(done)))
        else:
            state = advance(state, {m: [tree] for m, tree in trees.items()})

    def errors(block: Block) -> Iterator[tuple]:
        rows = block.rows
        for j, m in enumerate(shared.value[2][block.dataset]):
            error = _abs_error(rows.y[~rows.train], block.estimates[j, ~rows.train], log_scale)
            yield m, (float(error.sum()), len(error))

    totals = state.flatMap(errors).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collectAsMap()
    for kept in (state, before, first):
        if kept is not None:
            kept.unpersist()
    return spark.createDataFrame(
        [(m, totals[m][1], totals[m][0] / totals[m][1] if totals[m][1] else None,
          _forest_json(data[d].base, done[m], s.learning_rate) if keep_trees else None)
         for m, (d, s) in enumerate(models)], FITTED)


def fit_forests(coded: DataFrame, codes: dict[int, Codes], models: list[tuple[int, TreeSettings]], log_scale: bool = False,
                keep_trees: bool = True, max_local_rows: int = MAX_LOCAL_ROWS) -> list:
    """Fit ``models``, pairs of data set and settings, on their coded rows.

    Returns a row per model with its mean absolute error on the rows held out of
    training (``log_scale``: labels are log1p values, errors are in original units).
    """
    coded = coded.checkpoint()
    stats = coded.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("train"), F.col("y"))).alias("mean"),
        F.max(F.abs("y")).alias("top")).collect()
    data = {}
    for r in stats:
        if r["mean"] is None:
            raise ValueError("no row to learn from")
        # Sums of n residuals of up to twice the top keep within the 53 bits of a double.
        bits = min(30, 50 - math.ceil(math.log2(r["n"] + 1)))
        unit = 2.0 ** (math.ceil(math.log2(r["top"] or 1.0)) - bits)
        data[r["dataset"]] = DataSet(codes[r["dataset"]], round(r["mean"] / unit) * unit, unit)
    few = sum(r["n"] for r in stats) <= max_local_rows
    fit = _fit_in_tasks if few else _fit_across_partitions
    # Spark would run the tasks twice to sort their rows: first to find the ranges of the sort.
    return sorted(fit(coded, data, models, log_scale, keep_trees).collect(), key=lambda r: r["model"])


# ----- the fitted model -----

class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest as a pipeline stage; its codes and trees are saved with it."""

    state = Param(Params._dummy(), "state", "codes and trees as JSON", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, predictionCol="prediction"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, codes: Codes, forest: str, prediction_col: str = "prediction") -> BoostedTreesModel:
        return cls(state=json.dumps({"codes": asdict(codes), "forest": json.loads(forest)}), predictionCol=prediction_col)

    def parts(self) -> tuple[Codes, dict[str, np.ndarray]]:
        stored = json.loads(self.getOrDefault(self.state))
        return Codes(**stored["codes"]), {k: np.array(v) for k, v in stored["forest"].items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes, forest = self.parts()
        shared = dataset.sparkSession.sparkContext.broadcast((codes, Layout(codes), forest))

        @F.pandas_udf("double")
        def estimate(columns: pd.DataFrame) -> pd.Series:
            codes, layout, f = shared.value
            coded = codes.of(columns)
            total = np.full(len(columns), float(f["base"]))
            walker = Tree(TreeSettings(), f["feature"], f["cut"], f["missing_left"].astype(bool), f["left"])
            for root in f["root"]:
                total += f["value"][walker.settle(coded, np.full(len(columns), root), layout)]
            return pd.Series(total)

        columns = F.struct(*codes.columns)
        return dataset.withColumn(self.getOrDefault(self.predictionCol), estimate(columns))

    def leaves_per_tree(self) -> list[int]:
        _, forest = self.parts()
        ends = [*forest["root"][1:], len(forest["feature"])]
        return [(end - start + 1) // 2 for start, end in zip(forest["root"], ends)]

    def node_table(self, spark, model_id: int) -> DataFrame:
        """The trees in the layout of imported node tables, over encoded feature slots.

        The mean that all estimates start from is spread over the leaves of the first tree.
        """
        codes, f = self.parts()
        ends = [*f["root"][1:], len(f["feature"])]
        rows = []
        for t, (start, end) in enumerate(zip(f["root"], ends)):
            for i in range(start, end):
                common = (model_id, t, int(i - start))
                if f["feature"][i] < 0:
                    value = float(f["value"][i]) + (float(f["base"]) if t == 0 else 0.0)
                    rows.append((*common, None, None, None, None, None, value, int(f["cover"][i])))
                    continue
                column, cut, left = codes.columns[f["feature"][i]], int(f["cut"][i]), int(f["left"][i] - start)
                slot, at = ((column, codes.edges[column][cut - 1]) if column in codes.edges
                            else (f"{column}_{codes.categories[column][cut - 1]}", 0.5))
                rows.append((*common, slot, float(at), bool(f["missing_left"][i]), left, left + 1, None, int(f["cover"][i])))
        return spark.createDataFrame(rows, "model_id long, tree_id int, node_id int, split_feature string, threshold double, "
                                           "default_left boolean, left_child int, right_child int, leaf_value double, cover long")
