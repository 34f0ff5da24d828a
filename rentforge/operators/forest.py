"""Random forests of deep trees over value bins, one task per tree.

A deep forest has about as many leaves as rows, so adding up sums per leaf across
the cluster would move far more data than the rows themselves. Trees of a forest
don't depend on each other: the coded rows are broadcast, and each task grows whole
trees. All leaves of a level are split at once, by sorting the level's rows once per
column, so a tree's time grows with its rows and not with leaves times categories.

The grown trees stay in a table, one row each. They reach the executors as a
broadcast for scoring and are saved beside the model's settings.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.operators.boosting import Codes, Rows

# Coded rows that one task may hold: about 60 bytes each.
MAX_TASK_ROWS = 2_000_000
# A node's children lie side by side: the right one follows the left one. Leaves have feature -1.
NODE = np.dtype([("feature", "<i2"), ("cut", "<i4"), ("left", "<i4"), ("value", "<f8"), ("cover", "<i4")])
TREES = "tree int, nodes binary"


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 100
    max_depth: int = 20
    min_rows_per_leaf: int = 4
    seed: int = 42


def level_splits(columns: list[np.ndarray], n_numeric: int, leaf: np.ndarray, weight: np.ndarray, total: np.ndarray,
                 rows: np.ndarray, sums: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, column and cut of the best split of every leaf of a level.

    ``weight`` and ``total`` are each row's count and label sum, ``rows`` and ``sums``
    those of the leaves. Numbers up to the cut go left, as do missing ones (code 0);
    a category's rows go right, all others left.
    """
    best = np.zeros(len(rows))
    column, cut = np.full(len(rows), -1), np.zeros(len(rows), dtype=np.int64)
    rows_before, sum_before = np.cumsum(rows) - rows, np.cumsum(sums) - sums
    for c, codes in enumerate(columns):
        size = int(codes.max()) + 1
        cell = leaf * size + codes
        order = np.argsort(cell)
        cell = cell[order]
        last = np.append(np.flatnonzero(cell[1:] != cell[:-1]), len(cell) - 1)
        at, code = np.divmod(cell[last], size)
        n, s = np.cumsum(weight[order])[last], np.cumsum(total[order])[last]
        if c < n_numeric:
            n, s = n - rows_before[at], s - sum_before[at]
        else:
            n, s = np.diff(n, prepend=0), np.diff(s, prepend=0)
        other = rows[at] - n
        # The first category has no slot of its own.
        fits = (n >= min_rows) & (other >= min_rows) & (code > (0 if c < n_numeric else 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(fits, s ** 2 / n + (sums[at] - s) ** 2 / other - sums[at] ** 2 / rows[at], 0.0)
        top = np.maximum.reduceat(gain, np.flatnonzero(np.diff(at, prepend=-1)))
        # Of equal cuts the first one counts: it is written last.
        found = np.flatnonzero((gain == top[at]) & (gain > best[at]))[::-1]
        best[at[found]], column[at[found]], cut[at[found]] = gain[found], c, code[found]
    return best, column, cut


def grow_tree(codes: np.ndarray, n_numeric: int, y: np.ndarray, weight: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """One regression tree on rows counted ``weight`` times each, as an array of nodes.

    ``y`` has to hold whole numbers, so that sums are exact in any order.
    """
    used = np.flatnonzero(weight)
    codes, weight = codes[used], weight[used].astype(float)
    total = y[used] * weight
    leaf = np.zeros(len(used), dtype=np.int64)

    def nodes_of(leaf: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, sums = np.bincount(leaf, weight, n), np.bincount(leaf, total, n)
        nodes = np.zeros(n, dtype=NODE)
        nodes["feature"], nodes["value"], nodes["cover"] = -1, sums / rows, rows
        return nodes, rows, sums

    level, rows, sums = nodes_of(leaf, 1)
    levels, count, open_nodes = [level], 1, np.zeros(1, dtype=np.int64)
    for _ in range(settings.max_depth):
        keep = rows >= 2 * settings.min_rows_per_leaf
        place = np.cumsum(keep) - 1
        stay = keep[leaf]
        codes, weight, total, leaf = codes[stay], weight[stay], total[stay], place[leaf[stay]]
        open_nodes, rows, sums = open_nodes[keep], rows[keep], sums[keep]
        if not len(rows):
            break
        columns = [np.ascontiguousarray(codes[:, c]) for c in range(codes.shape[1])]
        gain, column, cut = level_splits(columns, n_numeric, leaf, weight, total, rows, sums, settings.min_rows_per_leaf)
        split = gain > 1e-9 * np.maximum(1.0, sums ** 2 / rows)
        if not split.any():
            break
        place = np.cumsum(split) - 1
        level["feature"][open_nodes[split]] = column[split]
        level["cut"][open_nodes[split]] = cut[split]
        level["left"][open_nodes[split]] = count + 2 * place[split]
        stay = split[leaf]
        codes, weight, total, leaf = codes[stay], weight[stay], total[stay], leaf[stay]
        code = codes[np.arange(len(leaf)), column[leaf]]
        right = np.where(column[leaf] < n_numeric, code > cut[leaf], code == cut[leaf])
        leaf = 2 * place[leaf] + right
        level, rows, sums = nodes_of(leaf, 2 * int(split.sum()))
        levels.append(level)
        count += len(level)
        open_nodes = np.arange(len(level))
    return np.concatenate(levels)


def fit_forest(coded: DataFrame, codes: Codes, settings: ForestSettings) -> DataFrame:
    """Grow the trees of a forest on coded rows; one row per tree.

    Each tree learns from as many rows as there are, drawn with replacement. Leaves
    hold the mean label of their rows.
    """
    spark = coded.sparkSession
    # In the order of their keys, so that the draws don't depend on the partitioning.
    rows = Rows.of(coded.toPandas().sort_values("key", ignore_index=True))
    if not len(rows.y):
        raise ValueError("no row to learn from")
    base = float(np.mean(rows.y))
    away = rows.y - base
    # Sums of n labels in this unit keep within the 53 bits of a double.
    unit = 2.0 ** (math.ceil(math.log2(np.abs(away).max() or 1.0)) - min(30, 50 - math.ceil(math.log2(len(away) + 1))))
    shared = spark.sparkContext.broadcast((rows.codes, np.rint(away / unit)))
    n_numeric = len(codes.edges)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, y = shared.value
        for pdf in batches:
            for tree in pdf["id"]:
                drawn = np.random.default_rng([settings.seed, tree]).integers(0, len(y), len(y))
                nodes = grow_tree(codes, n_numeric, y, np.bincount(drawn, minlength=len(y)), settings)
                nodes["value"] = nodes["value"] * unit + base
                yield pd.DataFrame({"tree": [tree], "nodes": [nodes.tobytes()]})

    return spark.range(0, settings.n_trees, 1, settings.n_trees).mapInPandas(grow, TREES).checkpoint()


def leaf_values(nodes: np.ndarray, codes: np.ndarray, n_numeric: int) -> np.ndarray:
    """The value of the leaf that each coded row reaches."""
    node = np.zeros(len(codes), dtype=np.int64)
    moving = np.flatnonzero(nodes["feature"][node] >= 0)
    while moving.size:
        at = nodes[node[moving]]
        code = codes[moving, at["feature"]]
        node[moving] = at["left"] + np.where(at["feature"] < n_numeric, code > at["cut"], code == at["cut"])
        moving = moving[nodes["feature"][node[moving]] >= 0]
    return nodes["value"][node]


class ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.write.parquet(f"{path}/trees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.trees = SparkSession.active().read.parquet(f"{path}/trees")
        return model


class ForestModel(Model, MLReadable, MLWritable):
    """A fitted random forest as a pipeline stage; ``trees`` is the table of its trees."""

    codes = Param(Params._dummy(), "codes", "codes of the columns as JSON", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, codes=None, predictionCol="prediction"):
        super().__init__()
        self.trees: DataFrame | None = None
        self._shared = None
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, codes: Codes, trees: DataFrame, prediction_col: str = "prediction") -> ForestModel:
        model = cls(codes=json.dumps(asdict(codes)), predictionCol=prediction_col)
        model.trees = trees
        return model

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes = Codes(**json.loads(self.getOrDefault(self.codes)))
        if self._shared is None:
            # In the order of the trees, so that sums of their estimates are always the same.
            trees = sorted((r["tree"], bytes(r["nodes"])) for r in self.trees.toLocalIterator())
            self._shared = dataset.sparkSession.sparkContext.broadcast([nodes for _, nodes in trees])
        shared = self._shared

        @F.pandas_udf("double")
        def estimate(columns: pd.DataFrame) -> pd.Series:
            coded, total = codes.of(columns), np.zeros(len(columns))
            for nodes in shared.value:
                total += leaf_values(np.frombuffer(nodes, dtype=NODE), coded, len(codes.edges))
            return pd.Series(total / len(shared.value))

        return dataset.withColumn(self.getOrDefault(self.predictionCol), estimate(F.struct(*codes.columns)))

    def node_table(self, model_id: int) -> DataFrame:
        """The trees in the layout of imported node tables, over encoded feature slots."""
        codes = Codes(**json.loads(self.getOrDefault(self.codes)))
        n_trees = self.trees.count()
        # Slot and threshold by column and cut; a category's own slot is 0 or 1.
        slots = [pd.Series([c] * len(e), dtype=object) for c, e in codes.edges.items()]
        slots += [pd.Series([f"{c}_{v}" for v in known], dtype=object) for c, known in codes.categories.items()]
        thresholds = [np.array(e) for e in codes.edges.values()] + [np.full(len(k), 0.5) for k in codes.categories.values()]
        start = np.cumsum([0, *map(len, slots)])
        slots, thresholds = pd.concat(slots).to_numpy(), np.concatenate(thresholds)

        def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for tree, stored in zip(pdf["tree"], pdf["nodes"]):
                    nodes = np.frombuffer(stored, dtype=NODE)
                    inner = nodes["feature"] >= 0
                    at = np.where(inner, start[nodes["feature"]] + nodes["cut"] - 1, 0)
                    left = pd.Series(nodes["left"]).astype("Int32").where(inner)
                    yield pd.DataFrame({
                        "model_id": model_id, "tree_id": tree, "node_id": np.arange(len(nodes)),
                        "split_feature": np.where(inner, slots[at], None),
                        "threshold": pd.Series(thresholds[at]).astype("Float64").where(inner),
                        "default_left": pd.Series(inner).astype("boolean").where(inner),
                        "left_child": left, "right_child": left + 1,
                        "leaf_value": pd.Series(nodes["value"] / n_trees).astype("Float64").where(~inner),
                        "cover": nodes["cover"]})

        return self.trees.mapInPandas(expand, "model_id long, tree_id int, node_id int, split_feature string, threshold double, "
                                              "default_left boolean, left_child int, right_child int, leaf_value double, cover long")
