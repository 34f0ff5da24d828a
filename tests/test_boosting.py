"""Boosted trees: equal wherever the rows live, leaf-wise growth, missing values."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rentforge.operators import boosting
from rentforge.operators.boosting import (BoostedTreesModel, Codes, Layout, TreeSettings, best_splits, coded_rows, fit_codes,
                                          fit_forests, sums_per_leaf)
from rentforge.operators.models import boosted_trees_spec, fit_bundle, tree_model_of
from rentforge.plans import common as C


@pytest.fixture(scope="module")
def halls(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a) if i % 9 else None, float(b), "wxyz"[k], float(3 * a * (k == 2) - b + (40 if i % 9 == 0 else 0)))
            for i, (a, b, k) in enumerate(zip(rng.integers(0, 50, 800), rng.normal(0, 9, 800), rng.integers(0, 4, 800)))]
    return spark.createDataFrame(rows, "a double, b double, k string, y double").persist()


def fitted(halls, models, **kwargs):
    codes = fit_codes(halls, ["a", "b"], {"k": ["w", "x", "y", "z"]})
    coded = coded_rows(halls, 0, codes, "y", "b < 8").union(coded_rows(halls, 1, codes, "y", "b > -8"))
    return codes, fit_forests(coded, {0: codes, 1: codes}, models, **kwargs)


def test_distributed_rows_give_the_same_trees(halls):
    models = [(0, TreeSettings(n_trees=3, num_leaves=9, row_sample=0.7, column_sample=0.6)),
              (1, TreeSettings(n_trees=2, num_leaves=5, min_rows_per_leaf=30))]
    _, near = fitted(halls, models)
    for parts in (2, 5):
        _, far = fitted(halls.repartition(parts), models, max_local_rows=0)
        assert [r["forest"] for r in far] == [r["forest"] for r in near]
        assert [r["mean_abs_error"] for r in far] == pytest.approx([r["mean_abs_error"] for r in near])


def test_each_model_is_grown_once(spark, halls):
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("grown-once", "seven models, one task each")
    try:
        fitted(halls, [(0, TreeSettings(n_trees=1))] * 7)
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("grown-once")]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds].count(7) == 1


def test_best_split_equals_trying_every_cut():
    rng = np.random.default_rng(1)
    layout = Layout(Codes({"a": [1.0, 2.0, 3.0]}, {"k": ["p", "q", "r"]}))
    codes = np.column_stack([rng.integers(0, 5, 60), rng.integers(1, 4, 60)]).astype(np.int32)
    y = rng.integers(-9, 9, 60).astype(float)
    (gain, *_), = best_splits(sums_per_leaf(codes, layout, np.zeros(60, dtype=int), 1, y), layout, layout.cuttable, 5)
    sides = [(codes[:, 0] <= c) & ((codes[:, 0] > 0) | missing_left) for c in (1, 2, 3) for missing_left in (False, True)]
    sides += [codes[:, 1] == c for c in (2, 3)]
    spread = lambda v: ((v - v.mean()) ** 2).sum()
    want = max(spread(y) - spread(y[s]) - spread(y[~s]) for s in sides if 5 <= s.sum() <= 55)
    assert gain == pytest.approx(want)


def test_missing_values_take_the_better_side(spark, halls):
    codes, (only, _) = fitted(halls, [(0, TreeSettings(n_trees=60, min_rows_per_leaf=5)), (1, TreeSettings(n_trees=1))])
    model = BoostedTreesModel.of(codes, only["forest"])
    scored = model.transform(halls).where("b < 8").select(F.abs(F.col("y") - F.col("prediction")).alias("e"), F.isnull("a").alias("gap"))
    errors = {r["gap"]: r["e"] for r in scored.groupBy("gap").agg(F.avg("e").alias("e")).collect()}
    spread = halls.agg(F.stddev("y")).first()[0]
    assert errors[True] < spread / 4 and errors[False] < spread / 4


def test_trees_grow_leaf_by_leaf_up_to_31(spark, sf001, scratch):
    rows = C.modelling_rows(spark, sf001)
    error = {}
    for name, settings in {"leafwise": {}, "depth4": {"max_depth": 4, "num_leaves": 16}}.items():
        bundle = fit_bundle(rows, boosted_trees_spec(**settings))
        error[name] = bundle.transform(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("base_rent")))).first()[0]
        assert (max(tree_model_of(bundle).leaves_per_tree()) > 16) == (name == "leafwise")
        assert max(tree_model_of(bundle).leaves_per_tree()) <= 31
    assert error["leafwise"] < error["depth4"]
    bundle.write().save(f"{scratch}/bundle")
    again = PipelineModel.load(f"{scratch}/bundle").transform(rows.limit(50)).select("prediction").collect()
    assert again == bundle.transform(rows.limit(50)).select("prediction").collect()


def test_only_branches_with_wanted_leaves_are_walked(monkeypatch):
    rng = np.random.default_rng(6)
    layout = Layout(Codes({"a": [float(i) for i in range(40)]}, {"k": ["p", "q", "r"]}))
    columns = np.stack([rng.integers(0, 41, 2000), rng.integers(1, 4, 2000)]).astype(np.uint8)
    tree, members = boosting.grow_tree(columns, layout, layout.cuttable, TreeSettings(num_leaves=12),
                                       np.rint(columns[0] * 3.0 + 40 * (columns[1] == 2)), np.ones(2000, dtype=bool))
    every, walked = np.arange(2000), []
    found = tree.members(list(members), every, columns, layout)
    assert {leaf: sorted(rows) for leaf, rows in found.items()} == {leaf: sorted(rows) for leaf, rows in members.items()}
    divide = boosting.Tree.divide
    monkeypatch.setattr(boosting.Tree, "divide", lambda self, node, *rest: walked.append(node) or divide(self, node, *rest))
    only = max(members)
    assert sorted(tree.members([only], every, columns, layout)[only]) == sorted(members[only])
    assert len(walked) == tree.depth[only] < len(members) - 1


def test_only_the_smaller_half_of_a_split_leaf_is_added_up(monkeypatch):
    rng = np.random.default_rng(5)
    layout = Layout(Codes({"a": [float(i) for i in range(40)]}, {"k": ["p", "q", "r"]}))
    codes = np.stack([rng.integers(0, 41, 3000), rng.integers(1, 4, 3000)]).astype(np.int32)
    learning = rng.random(3000) < 0.8
    added = []
    monkeypatch.setattr(boosting, "sums_per_leaf", lambda c, *rest: added.append(len(c)) or sums_per_leaf(c, *rest))
    y = np.rint(codes[0] * (codes[1] + 1) + rng.normal(0, 9, 3000))
    tree, members = boosting.grow_tree(codes, layout, layout.cuttable, TreeSettings(num_leaves=20), y, learning)
    assert added[0] == learning.sum() and all(n <= added[0] / 2 for n in added[1:])
    assert sorted(np.concatenate(list(members.values()))) == list(range(3000))
    for leaf, rows in members.items():
        assert tree.value[leaf] == pytest.approx(y[rows[learning[rows]]].mean())
