"""Random forests grown one tree per task: best splits, equal trees under any partitioning, saving, node tables."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rentforge.operators.forest import ForestModel, ForestSettings, grow_tree, leaf_values
from rentforge.operators.models import fit_bundle, random_forest_spec, tree_model_of
from rentforge.operators.preprocess import fit_preprocessor
from rentforge.operators.trees import load_ensembles
from rentforge.plans import comparison
from rentforge.sources.tables import TREE_MODELS_SCHEMA


@pytest.fixture(scope="module")
def flats(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a) if i % 11 else None, float(b), "pqrs"[k], float(9 * a + 40 * (k == 2) * b + rng.normal()))
            for i, (a, b, k) in enumerate(zip(rng.integers(10, 90, 900), rng.normal(3, 1, 900), rng.integers(0, 4, 900)))]
    return spark.createDataFrame(rows, "living_space double, rooms double, district string, base_rent double").persist()


def test_first_split_equals_trying_every_cut():
    rng = np.random.default_rng(2)
    codes = np.column_stack([rng.integers(1, 7, 80), rng.integers(1, 5, 80)]).astype(np.int32)
    y, weight = rng.integers(-50, 50, 80).astype(float), rng.integers(0, 3, 80)
    tree = grow_tree(codes, 1, y, weight, ForestSettings(max_depth=1, min_rows_per_leaf=6))
    spread = lambda s: (weight[s] * (y[s] - np.average(y[s], weights=weight[s])) ** 2).sum()
    sides = [codes[:, 0] > c for c in range(1, 6)] + [codes[:, 1] == c for c in (2, 3, 4)]
    want = min(spread(s) + spread(~s) for s in sides if min(weight[s].sum(), weight[~s].sum()) >= 6)
    found = leaf_values(tree, codes, 1)
    assert (weight * (y - found) ** 2).sum() == pytest.approx(want)
    assert tree["cover"].tolist()[0] == weight.sum() == tree["cover"][1:].sum()


def test_deep_trees_keep_their_limits_and_fit():
    rng = np.random.default_rng(4)
    codes = np.column_stack([rng.integers(1, 60, 3000), rng.integers(1, 60, 3000)]).astype(np.int32)
    y = (codes[:, 0] * codes[:, 1]).astype(float)
    tree = grow_tree(codes, 2, y, np.ones(3000, dtype=int), ForestSettings())
    leaves = tree[tree["feature"] < 0]
    assert leaves["cover"].min() >= 4 and leaves["cover"].sum() == 3000 and len(leaves) > 300
    assert np.abs(leaf_values(tree, codes, 2) - y).mean() < y.std() / 20


def test_forest_is_saved_and_exported_as_it_predicts(spark, flats, scratch):
    prep = fit_preprocessor(flats, ["living_space", "rooms"], ["district"])
    spec = random_forest_spec(numTrees=6)
    bundle = fit_bundle(flats, spec, prep)
    assert isinstance(tree_model_of(bundle), ForestModel)
    estimates = lambda b: [r[0] for r in b.transform(flats).select("prediction").collect()]
    found = estimates(bundle)
    assert found == estimates(fit_bundle(flats.repartition(5), spec, prep))
    bundle.write().save(f"{scratch}/forest")
    assert found == estimates(PipelineModel.load(f"{scratch}/forest"))

    names = prep.feature_names()
    nodes = comparison.export_tree_nodes(spark, bundle, 3, names, f"{scratch}/nodes")
    models = spark.createDataFrame([(3, "forest", False, 0, names, None)], TREE_MODELS_SCHEMA)
    encoded = prep.prepared(flats).select("num__living_space", "num__rooms", *[
        (F.col("cat__district") == v).cast("double").alias(v) for v in prep.slots("district")]).toPandas().to_numpy()
    assert load_ensembles(models, nodes)[3].raw_sum(encoded) == pytest.approx(found, rel=1e-9)
    assert nodes.where("isnull(split_feature) = isnull(leaf_value) OR isnull(threshold) <> isnull(split_feature)").count() == 0
