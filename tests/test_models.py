"""Model fits against NumPy, bundle persistence, exported trees and the comparison laws."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rentforge.operators import linear
from rentforge.operators.models import ModelSpec, boosted_trees_spec, fit_bundle, predict, tree_model_of
from rentforge.operators.preprocess import fit_preprocessor
from rentforge.operators.trees import load_ensembles
from rentforge.plans import comparison, learning
from rentforge.plans import common as C
from rentforge.sources.tables import TREE_MODELS_SCHEMA


@pytest.fixture(scope="module")
def synthetic(spark):
    rng = np.random.default_rng(7)
    n = 400
    area = rng.uniform(20, 150, n)
    rooms = np.round(area / 25 + rng.normal(0, 0.5, n), 1)
    code = rng.choice(["10115", "10117", "12619", "13055"], n)
    # The district follows the code exactly, so the two one-hot blocks are collinear.
    district = np.where(np.isin(code, ["10115", "10117"]), "Mitte", "Marzahn")
    rent = 8 * area + 40 * rooms + np.where(district == "Mitte", 300, 0) + rng.normal(0, 50, n)
    data = [(float(a), float(r), str(c), str(d), float(y)) for a, r, c, d, y in zip(area, rooms, code, district, rent)]
    data.append((60.0, None, None, "Mitte", 800.0))
    return spark.createDataFrame(data, "living_space double, rooms double, postal_code string, district string, base_rent double")


def design(spark, df, prep):
    pdf = prep.prepared(df).toPandas()
    cols = [f"num__{f}" for f in prep.numeric]
    X = pdf[cols].to_numpy()
    for f in prep.categorical:
        for v in prep.slots(f):
            X = np.column_stack([X, (pdf[f"cat__{f}"] == v).astype(float)])
    return X, pdf["base_rent"].to_numpy()


def test_linear_fits_match_numpy(spark, synthetic):
    prep = fit_preprocessor(synthetic, ["living_space", "rooms"], ["postal_code", "district"])
    X, y = design(spark, synthetic, prep)
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    ols = linear.fit_linear(synthetic, prep, "base_rent", "ols")
    w_ref = np.linalg.pinv(Xc) @ yc
    assert ols.weights == pytest.approx(w_ref, rel=1e-6, abs=1e-6)
    ridge = linear.fit_linear(synthetic, prep, "base_rent", "ridge", alpha=1.0)
    w_ridge = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    assert ridge.weights == pytest.approx(w_ridge, rel=1e-8, abs=1e-8)
    assert ridge.intercept == pytest.approx(y.mean() - X.mean(axis=0) @ w_ridge)


@pytest.mark.parametrize("l1_ratio", [1.0, 0.5])
def test_elastic_net_satisfies_optimality(spark, synthetic, l1_ratio):
    prep = fit_preprocessor(synthetic, ["living_space", "rooms"], ["postal_code", "district"])
    X, y = design(spark, synthetic, prep)
    kind = "lasso" if l1_ratio == 1.0 else "elasticnet"
    fit = linear.fit_linear(synthetic, prep, "base_rent", kind, alpha=1.0, l1_ratio=l1_ratio)
    n = len(y)
    resid = y - fit.intercept - X @ fit.weights
    grad = -(X.T @ resid) / n + (1 - l1_ratio) * fit.weights
    for g, w in zip(grad, fit.weights):
        if abs(w) > 1e-8:
            assert g == pytest.approx(-l1_ratio * np.sign(w), abs=1e-4)
        else:
            assert abs(g) <= l1_ratio + 1e-4
    assert abs(resid.mean()) < 1e-6


def test_sql_predictions_equal_matrix_predictions(spark, synthetic):
    prep = fit_preprocessor(synthetic, ["living_space", "rooms"], ["postal_code", "district"])
    X, _ = design(spark, synthetic, prep)
    fit = linear.fit_linear(synthetic, prep, "base_rent", "ridge")
    got = [r[0] for r in prep.prepared(synthetic).select(fit.predict_column()).collect()]
    assert got == pytest.approx(fit.intercept + X @ fit.weights, rel=1e-10)


def test_log_target_wrapper_and_bundle_roundtrip(spark, synthetic, scratch):
    mean_log = fit_bundle(synthetic, ModelSpec("mean", log_target=True))
    value = predict(mean_log, synthetic.limit(1)).first()["prediction"]
    ref = math.expm1(synthetic.agg(F.avg(F.log1p("base_rent"))).first()[0])
    assert value == pytest.approx(ref, rel=1e-12)
    prep = fit_preprocessor(synthetic, ["living_space", "rooms"], ["postal_code", "district"])
    for spec in [ModelSpec("ridge"), boosted_trees_spec(n_trees=5, num_leaves=8, log_target=True)]:
        bundle = fit_bundle(synthetic, spec, prep)
        path = f"{scratch}/{spec.kind}"
        loaded = comparison.save_bundle(bundle, path)
        a = [r["prediction"] for r in predict(bundle, synthetic).collect()]
        b = [r["prediction"] for r in predict(PipelineModel.load(path), synthetic).collect()]
        assert a == b
        assert loaded is not None


def test_exported_nodes_score_like_the_bundle(spark, synthetic, scratch):
    prep = fit_preprocessor(synthetic, ["living_space", "rooms"], ["postal_code", "district"])
    for spec in [boosted_trees_spec(n_trees=8, num_leaves=16), ModelSpec("random_forest", dict(numTrees=5, maxDepth=4, seed=1))]:
        bundle = fit_bundle(synthetic, spec, prep)
        names = prep.feature_names()
        nodes = comparison.export_tree_nodes(spark, bundle, 7, names, f"{scratch}/{spec.kind}")
        models = spark.createDataFrame([(7, "exported", False, 0, names, None)], TREE_MODELS_SCHEMA)
        ens = load_ensembles(models, nodes)[7]
        out = synthetic
        for stage in prep.stages(synthetic):
            out = stage.transform(out)
        out = bundle.transform(out.drop(*set(out.columns) - {*synthetic.columns, "features"}).withColumnRenamed("features", "vector"))
        out = out.select(vector_to_array("vector").alias("v"), "prediction").toPandas()
        X = np.stack(out.v.to_numpy())
        assert ens.raw_sum(X) == pytest.approx(out.prediction.to_numpy(), rel=1e-6)
        covers = nodes.where("split_feature IS NULL").groupBy("tree_id").agg(F.sum("cover").alias("c")).collect()
        assert all(r["c"] > 0 for r in covers)


def test_trees_beat_the_median_baseline(spark, sf001):
    median = learning.baseline_median(spark, sf001).first()["mae"]
    assert learning.boosted_trees(spark, sf001).first()["mae"] < median
    assert learning.random_forest(spark, sf001).first()["mae"] < median


def test_out_of_fold_predictions_use_other_folds_only(spark, sf0001):
    out = comparison.out_of_fold_predictions(spark, sf0001).toPandas()
    for f, g in out.groupby("fold"):
        others = out[out.fold != f].base_rent.to_numpy()
        assert np.allclose(g.prediction, np.quantile(others, 0.5))
    codes = out.groupby("postal_code", dropna=False).fold.nunique()
    assert (codes == 1).all()


def test_comparison_selects_one_grouped_model(spark, sf0001):
    table = comparison.compare_models(spark, sf0001).toPandas()
    assert len(table) == 12 and table.selected.sum() == 1
    best = table[table.selected].iloc[0]
    grouped = table[table.split == "grouped"]
    assert best.split == "grouped" and best.mae == grouped.mae.min()
    nodes = comparison.export_deploy_assets(spark, sf0001)
    assert nodes.where("node_id = 0").count() > 0


def test_random_search_machinery_on_a_small_budget(spark, sf0001, scratch):
    space = dict(n_trees=(3, 6), learning_rate=(0.05, 0.15), num_leaves=(4, 8), min_rows_per_leaf=(2, 5),
                 row_sample=(0.8, 1.0), column_sample=(0.8, 1.0))
    table = comparison.random_search(spark, sf0001, n_candidates=3, k=2, out_dir=scratch, space=space).toPandas()
    assert sorted(table["rank"]) == [1, 2, 3]
    best = table.sort_values("rank").iloc[0]
    assert best.cv_mae == table.cv_mae.min()
    forest = tree_model_of(PipelineModel.load(f"{scratch}/best_model"))
    assert len(forest.leaves_per_tree()) == best.n_trees and max(forest.leaves_per_tree()) <= best.num_leaves


def test_ridge_takes_a_hundred_thousand_categories(spark):
    rows = spark.range(200_000).selectExpr("CAST(id % 100000 AS STRING) AS code", "CAST(id % 100000 % 7 AS DOUBLE) AS y")
    prep = fit_preprocessor(rows, [], ["code"])
    fit = linear.fit_linear(rows, prep, "y", "ridge", alpha=1.0)
    y = np.array([int(code) % 7 for code in prep.slots("code")])
    # Two rows a category, so a third of its distance from the intercept is kept back.
    assert fit.weights == pytest.approx(2 / 3 * (y - fit.intercept))
    scored = prep.prepared(rows.where("id % 100000 = 12345")).select(fit.predict_column().alias("p")).collect()
    assert [r["p"] for r in scored] == pytest.approx([fit.intercept + 2 / 3 * (12345 % 7 - fit.intercept)] * 2)
