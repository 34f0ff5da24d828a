"""Tree scoring and Shapley kernels against direct, row-by-row computations."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from rentforge import presets as P
from rentforge.operators import trees
from rentforge.plans import common as C
from rentforge.sources import tables

FEATURES = ["living_space", "rooms", "floor", "year_constructed"]


def node_lookup(nodes_pdf):
    return {(r.tree_id, r.node_id): r for r in nodes_pdf.itertuples()}


def walk_one(lookup, tree, x):
    node = lookup[(tree, 0)]
    while isinstance(node.split_feature, str):
        v = x[node.split_feature]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            nxt = node.left_child if node.default_left else node.right_child
        else:
            nxt = node.left_child if v <= node.threshold else node.right_child
        node = lookup[(tree, int(nxt))]
    return node.leaf_value


def expected_value(lookup, tree, node_id, x, subset):
    """v(S) of one tree by the recursive definition."""
    node = lookup[(tree, node_id)]
    if not isinstance(node.split_feature, str):
        return node.leaf_value
    if node.split_feature in subset:
        v = x[node.split_feature]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            go_left = bool(node.default_left)
        else:
            go_left = v <= node.threshold
        return expected_value(lookup, tree, int(node.left_child if go_left else node.right_child), x, subset)
    left, right = lookup[(tree, int(node.left_child))], lookup[(tree, int(node.right_child))]
    return (left.cover * expected_value(lookup, tree, int(node.left_child), x, subset)
            + right.cover * expected_value(lookup, tree, int(node.right_child), x, subset)) / node.cover


def shapley(v, m):
    phi = []
    for i in range(m):
        total = 0.0
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                total += w * (v(set(s) | {i}) - v(set(s)))
        phi.append(total)
    return phi


@pytest.fixture(scope="module")
def sample(spark, sf0001):
    offers = tables.read_offers(spark, sf0001).withColumnRenamed("no_rooms", "rooms")
    return offers.select("scout_id", "scraped_at", *FEATURES).limit(40).toPandas()


def test_ensemble_scores_match_row_by_row_walk(spark, sf0001, sample):
    nodes = tables.read_tree_nodes(spark, sf0001).toPandas()
    ens = C.ensembles(spark, sf0001)
    X = trees.feature_matrix(sample, FEATURES)
    for mid, e in ens.items():
        lookup = node_lookup(nodes[nodes.model_id == mid])
        got = e.raw_sum(X)
        for i, row in sample.iterrows():
            x = {f: (None if pd.isna(row[f]) else float(row[f])) for f in FEATURES}
            want = sum(walk_one(lookup, t, x) for t in sorted(nodes[nodes.model_id == mid].tree_id.unique()))
            assert got[i] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_tree_shap_is_exact_shapley_of_cover_weighted_expectations(spark, sf0001, sample):
    nodes = tables.read_tree_nodes(spark, sf0001).toPandas()
    ens = C.ensembles(spark, sf0001, [501])[501]
    sub = nodes[nodes.model_id == 501]
    lookup = node_lookup(sub)
    tree_ids = sorted(sub.tree_id.unique())[:100]
    head = sample.head(6).reset_index(drop=True)
    head.insert(0, "rid", range(len(head)))
    df = spark.createDataFrame(head)
    got = trees.tree_shap(df, ens, ["rid"]).toPandas()
    for _, row in head.iterrows():
        x = {f: (None if pd.isna(row[f]) else float(row[f])) for f in FEATURES}
        v = lambda s: sum(expected_value(lookup, t, 0, x, {FEATURES[j] for j in s}) for t in tree_ids)
        want = shapley(v, 4)
        mine = got[got.rid == row.rid].set_index("feature")
        assert [mine.loc[f, "contribution"] for f in FEATURES] == pytest.approx(want, rel=1e-9, abs=1e-6)
        base = v(set())
        assert mine["expected_value"].iloc[0] == pytest.approx(base, rel=1e-12)
        full = sum(walk_one(lookup, t, x) for t in tree_ids)
        assert mine["contribution"].sum() + base == pytest.approx(full, rel=1e-9)


def test_background_shapley_matches_brute_force(spark):
    def f(X):
        return 3 * X[:, 0] + X[:, 1] * X[:, 2] - np.where(np.isnan(X[:, 3]), 1.0, X[:, 3]) ** 2

    rng = np.random.default_rng(1)
    B = rng.normal(size=(7, 4))
    pts = rng.normal(size=(5, 4))
    pts[0, 3] = np.nan
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "rid long, a double, b double, c double, d double")
    got = trees.background_shapley(df, f, B, ["a", "b", "c", "d"], ["rid"]).toPandas()
    for i, x in enumerate(pts):
        def v(s):
            Z = B.copy()
            for j in s:
                Z[:, j] = x[j]
            return float(np.mean(f(Z)))
        want = shapley(v, 4)
        mine = got[got.rid == i].set_index("feature")["contribution"]
        assert [mine[c] for c in "abcd"] == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert mine.sum() + got.base_value.iloc[0] == pytest.approx(float(f(x[None, :])[0]), rel=1e-9)


def test_sampled_shapley_is_exact_for_linear_models(spark):
    w = np.array([2.0, -1.0, 0.5, 0.0, 3.0])

    def f(X):
        return X @ w + 1.0

    rng = np.random.default_rng(2)
    B = rng.integers(0, 2, size=(6, 5)).astype(float)
    pts = rng.integers(0, 2, size=(8, 5)).astype(float)
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "rid long, v array<double>")
    got = trees.sampled_shapley(df, f, B, list("abcde"), "v", ["rid"]).toPandas()
    for i, x in enumerate(pts):
        want = w * (x - B.mean(axis=0))
        mine = got[got.rid == i].set_index("feature")["contribution"].reindex(list("abcde")).fillna(0.0)
        assert mine.to_numpy() == pytest.approx(want, abs=1e-12)


def test_tabulated_contributions_equal_those_of_single_rows(spark, sf0001):
    ensemble = C.ensembles(spark, sf0001, [501])[501]
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.uniform(10, 200, 300), rng.integers(1, 7, 300), rng.integers(0, 9, 300), rng.integers(1880, 2020, 300)])
    X[rng.random(X.shape) < 0.1] = np.nan
    tables = trees.compile_trees(ensemble, with_contributions=True)
    want = trees.shapley_from_subsets(ensemble.subset_values(X, tables.trees), 4)
    assert tables.trees.size and tables.shapley(X) == pytest.approx(want, abs=1e-9)


def test_sampled_shapley_follows_an_ensemble_like_any_function(spark, sf001):
    ens = C.ensembles(spark, sf001, [P.SERVED_MODEL_ID])[P.SERVED_MODEL_ID]
    assert trees.SwitchedTrees.fits(ens)
    rng = np.random.default_rng(4)
    values = np.column_stack([rng.integers(20, 150, 40) / 2 + 20, rng.integers(1, 6, 40), rng.integers(0, 6, 40), rng.integers(1900, 2020, 40)])
    values[::7, 2:] = np.nan
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "scout_id long, v array<double>").coalesce(1)
    background = np.array([[50.0, 2.0, 1.0, 1960.0], [81.5, np.nan, 3.0, np.nan], [120.0, 4.0, np.nan, 2015.0]])
    by = ["scout_id", "feature"]
    fast, plain = (trees.sampled_shapley(rows, model, background, ens.features, "v", ["scout_id"]).toPandas()
                   .sort_values(by, ignore_index=True) for model in (ens, ens.estimate))
    assert len(fast) and fast[by].equals(plain[by])
    assert np.allclose(fast["contribution"], plain["contribution"], rtol=1e-9)


def test_rows_are_gathered_across_batches():
    frame = pd.DataFrame({"a": range(10)})
    parts = list(trees.gathered((frame.iloc[i:i + 2] for i in range(0, 10, 2)), 4))
    assert [len(p) for p in parts] == [4, 4, 2]
    assert pd.concat(parts, ignore_index=True).equals(frame)
