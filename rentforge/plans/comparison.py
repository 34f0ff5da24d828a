"""Model comparison, out-of-fold prediction, tuning and model export jobs."""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge import presets as P
from rentforge.operators import evaluation as E
from rentforge.operators import intervals as I
from rentforge.operators import splits
from rentforge.operators.boosting import BoostedTreesModel, TreeSettings, coded_rows, fit_forests
from rentforge.operators.forest import ForestModel
from rentforge.operators.group_holdout import errors_without_each_group
from rentforge.operators.models import (ModelSpec, boosted_trees_spec, fit_boosted, fit_bundle, predict, prepared_codes,
                                        random_forest_spec, tree_model_of)
from rentforge.operators.preprocess import fit_preprocessor
from rentforge.plans import common as C
from rentforge.plans.learning import split_frames
from rentforge.session import scratch_path
from rentforge.sources import sinks
from rentforge.sources.model_store import ModelStore

IDS = list(P.IDENTITY)
COMPARED_MODELS = ["mean", "median", "linear", "ridge", "random_forest", "boosted_trees"]
_COMPARISONS: dict[tuple, tuple] = {}
_SEARCHES: dict[tuple, tuple] = {}


def model_spec(name: str) -> ModelSpec:
    if name in ("mean", "median", "linear"):
        return ModelSpec(name)
    if name == "ridge":
        return ModelSpec("ridge", {"alpha": 1.0})
    if name == "random_forest":
        return random_forest_spec()
    if name == "boosted_trees":
        return boosted_trees_spec()
    raise ValueError(f"unknown model: {name}")


def scored_metrics(bundle: PipelineModel, test: DataFrame, label: str = P.TARGET) -> DataFrame:
    scored = predict(bundle, test, [label]).select(F.col(label).alias("actual"), F.col("prediction").alias("estimate"))
    return E.regression_metrics(scored)


def fit_many(jobs, parallelism: int = 4):
    """Fit independent (key, train, spec, prep) jobs: boosted trees together, all others side by side."""
    boosted = {key: rest for key, *rest in jobs if rest[1].kind == "boosted_trees"}

    def run(job):
        key, train, spec, prep = job
        return key, fit_bundle(train, spec, prep)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = dict(pool.map(run, [job for job in jobs if job[0] not in boosted]))
    if boosted:
        fitted |= fit_boosted(boosted)
    return {key: fitted[key] for key, *_ in jobs}


def compare(rows: DataFrame, models=COMPARED_MODELS, parallelism: int = 4):
    """Fit every model under a random and a postal-code-grouped split.

    Preprocessing is learnt once per split from its training rows and shared
    by the models of that split. Returns the metrics table (one row per model
    and split, with the selected grouped row flagged) and the bundles.
    """
    frames = {
        "random": split_frames(splits.split_random(rows)),
        "grouped": split_frames(splits.split_grouped(rows, "postal_code")),
    }
    preps = {name: fit_preprocessor(train) for name, (train, _) in frames.items()}
    jobs = [((m, s), frames[s][0], model_spec(m), preps[s]) for s in frames for m in models]
    bundles = fit_many(jobs, parallelism)
    parts = []
    for (m, s), bundle in bundles.items():
        met = scored_metrics(bundle, frames[s][1])
        parts.append(met.select(F.lit(m).alias("model"), F.lit(s).alias("split"), F.col("n").alias("n_test"),
                                *E.METRIC_COLUMNS))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    local = table.collect()
    grouped = sorted((r for r in local if r["split"] == "grouped"),
                     key=lambda r: (r["mae"], models.index(r["model"])))
    best = grouped[0]["model"] if grouped else None
    schema = table.schema.add(T.StructField("selected", T.BooleanType()))
    out = rows.sparkSession.createDataFrame(
        [tuple(r) + (r["split"] == "grouped" and r["model"] == best,) for r in local], schema)
    return out, bundles, best, frames


def save_bundle(bundle: PipelineModel, path: str, check_rows: DataFrame | None = None) -> PipelineModel:
    """Save a bundle, reload it and (optionally) check that it predicts exactly as before."""
    bundle.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    if check_rows is not None:
        a = predict(bundle, check_rows, IDS).withColumnRenamed("prediction", "__a")
        b = predict(loaded, check_rows, IDS).withColumnRenamed("prediction", "__b")
        both = a.withColumn("__i", F.monotonically_increasing_id()).join(
            b.withColumn("__i", F.monotonically_increasing_id()), "__i")
        if both.where(~F.col("__a").eqNullSafe(F.col("__b"))).limit(1).count():
            raise RuntimeError("reloaded bundle predicts differently")
    return loaded


def compare_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six regressors under random and grouped splits; the best grouped model is saved.

    Writes the selected bundle (``selected_model``) and the comparison table
    (``comparison``) below ``out_dir``.
    """
    key = C._key(spark, "compare", base_dir)
    known = _COMPARISONS.get(key)
    if known is None or out_dir:
        out_dir = out_dir or scratch_path(spark, "compare-models")
        table, bundles, best, frames = known[:4] if known else compare(C.modelling_rows(spark, base_dir))
        save_bundle(bundles[(best, "grouped")], f"{out_dir}/selected_model", frames["grouped"][1])
        sinks.write_table(table, f"{out_dir}/comparison")
        _COMPARISONS[key] = (table, bundles, best, frames, out_dir)
    return _COMPARISONS[key][0]


def compare_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median baselines under a temporal and a district-holdout split."""
    rows = C.modelling_rows(spark, base_dir)
    variants = {"temporal": splits.split_temporal(rows), "region": splits.split_region_holdout(rows, "district")}
    parts = []
    for split_name, df in variants.items():
        train, test = split_frames(df)
        for m in ("mean", "median"):
            met = scored_metrics(fit_bundle(train, ModelSpec(m)), test)
            parts.append(met.select(F.lit(m).alias("model"), F.lit(split_name).alias("split"),
                                    F.col("n").alias("n_test"), *E.METRIC_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold(rows: DataFrame, spec: ModelSpec, fold_col: str = "fold", k: int | None = None,
                keep=None, parallelism: int = 4) -> DataFrame:
    """Predict every row with a model fitted on the other folds (preprocessing inside each fold)."""
    keep = list(keep) if keep is not None else list(rows.columns)
    folds = sorted(r[0] for r in rows.select(fold_col).distinct().collect()) if k is None else list(range(k))
    jobs = [(f, rows.where(F.col(fold_col) != f), spec, None) for f in folds]
    bundles = fit_many(jobs, parallelism)
    parts = [predict(bundles[f], rows.where(F.col(fold_col) == f), keep) for f in folds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-baseline predictions for every row from models that never saw its postal code."""
    rows = splits.group_kfold(C.modelling_rows(spark, base_dir)).persist()
    pred = out_of_fold(rows, ModelSpec("median"), keep=IDS + ["postal_code", "fold", P.TARGET])
    return pred.select(*IDS, "postal_code", "fold", P.TARGET, "prediction")


# ----- random search and conformal calibration of the tuned model -----

def draw_candidates(n: int = P.SEARCH_CANDIDATES, seed: int = P.SEED, space=None) -> list[dict]:
    """Random settings from the search space (log-uniform learning rate)."""
    space = space or P.SEARCH_SPACE
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lo, hi = space["learning_rate"]
        out.append({
            "candidate": i,
            "n_trees": rng.randint(*space["n_trees"]),
            "learning_rate": math.exp(rng.uniform(math.log(lo), math.log(hi))),
            "num_leaves": rng.randint(*space["num_leaves"]),
            "min_rows_per_leaf": rng.randint(*space["min_rows_per_leaf"]),
            "row_sample": rng.uniform(*space["row_sample"]),
            "column_sample": rng.uniform(*space["column_sample"]),
        })
    return out


def candidate_spec(c: dict) -> ModelSpec:
    """Log-target boosted trees with the settings of one candidate."""
    names = ("n_trees", "learning_rate", "num_leaves", "min_rows_per_leaf", "row_sample", "column_sample")
    return boosted_trees_spec(log_target=True, **{name: c[name] for name in names})


def random_search_table(train_rows: DataFrame, candidates: list[dict], k: int = P.CV_FOLDS) -> tuple[DataFrame, dict]:
    """Grouped k-fold cross-validated MAE (euros) of each candidate, ranked.

    Each fold is a data set of its own, prepared from its training rows only; all
    candidates and folds then grow together.
    """
    rows = splits.group_kfold(train_rows, "postal_code", k).persist()
    parts, codes = [], {}
    for f in range(k):
        train = rows.where(F.col("fold") != f)
        prep = fit_preprocessor(train)
        codes[f] = prepared_codes(train, prep)
        labelled = prep.prepared(rows).withColumn("__y", F.log1p(F.col(P.TARGET).cast("double")))
        parts.append(coded_rows(labelled, f, codes[f], "__y", f"fold <> {f}"))
    models = [(f, TreeSettings(**candidate_spec(c).params)) for c in candidates for f in range(k)]
    fitted = fit_forests(reduce(DataFrame.union, parts), codes, models, log_scale=True, keep_trees=False)
    rows.unpersist()
    errors = [r["mean_abs_error"] for r in fitted]
    scored = [dict(c, cv_mae=math.fsum(errors[i * k:(i + 1) * k]) / k) for i, c in enumerate(candidates)]
    order = sorted(scored, key=lambda r: (r["cv_mae"], r["candidate"]))
    for rank, r in enumerate(order, 1):
        r["rank"] = rank
    schema = ("candidate int, n_trees int, learning_rate double, num_leaves int, min_rows_per_leaf int, "
              "row_sample double, column_sample double, cv_mae double, rank int")
    table = train_rows.sparkSession.createDataFrame([tuple(r.values()) for r in scored], schema)
    return table, order[0]


def _searched(spark: SparkSession, base_dir: str, n_candidates: int, k: int, space) -> tuple[DataFrame, DataFrame, dict]:
    """Three-way split rows, the search over their train part and its best settings, once per session."""
    key = C._key(spark, "search", base_dir, n_candidates, k, json.dumps(space))
    if key not in _SEARCHES:
        rows = C.materialise(splits.split_three_way(C.modelling_rows(spark, base_dir)))
        candidates = draw_candidates(n_candidates, space=space)
        _SEARCHES[key] = (rows, *random_search_table(rows.where("split = 'train'"), candidates, k))
    return _SEARCHES[key]


def random_search(spark: SparkSession, base_dir: str, n_candidates: int = P.SEARCH_CANDIDATES,
                  k: int = P.CV_FOLDS, out_dir: str | None = None, space=None) -> DataFrame:
    """Random search of log-target boosted trees by grouped CV on the three-way train rows.

    The rank-1 settings are refit on all train rows and saved below ``out_dir``.
    """
    rows, table, best = _searched(spark, base_dir, n_candidates, k, space)
    refit = fit_bundle(rows.where("split = 'train'"), candidate_spec(best))
    save_bundle(refit, f"{out_dir or scratch_path(spark, 'random-search')}/best_model")
    return table


def tune_and_calibrate(spark: SparkSession, base_dir: str, n_candidates: int = P.SEARCH_CANDIDATES,
                       k: int = P.CV_FOLDS, out_dir: str | None = None, space=None,
                       default_trees: int = 100) -> DataFrame:
    """Tune boosted trees, calibrate a 90% conformal interval out of fold, report per variant.

    Variants: raw target, log target and the tuned log-target model. The
    interval radius comes from out-of-fold predictions of the tuned setup over
    train plus calibration rows; coverage and width are measured on test.
    Below ``out_dir``, ``tuned`` is a store whose newest version holds the model
    with its radius, and ``run_results`` gains this run's figures.
    """
    out_dir = out_dir or scratch_path(spark, "tune")
    rows, search, best = _searched(spark, base_dir, n_candidates, k, space)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    specs = {"gbm_default": boosted_trees_spec(n_trees=default_trees),
             "gbm_log_target": boosted_trees_spec(n_trees=default_trees, log_target=True),
             "gbm_log_tuned": candidate_spec(best)}
    pool = splits.group_kfold(rows.where("split <> 'test'"), "postal_code", k)
    bundles, radius = fit_with_radius([(name, train, spec, None) for name, spec in specs.items()], pool,
                                      specs["gbm_log_tuned"], k)
    tuned_test = predict(bundles["gbm_log_tuned"], test, [P.TARGET]).select(
        F.col(P.TARGET).alias("actual"), F.col("prediction").alias("estimate"))
    coverage, width = I.coverage_summary(I.with_interval(tuned_test, radius))
    table = reduce(DataFrame.unionByName, [
        scored_metrics(bundle, test).select(F.lit(name).alias("variant"), *E.METRIC_COLUMNS,
                                            F.lit(coverage).alias("coverage"), F.lit(width).alias("interval_width"))
        for name, bundle in bundles.items()])
    table = C.materialise(table)
    version = ModelStore(spark, f"{out_dir}/tuned").add(bundles["gbm_log_tuned"], radius, {"settings": best})
    sinks.append_run_results(sinks.run_results_rows(version, table, best), f"{out_dir}/run_results")
    sinks.write_table(search, f"{out_dir}/search")
    return table


def fit_with_radius(jobs: list[tuple], rows: DataFrame, spec: ModelSpec, k: int) -> tuple[dict, I.ConformalRadius]:
    """Bundles of ``jobs``, and the interval radius of ``spec``, fitted together.

    The radius comes from estimates of ``rows`` by models that never saw their ``fold``.
    """
    rows = rows.persist()
    folds = [(("fold", f), rows.where(F.col("fold") != f), spec, None) for f in range(k)]
    bundles = fit_many([*jobs, *folds])
    estimates = reduce(DataFrame.union, [predict(bundles[key], rows.where(F.col("fold") == key[1]), [P.TARGET])
                                         for key, *_ in folds])
    radius = I.calibrate(C.materialise(estimates.select(F.col(P.TARGET).alias("actual"), F.col("prediction").alias("estimate"))))
    rows.unpersist()
    return {key: bundles[key] for key, *_ in jobs}, radius


# ----- errors on unseen districts, retraining -----

def hold_out_each_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors on each district of a ridge model trained on all other districts."""
    return errors_without_each_group(C.modelling_rows(spark, base_dir), "district", P.NUMERIC_FEATURES,
                                     P.CATEGORICAL_FEATURES, P.TARGET)


def retrain_and_promote(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                        n_trees: int = 100) -> DataFrame:
    """Retrain on earlier offers and promote the new model if it beats the served one on the latest.

    The new model goes into the store at ``store_dir`` with its preprocessing and
    interval, beside all earlier versions. It is promoted there if its error is
    lower; otherwise whatever served before goes on serving.
    """
    train, test = C.calibration_rows(spark, base_dir), C.evaluation_rows(spark, base_dir)
    spec = boosted_trees_spec(log_target=True, n_trees=n_trees)
    bundles, radius = fit_with_radius([("retrained", train, spec, None)], splits.group_kfold(train), spec, P.CV_FOLDS)
    model = bundles["retrained"]
    estimates = predict(model, test, [P.TARGET]).select(F.col(P.TARGET).alias("actual"), F.col("prediction").alias("estimate"))
    contenders = {"served": (C.evaluation_scores(spark, base_dir), C.served_radius(spark, base_dir)),
                  "retrained": (C.materialise(estimates), radius)}
    rows = {}
    for name, (scored, own_radius) in contenders.items():
        coverage, width = I.coverage_summary(I.with_interval(scored, own_radius))
        rows[name] = (*E.regression_metrics(scored).select("n", *E.METRIC_COLUMNS).first(), coverage, width)
    winner = "retrained" if rows["retrained"][1] < rows["served"][1] else "served"
    store = ModelStore(spark, store_dir or scratch_path(spark, "models"))
    version = store.add(model, radius, {"mae": rows["retrained"][1], "mae_of_served": rows["served"][1]})
    if winner == "retrained":
        store.promote(version)
    metrics = ", ".join(f"{c} double" for c in [*E.METRIC_COLUMNS, "coverage", "median_width"])
    return spark.createDataFrame([(name, *row, name == winner) for name, row in rows.items()],
                                 f"model string, n long, {metrics}, promoted boolean")


# ----- export of a trained tree ensemble as a portable node table -----

def export_tree_nodes(spark: SparkSession, bundle: PipelineModel, model_id: int, slot_names: list[str],
                      path: str) -> DataFrame:
    """Nodes of a bundle's tree ensemble in the imported node-table layout.

    An MLlib forest is saved and its node data read back as a DataFrame; leaf values
    carry the tree weight (one over the tree count), and the node cover is the
    training row count reaching it.
    """
    model = tree_model_of(bundle)
    if model is None:
        raise ValueError("bundle holds no tree ensemble")
    if isinstance(model, BoostedTreesModel):
        return model.node_table(spark, model_id)
    if isinstance(model, ForestModel):
        return model.node_table(model_id)
    model.write().overwrite().save(path)
    weights = [w / len(model.treeWeights) for w in model.treeWeights]
    data = spark.read.parquet(f"{path}/data")
    wmap = F.create_map(*[v for i, w in enumerate(weights) for v in (F.lit(i), F.lit(float(w)))])
    names = F.array(*[F.lit(n) for n in slot_names])
    nd = F.col("nodeData")
    is_split = nd["leftChild"] >= 0
    split = nd["split"]
    # One-hot slots are binary categorical features for MLlib: a split lists the
    # categories going left. Category 0 left is "x <= 0.5"; category 1 left is
    # the same threshold with the children swapped.
    cats = split["leftCategoriesOrThreshold"]
    is_cat = split["numCategories"] > 0
    one_left = is_cat & F.array_contains(cats, 1.0)
    zero_left = is_cat & F.array_contains(cats, 0.0)
    threshold = (F.when(one_left & zero_left, F.lit(float("inf"))).when(is_cat, F.lit(0.5))
                 .otherwise(cats[0]))
    swap = one_left & ~zero_left
    return data.select(
        F.lit(model_id).cast("long").alias("model_id"), F.col("treeID").cast("int").alias("tree_id"),
        nd["id"].cast("int").alias("node_id"),
        F.when(is_split, F.element_at(names, split["featureIndex"] + 1)).alias("split_feature"),
        F.when(is_split, threshold).alias("threshold"),
        F.when(is_split, F.lit(False)).alias("default_left"),
        F.when(is_split, F.when(swap, nd["rightChild"]).otherwise(nd["leftChild"])).cast("int").alias("left_child"),
        F.when(is_split, F.when(swap, nd["leftChild"]).otherwise(nd["rightChild"])).cast("int").alias("right_child"),
        F.when(~is_split, nd["prediction"] * wmap[F.col("treeID")]).alias("leaf_value"),
        nd["rawCount"].cast("long").alias("cover"))


def export_deploy_assets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The compared models' selected tree ensemble as a node table, with the category lists.

    When the selected model is not a tree ensemble, the best tree ensemble of
    the same comparison is exported. The category vocabulary is written beside
    the node table.
    """
    from rentforge.operators.preprocess import category_vocabulary

    compare_models(spark, base_dir)
    table, bundles, best, frames, cmp_dir = _COMPARISONS[C._key(spark, "compare", base_dir)]
    chosen = best if best in ("random_forest", "boosted_trees") else min(
        ("random_forest", "boosted_trees"),
        key=lambda m: table.where((F.col("model") == m) & (F.col("split") == "grouped")).first()["mae"])
    bundle = bundles[(chosen, "grouped")]
    prep = fit_preprocessor(frames["grouped"][0])
    out_dir = out_dir or scratch_path(spark, "deploy")
    nodes = export_tree_nodes(spark, bundle, 1, prep.feature_names(), f"{out_dir}/mllib_model")
    sinks.write_table(nodes, f"{out_dir}/tree_nodes")
    sinks.write_table(category_vocabulary(C.modelling_rows(spark, base_dir), P.CATEGORICAL_FEATURES),
                      f"{out_dir}/category_vocabulary")
    return spark.read.parquet(f"{out_dir}/tree_nodes")
