"""Regressors as fitted ``PipelineModel`` bundles.

A bundle holds the train-only preprocessing and the model, so it scores any
frame with the raw input columns and saves / loads as one folder. Baselines
and linear models are SQL expressions; boosted trees and random forests read the
prepared columns. A forest that draws columns, or learns from more rows than a task
may hold, is an MLlib model on the assembled feature vector. A log-target wrapper fits
on ``log1p(label)`` and maps predictions back with ``expm1`` (no bias correction).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.quantiles import exact_median
from rentforge.operators.boosting import (MAX_BINS, BoostedTreesModel, Codes, TreeSettings, coded_rows, fit_codes,
                                          fit_forests)
from rentforge.operators.forest import MAX_TASK_ROWS, ForestModel, ForestSettings, fit_forest
from rentforge.operators.linear import fit_linear
from rentforge.operators.preprocess import FittedPreprocessor, cat_col, fit_preprocessor, num_col, sql_double

LINEAR_KINDS = {"linear": "ols", "ridge": "ridge", "lasso": "lasso", "elasticnet": "elasticnet"}
TREE_KINDS = ("random_forest", "boosted_trees", "boosted_trees_depth6")


@dataclass
class ModelSpec:
    """What to fit: a model kind, its parameters and whether the target is logged."""

    kind: str
    params: dict = field(default_factory=dict)
    log_target: bool = False
    label: str = P.TARGET


def random_forest_spec(**overrides) -> ModelSpec:
    """100 bootstrap trees, depth up to 20, at least 4 rows per leaf, all features per split."""
    params = dict(numTrees=100, maxDepth=20, minInstancesPerNode=4, featureSubsetStrategy="all",
                  subsamplingRate=1.0, bootstrap=True, maxBins=32, seed=P.SEED)
    params.update(overrides)
    return ModelSpec("random_forest", params)


def boosted_trees_spec(log_target: bool = False, **settings) -> ModelSpec:
    """Gradient boosting on squared error; see :class:`TreeSettings` for the settings and their defaults."""
    return ModelSpec("boosted_trees", {"seed": P.SEED, **settings}, log_target=log_target)


def prepared_codes(train: DataFrame, prep: FittedPreprocessor, bins: int = MAX_BINS) -> Codes:
    """Codes of the prepared columns: bins of the scaled numerics, slots of the categories."""
    return fit_codes(prep.prepared(train), [num_col(f) for f in prep.numeric],
                     {cat_col(f): prep.categories[f] for f in prep.categorical}, bins)


def forest_stages(train: DataFrame, label: Column, prep: FittedPreprocessor, params: dict, prediction_col: str) -> list:
    """A random forest that considers all columns at each split, with its preprocessing."""
    codes = prepared_codes(train, prep, params["maxBins"])
    labelled = prep.prepared(train).withColumn("__y", label).where("__y IS NOT NULL")
    settings = ForestSettings(params["numTrees"], params["maxDepth"], params["minInstancesPerNode"], params["seed"])
    trees = fit_forest(coded_rows(labelled, 0, codes, "__y", "true"), codes, settings)
    return [SQLTransformer(statement=prep.sql_statement()), ForestModel.of(codes, trees, prediction_col)]


def boosted_stages(prep: FittedPreprocessor, codes: Codes, forest: str, log_target: bool) -> PipelineModel:
    """A fitted forest with its preprocessing as one bundle."""
    raw = "__raw_prediction" if log_target else "prediction"
    stages = [SQLTransformer(statement=prep.sql_statement()), BoostedTreesModel.of(codes, forest, raw)]
    return PipelineModel(stages + ([SQLTransformer(statement=EXPM1_STATEMENT)] if log_target else []))


def fit_boosted(jobs: dict, parallelism: int = 4) -> dict:
    """Fit boosted trees for all ``{key: (train, spec, preprocessor or None)}`` together; bundles by key."""
    def prepare(job: tuple) -> tuple[FittedPreprocessor, Codes]:
        train, _, prep = job
        prep = prep or fit_preprocessor(train)
        return prep, prepared_codes(train, prep)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        preps, found = zip(*pool.map(prepare, jobs.values()))
    parts, codes = [], dict(enumerate(found))
    for i, (train, spec, _) in enumerate(jobs.values()):
        y = F.col(spec.label).cast("double")
        labelled = preps[i].prepared(train).withColumn("__y", F.log1p(y) if spec.log_target else y)
        parts.append(coded_rows(labelled, i, codes[i], "__y", "true"))
    fitted = fit_forests(reduce(DataFrame.union, parts), codes,
                         [(i, TreeSettings(**spec.params)) for i, (_, spec, _) in enumerate(jobs.values())])
    return {key: boosted_stages(preps[i], codes[i], fitted[i]["forest"], spec.log_target)
            for i, (key, (_, spec, _)) in enumerate(jobs.items())}


EXPM1_STATEMENT = "SELECT *, expm1(`__raw_prediction`) AS prediction FROM __THIS__"


def constant_stage(value: float, prediction_col: str = "prediction") -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {sql_double(value)} AS `{prediction_col}` FROM __THIS__")


def fitted_constant(train: DataFrame, spec: ModelSpec) -> float:
    """Training mean or exact median of the (optionally logged) label, on the fitted scale."""
    y = F.col(spec.label).cast("double")
    data = train.select((F.log1p(y) if spec.log_target else y).alias("__y"))
    if spec.kind == "mean":
        return float(data.agg(F.avg("__y")).first()[0])
    return float(exact_median(data, "__y"))


def fit_bundle(train: DataFrame, spec: ModelSpec, prep: FittedPreprocessor | None = None) -> PipelineModel:
    """Fit preprocessing (unless given) and the model on ``train``; return one bundle."""
    label = spec.label
    y = F.col(label).cast("double")
    raw_col = "__raw_prediction" if spec.log_target else "prediction"
    post = [SQLTransformer(statement=EXPM1_STATEMENT)] if spec.log_target else []
    fit_label = F.log1p(y) if spec.log_target else y

    if spec.kind in ("mean", "median"):
        return PipelineModel([constant_stage(fitted_constant(train, spec), raw_col)] + post)

    prep = prep or fit_preprocessor(train)
    if spec.kind in LINEAR_KINDS:
        labelled = train.withColumn("__y", fit_label)
        fit = fit_linear(labelled, prep, "__y", LINEAR_KINDS[spec.kind],
                         alpha=spec.params.get("alpha", 1.0), l1_ratio=spec.params.get("l1_ratio", 0.5))
        sql = SQLTransformer(statement=prep.sql_statement())
        return PipelineModel([sql, fit.stage(raw_col)] + post)

    if spec.kind == "boosted_trees":
        return fit_boosted({0: (train, spec, prep)})[0]
    if spec.kind != "random_forest":
        raise ValueError(f"unknown model kind: {spec.kind}")
    whole = {"featureSubsetStrategy": "all", "subsamplingRate": 1.0, "bootstrap": True}
    if whole.items() <= spec.params.items() and train.count() <= MAX_TASK_ROWS:
        return PipelineModel(forest_stages(train, fit_label, prep, spec.params, raw_col) + post)
    est = RandomForestRegressor(featuresCol="features", labelCol="__y", predictionCol=raw_col, **spec.params)
    stages = prep.stages(train)
    labelled = train.withColumn("__y", fit_label)
    fitted = Pipeline(stages=stages + [est]).fit(labelled)
    return PipelineModel(list(fitted.stages) + post)


def predict(bundle: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score ``df`` with a bundle; keeps ``keep`` columns (default: the input's) plus ``prediction``."""
    keep = list(keep) if keep is not None else list(df.columns)
    return bundle.transform(df).select(*keep, "prediction")


def tree_model_of(bundle: PipelineModel) -> BoostedTreesModel | ForestModel | RandomForestRegressionModel | None:
    """The tree-ensemble stage of a bundle, or ``None``."""
    kinds = (BoostedTreesModel, ForestModel, RandomForestRegressionModel)
    return next((s for s in bundle.stages if isinstance(s, kinds)), None)
