"""Learning jobs: train-only preprocessing, leakage-aware splits and model fits."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.operators import evaluation as E
from rentforge.operators import mapping, splits
from rentforge.operators.leakage import leakage_counts
from rentforge.operators.models import (ModelSpec, boosted_trees_spec, fit_bundle, fitted_constant, predict,
                                        random_forest_spec)
from rentforge.operators.preprocess import fit_preprocessor, infer_feature_roles
from rentforge.operators.preprocess import unseen_categories as find_unseen
from rentforge.plans import common as C
from rentforge.plans import monitoring as _M
from rentforge.plans import sql_fragments as Q

IDS = list(P.IDENTITY)


# ----- preprocessing learnt on the modelling rows, applied to served requests -----

def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests, once per id, with the engineered features."""
    return mapping.engineer_features(C.accepted_requests(spark, base_dir))


def impute_and_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled numeric features of accepted requests, learnt from the modelling rows."""
    prep = fit_preprocessor(C.modelling_rows(spark, base_dir), categorical=())
    long = prep.long_form(request_features(spark, base_dir), ["request_id"])
    names = F.create_map(*[v for i, f in enumerate(prep.numeric) for v in (F.lit(i), F.lit(f))])
    return long.select("request_id", names[F.col("position")].alias("feature"), "value")


def unseen_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values of accepted requests that the modelling rows never had, with their share of requests."""
    prep = fit_preprocessor(C.modelling_rows(spark, base_dir), numeric=())
    requests = request_features(spark, base_dir)
    return find_unseen(prep, requests).withColumn("share", F.col("n") / F.lit(requests.count()))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot slots set for accepted requests; unseen and first categories set none."""
    prep = fit_preprocessor(C.modelling_rows(spark, base_dir), numeric=())
    long = prep.long_form(request_features(spark, base_dir), ["request_id"])
    pos = prep.positions()
    feature_of = F.create_map(*[v for p, f, _ in pos for v in (F.lit(p), F.lit(f))])
    slot_of = F.create_map(*[v for p, f, c in pos for v in (F.lit(p), F.lit(f"cat__{f}_{c}"))])
    return long.select("request_id", feature_of[F.col("position")].alias("feature"),
                       slot_of[F.col("position")].alias("slot"))


def feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned feature vector of each accepted request in long form."""
    prep = fit_preprocessor(C.modelling_rows(spark, base_dir))
    return prep.long_form(request_features(spark, base_dir), ["request_id"])


def feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of every position of the learned feature vector."""
    prep = fit_preprocessor(C.modelling_rows(spark, base_dir))
    return spark.createDataFrame(list(enumerate(prep.feature_names())), "position int, name string")


def infer_feature_roles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric or categorical role of each modelling column, from its type."""
    schema = C.modelling_rows(spark, base_dir).schema
    roles = infer_feature_roles(schema, exclude=[P.TARGET] + IDS)
    return spark.createDataFrame(roles, "column_name string, role string")


# ----- splits -----

def split_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 20% random test rows."""
    return splits.split_random(C.modelling_rows(spark, base_dir)).select(*IDS, "split")


def split_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole postal codes held out as test."""
    return splits.split_grouped(C.modelling_rows(spark, base_dir), "postal_code").select(*IDS, "postal_code", "split")


def split_region_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three districts held out as test."""
    return splits.split_region_holdout(C.modelling_rows(spark, base_dir), "district").select(*IDS, "district", "split")


def split_temporal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest fifth by scrape time as test."""
    return splits.split_temporal(C.modelling_rows(spark, base_dir)).select(*IDS, "split", "cutoff")


def split_three_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group-disjoint train, calibration and test postal codes."""
    return splits.split_three_way(C.modelling_rows(spark, base_dir)).select(*IDS, "postal_code", "split")


def group_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five postal-code folds balanced by row count."""
    return splits.group_kfold(C.modelling_rows(spark, base_dir)).select(*IDS, "postal_code", "fold")


def audit_split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of each split strategy that training has already seen, as re-scrapes, reposts or neighbours."""
    rows = C.modelling_rows(spark, base_dir)
    content = [c for c in rows.columns if c not in IDS]
    strategies = {
        "split_random": splits.split_random(rows),
        "split_grouped": splits.split_grouped(rows, "postal_code"),
        "split_region_holdout": splits.split_region_holdout(rows, "district"),
        "split_temporal": splits.split_temporal(rows),
    }
    return reduce(DataFrame.unionByName, [
        leakage_counts(split, ["scout_id"], content, ["postal_code"]).select(F.lit(name).alias("split"), "*")
        for name, split in strategies.items()])


# ----- model fits on a split -----

def split_frames(split_df: DataFrame, split_col: str = "split"):
    train = split_df.where(F.col(split_col) == "train").persist()
    test = split_df.where(F.col(split_col) == "test").persist()
    return train, test


def temporal_frames(spark: SparkSession, base_dir: str):
    return split_frames(splits.split_temporal(C.modelling_rows(spark, base_dir)))


def test_metrics(bundle, test: DataFrame, label: str = P.TARGET) -> DataFrame:
    scored = predict(bundle, test, [label]).select(F.col(label).alias("actual"), F.col("prediction").alias("estimate"))
    return E.regression_metrics(scored)


def fit_and_report(train: DataFrame, test: DataFrame, spec: ModelSpec, with_fitted_value: bool = False) -> DataFrame:
    """Fit on ``train`` and report ``n_train``, ``n_test`` and the test metrics."""
    bundle = fit_bundle(train, spec)
    metrics = test_metrics(bundle, test).withColumnRenamed("n", "n_test")
    cols = [F.lit(train.count()).cast("long").alias("n_train"), "n_test"]
    if with_fitted_value:
        value = fitted_constant(train, spec)
        cols.append(F.lit(math.expm1(value) if spec.log_target else value).alias("fitted_value"))
    return metrics.select(*cols, *E.METRIC_COLUMNS)


def _temporal_job(spark, base_dir, spec: ModelSpec, fitted_value: bool = False) -> DataFrame:
    train, test = temporal_frames(spark, base_dir)
    report = fit_and_report(train, test, spec, fitted_value)
    # The report is one row: compute it, then release the cached split.
    out = spark.createDataFrame(report.collect(), report.schema)
    train.unpersist()
    test.unpersist()
    return out


def baseline_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training rent as the estimate, temporal split."""
    return _temporal_job(spark, base_dir, ModelSpec("mean"), True)


def baseline_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median training rent as the estimate, temporal split."""
    return _temporal_job(spark, base_dir, ModelSpec("median"), True)


def log_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean baseline fitted on log1p(rent), estimates mapped back with expm1."""
    return _temporal_job(spark, base_dir, ModelSpec("mean", log_target=True), True)


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares (minimum-norm) on the learned feature vector."""
    return _temporal_job(spark, base_dir, ModelSpec("linear"))


def ridge_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-penalised least squares, alpha 1."""
    return _temporal_job(spark, base_dir, ModelSpec("ridge", {"alpha": 1.0}))


def lasso_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L1-penalised least squares, alpha 1."""
    return _temporal_job(spark, base_dir, ModelSpec("lasso", {"alpha": 1.0}))


def elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic net, alpha 1, mixing 0.5."""
    return _temporal_job(spark, base_dir, ModelSpec("elasticnet", {"alpha": 1.0, "l1_ratio": 0.5}))


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 100 deep trees."""
    return _temporal_job(spark, base_dir, random_forest_spec())


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees, 100 trees, learning rate 0.1."""
    return _temporal_job(spark, base_dir, boosted_trees_spec())


def boosted_trees_depth6(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees of depth 6, 100 trees, learning rate 0.1."""
    return _temporal_job(spark, base_dir, boosted_trees_spec(max_depth=6, num_leaves=64))


# ----- DuckDB statements computing the same results, used by the tests -----

_HOLDOUT_CTES = """
holdout AS (SELECT DISTINCT district FROM modelling WHERE district IS NOT NULL ORDER BY district LIMIT 3),
region_split AS (
  SELECT *, CASE WHEN district IN (SELECT district FROM holdout) THEN 'test' ELSE 'train' END AS split
  FROM modelling)"""

_TEMPORAL_CTES = """
cut AS (SELECT make_timestamp(floor(quantile_cont(epoch_us(scraped_at), 0.8))::BIGINT)::TIMESTAMPTZ AS cutoff
        FROM modelling WHERE scraped_at IS NOT NULL),
temporal_split AS (
  SELECT m.*, CASE WHEN m.scraped_at >= cut.cutoff THEN 'test' ELSE 'train' END AS split, cut.cutoff
  FROM modelling m, cut)"""

REGION_HOLDOUT_SQL = f"WITH {Q.BASE_CTES}, {_HOLDOUT_CTES} SELECT scout_id, scraped_at, district, split FROM region_split"

TEMPORAL_SPLIT_SQL = f"WITH {Q.BASE_CTES}, {_TEMPORAL_CTES} SELECT scout_id, scraped_at, split, cutoff FROM temporal_split"


def _baseline_sql(split: str, fitted: str, back: str = "v") -> str:
    """Metrics of a constant prediction fitted on the train rows of ``split``."""
    return f"""
fit AS (SELECT {fitted} AS v FROM {split} WHERE split = 'train'),
scored AS (SELECT base_rent AS actual, {back} AS estimate FROM {split}, fit WHERE split = 'test')"""


def _baseline_statement(fitted: str, back: str = "v") -> str:
    return (f"WITH {Q.BASE_CTES}, {_TEMPORAL_CTES}, {_baseline_sql('temporal_split', fitted, back)} "
            f"SELECT (SELECT count(*) FROM temporal_split WHERE split = 'train') AS n_train, n AS n_test, "
            f"(SELECT {back} FROM fit) AS fitted_value, mae, rmse, r2, median_ae, pct_within_50, pct_within_100, "
            f"pct_within_200 FROM ({Q.metrics_select('scored')})")


MEAN_BASELINE_SQL = _baseline_statement("avg(base_rent)")
MEDIAN_BASELINE_SQL = _baseline_statement("quantile_cont(base_rent, 0.5)")
LOG_MEAN_BASELINE_SQL = _baseline_statement("avg(ln(1 + base_rent))", "exp(v) - 1")

SPLIT_BASELINES_SQL = f"""WITH {Q.BASE_CTES}, {_TEMPORAL_CTES}, {_HOLDOUT_CTES},
both_splits AS (
  SELECT 'temporal' AS split_name, split, base_rent FROM temporal_split
  UNION ALL SELECT 'region', split, base_rent FROM region_split),
fits AS (
  SELECT split_name, avg(base_rent) AS mean_v, quantile_cont(base_rent, 0.5) AS median_v
  FROM both_splits WHERE split = 'train' GROUP BY split_name),
scored AS (
  SELECT 'mean' AS model, b.split_name, base_rent AS actual, f.mean_v AS estimate
  FROM both_splits b JOIN fits f USING (split_name) WHERE split = 'test'
  UNION ALL
  SELECT 'median', b.split_name, base_rent, f.median_v
  FROM both_splits b JOIN fits f USING (split_name) WHERE split = 'test')
SELECT model, split_name AS split, n AS n_test, mae, rmse, r2, median_ae, pct_within_50, pct_within_100,
       pct_within_200
FROM ({Q.metrics_select('scored', 'model, split_name')})"""

_CATS = P.CATEGORICAL_FEATURES
_NUMS = P.NUMERIC_FEATURES

_VOCAB_CTES = f"""
cat_values AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS feature, coalesce({c}::VARCHAR, 'unknown') AS category FROM modelling" for c in _CATS)}),
cat_ranked AS (SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) AS k FROM cat_values),
feature_order AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(_CATS))}) t(feature, fo)),
slots AS (
  SELECT feature, category, {len(_NUMS)} - 1 + row_number() OVER (ORDER BY fo, category) AS position
  FROM cat_ranked JOIN feature_order USING (feature) WHERE k > 1)"""

FEATURE_SLOT_NAMES_SQL = f"""WITH {Q.BASE_CTES}, {_VOCAB_CTES}
SELECT * FROM (VALUES {', '.join(f"({i}, 'num__{f}')" for i, f in enumerate(_NUMS))}) t(position, name)
UNION ALL
SELECT position::INT, 'cat__' || feature || '_' || category FROM slots"""

_SCALING_CTES = f"""
fit_long AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS v FROM modelling" for f in _NUMS)}),
med AS (SELECT feature, quantile_cont(v, 0.5) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS m FROM fit_long GROUP BY feature),
scale AS (
  SELECT feature, any_value(m) AS m, avg(coalesce(v, m)) AS mu,
         CASE WHEN stddev_pop(coalesce(v, m)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(v, m)) END AS sd
  FROM fit_long JOIN med USING (feature) GROUP BY feature),
req AS ({Q.features_select('accepted')}),
req_long AS ({' UNION ALL '.join(f"SELECT request_id, '{f}' AS feature, {i} AS position, {f}::DOUBLE AS v FROM req" for i, f in enumerate(_NUMS))}),
scaled AS (
  SELECT request_id, feature, position,
         (CASE WHEN v IS NULL OR isnan(v) THEN s.m ELSE v END - s.mu) / s.sd AS value
  FROM req_long JOIN scale s USING (feature))"""

_ONE_HOT_CTES = f"""
req_cats AS ({' UNION ALL '.join(f"SELECT request_id, '{c}' AS feature, coalesce({c}::VARCHAR, 'unknown') AS category FROM req" for c in _CATS)}),
hot AS (SELECT request_id, feature, category, position FROM req_cats JOIN slots USING (feature, category))"""

SCALED_REQUEST_NUMERICS_SQL = (f"WITH {Q.BASE_CTES}, {_M.ACCEPTED_CTES}, {_SCALING_CTES} "
                               f"SELECT request_id, feature, value FROM scaled")

REQUEST_SLOTS_SQL = (f"WITH {Q.BASE_CTES}, {_M.ACCEPTED_CTES}, {_VOCAB_CTES}, {_SCALING_CTES}, {_ONE_HOT_CTES} "
                     f"SELECT request_id, feature, 'cat__' || feature || '_' || category AS slot FROM hot")

REQUEST_VECTORS_SQL = (f"WITH {Q.BASE_CTES}, {_M.ACCEPTED_CTES}, {_VOCAB_CTES}, {_SCALING_CTES}, {_ONE_HOT_CTES} "
                       f"SELECT request_id, position::INT AS position, value FROM scaled "
                       f"UNION ALL SELECT request_id, position::INT, 1.0 FROM hot")
