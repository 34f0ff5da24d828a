"""Building blocks shared by the jobs: the modelling table and the served model.

``modelling_rows`` is the cleaned, feature-engineered table of metro offers
that every training, evaluation and drift job reads. It is materialised once
per session and state of the input as a reliable checkpoint in the cluster's shared
checkpoint folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.operators import cleaning, mapping, quality
from rentforge.operators.intervals import calibrate
from rentforge.operators.trees import TreeEnsemble, load_ensembles, score_ensembles
from rentforge.session import ensure_checkpoint_dir
from rentforge.sources import tables

_MATERIALISED: dict[tuple, DataFrame] = {}
_ENSEMBLES: dict[tuple, dict[int, TreeEnsemble]] = {}
_RADII: dict[tuple, object] = {}


def _key(spark: SparkSession, kind: str, base_dir: str, *parts) -> tuple:
    """Names a kept result by the session, the kind and the present state of its input tables."""
    inputs = tuple(tables.version(spark, f"{base_dir}/{name}.parquet")
                   for name in ("rental_offers", "tree_models", "tree_nodes"))
    return (spark.sparkContext.applicationId, kind, base_dir, inputs, *parts)


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_offers(spark, base_dir)


def mapped_offers(spark: SparkSession, base_dir: str, region: str = P.DEFAULT_REGION) -> DataFrame:
    return mapping.mapped_offers(offers(spark, base_dir), region)


def build_modelling_table(mapped: DataFrame) -> DataFrame:
    """Cleaned, feature-engineered modelling columns from mapped offers."""
    cleaned = cleaning.cleaning_recipe(mapped)
    feats = mapping.engineer_features(cleaned)
    cols = [F.col(c).cast("double").alias(c) if c == "floor" else F.col(c) for c in P.MODELLING_COLUMNS]
    return feats.select(*cols)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint and return the frame reading it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def modelling_rows(spark: SparkSession, base_dir: str, region: str = P.DEFAULT_REGION) -> DataFrame:
    key = _key(spark, "modelling", base_dir, region)
    if key not in _MATERIALISED:
        _MATERIALISED[key] = materialise(build_modelling_table(mapped_offers(spark, base_dir, region)))
    return _MATERIALISED[key]


def remember_modelling_rows(spark: SparkSession, base_dir: str, table: DataFrame,
                            region: str = P.DEFAULT_REGION) -> None:
    """Use an already written modelling table for later jobs of this session."""
    _MATERIALISED[_key(spark, "modelling", base_dir, region)] = table


def accepted_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.accepted_requests(tables.read_requests(spark, base_dir))


def ensembles(spark: SparkSession, base_dir: str, model_ids=None) -> dict[int, TreeEnsemble]:
    ids = tuple(sorted(model_ids)) if model_ids is not None else None
    key = _key(spark, "ensembles", base_dir, ids)
    if key not in _ENSEMBLES:
        _ENSEMBLES[key] = load_ensembles(tables.read_tree_models(spark, base_dir),
                                         tables.read_tree_nodes(spark, base_dir), model_ids)
    return _ENSEMBLES[key]


def tree_inputs(df: DataFrame, rooms_col: str = "rooms") -> dict[str, str]:
    return {"living_space": "living_space", "rooms": rooms_col, "floor": "floor",
            "year_constructed": "year_constructed"}


def score_with(spark: SparkSession, base_dir: str, df: DataFrame, model_id: int, keep=None,
               rooms_col: str = "rooms") -> DataFrame:
    """Rows of ``df`` with ``raw_sum`` and ``estimate`` of one imported model."""
    ens = ensembles(spark, base_dir, [model_id])
    return score_ensembles(df, ens, tree_inputs(df, rooms_col), keep=keep, with_model_id=False)


def evaluation_flag(time_col: str = P.TIME_COL):
    return F.col(time_col) >= F.lit(P.EVALUATION_START).cast("timestamp")


def evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling rows scraped on or after the evaluation start."""
    return modelling_rows(spark, base_dir).where(evaluation_flag())


def calibration_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling rows scraped before the evaluation start."""
    return modelling_rows(spark, base_dir).where(~evaluation_flag())


def served_scores(spark: SparkSession, base_dir: str, rows: DataFrame,
                  model_id: int = P.SERVED_MODEL_ID) -> DataFrame:
    """Rows with ``actual`` (the rent) and the served model's ``estimate``."""
    keep = [c for c in rows.columns]
    scored = score_with(spark, base_dir, rows, model_id, keep=keep)
    return scored.withColumn("actual", F.col(P.TARGET))


def _scored_part(spark: SparkSession, base_dir: str, part: str) -> DataFrame:
    # Reports read the scored rows several times (moments, quantile brackets),
    # so the Python scoring kernel runs once and its output is kept.
    key = _key(spark, "scored", base_dir, part)
    if key not in _MATERIALISED:
        rows = evaluation_rows(spark, base_dir) if part == "evaluation" else calibration_rows(spark, base_dir)
        _MATERIALISED[key] = served_scores(spark, base_dir, rows).persist()
    return _MATERIALISED[key]


def evaluation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation rows with ``actual`` and the served model's ``estimate``."""
    return _scored_part(spark, base_dir, "evaluation")


def calibration_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration rows with ``actual`` and the served model's ``estimate``."""
    return _scored_part(spark, base_dir, "calibration")


def served_radius(spark: SparkSession, base_dir: str, model_id: int = P.SERVED_MODEL_ID):
    """Conformal radius of the served model learnt on the calibration rows."""
    key = _key(spark, "radius", base_dir, model_id)
    if key not in _RADII:
        scored = (calibration_scores(spark, base_dir) if model_id == P.SERVED_MODEL_ID
                  else served_scores(spark, base_dir, calibration_rows(spark, base_dir), model_id))
        _RADII[key] = calibrate(scored)
    return _RADII[key]
