"""Jobs that train or evaluate many models side by side and keep what they found."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.expressions import utc_day
from rentforge.operators import evaluation as E
from rentforge.operators import splits
from rentforge.operators.models import ModelSpec, fit_bundle, predict
from rentforge.operators.trees import score_ensembles
from rentforge.plans import common as C
from rentforge.session import scratch_path
from rentforge.sources import sinks, tables

REGION_ERRORS = ("state string, n_train long, n_test long, mae double, rmse double, r2 double, median_ae double, "
                 "baseline_mae double")


def track_model_runs(spark: SparkSession, base_dir: str, runs_path: str | None = None, snapshots: list | None = None) -> DataFrame:
    """Accuracy of every imported model on every scrape, kept in a growing run table.

    Only runs that the table at ``runs_path`` lacks are evaluated and added, so a job
    may be repeated, or continued after it broke off. ``snapshots`` restricts the days
    to record. Returns the whole table; ``best`` marks each day's lowest error.
    """
    runs_path = runs_path or scratch_path(spark, "model-runs")
    rows = C.modelling_rows(spark, base_dir).withColumn("snapshot", utc_day(P.TIME_COL))
    if snapshots is not None:
        rows = rows.where(F.col("snapshot").isin(snapshots))
    models = tables.read_tree_models(spark, base_dir).select("model_id", "name", "n_trees")
    # A few scrapes and models: one row per run.
    known = {(r["snapshot"], r["model_id"]) for r in sinks.read_model_runs(spark, runs_path).select("snapshot", "model_id").collect()}
    days = [r["snapshot"] for r in rows.select("snapshot").distinct().collect()]
    ids = [r["model_id"] for r in models.select("model_id").collect()]
    lacking = {m: [d for d in days if (d, m) not in known] for m in ids}
    new_models = [m for m, own in lacking.items() if own]
    if new_models:
        wanted = rows.where(F.col("snapshot").isin(sorted({d for own in lacking.values() for d in own})))
        scored = score_ensembles(wanted, C.ensembles(spark, base_dir, new_models), C.tree_inputs(wanted), keep=["snapshot", P.TARGET])
        new = F.lit(False)
        for m in new_models:
            new |= (F.col("model_id") == m) & F.col("snapshot").isin(lacking[m])
        # Read by the averages and by the passes of the exact median.
        scored = C.materialise(scored.where(new).withColumnRenamed(P.TARGET, "actual"))
        sinks.record_model_runs(E.regression_metrics(scored, group_cols=["snapshot", "model_id"]), runs_path)
    first = F.row_number().over(Window.partitionBy("snapshot").orderBy("mae", "model_id")) == 1
    return sinks.read_model_runs(spark, runs_path).join(models, "model_id").select(
        "snapshot", "model_id", "name", "n_trees", "n", *E.METRIC_COLUMNS, first.alias("best"))


def region_errors(rows: DataFrame, model_path: str) -> tuple | None:
    """Errors of a ridge model and of the median on a region's latest offers; the model is saved.

    None if the region has no rows to train or to test on.
    """
    if rows.isEmpty():
        return None
    split = splits.split_temporal(rows, check=False).persist()
    try:
        train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
        n_train = train.count()
        if not n_train or test.isEmpty():
            return None
        errors = {}
        for kind in ("ridge", "median"):
            model = fit_bundle(train, ModelSpec(kind, {"alpha": 1.0} if kind == "ridge" else {}))
            if kind == "ridge":
                model.write().save(model_path)
            estimates = predict(model, test, [P.TARGET]).select(F.col(P.TARGET).alias("actual"), F.col("prediction").alias("estimate"))
            errors[kind] = E.regression_metrics(estimates).first()
        ridge = errors["ridge"]
        return n_train, ridge["n"], ridge["mae"], ridge["rmse"], ridge["r2"], ridge["median_ae"], errors["median"]["mae"]
    finally:
        split.unpersist()


def train_every_region(spark: SparkSession, base_dir: str, out_dir: str | None = None, parallelism: int = 4) -> DataFrame:
    """A ridge model for every federal state, beside a median guess.

    Cleaning, caps, categories and the time split are each state's own. Every model is
    saved with its preprocessing below ``out_dir``, in a folder named after its state.
    """
    out_dir = out_dir or scratch_path(spark, "regional-models")
    states = sorted(r["state"] for r in C.offers(spark, base_dir).select("state").distinct().collect() if r["state"] is not None)

    def run(state: str) -> tuple | None:
        found = region_errors(C.modelling_rows(spark, base_dir, state), f"{out_dir}/state={quote(state, safe='')}")
        return found and (state, *found)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame([r for r in pool.map(run, states) if r], REGION_ERRORS)
