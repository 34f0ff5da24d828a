"""Jobs that hold served estimates against the rents finally agreed."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.expressions import utc_day
from rentforge.functions.quantiles import exact_quantiles, exact_running_medians
from rentforge.operators import evaluation as E
from rentforge.operators import mapping
from rentforge.operators.evaluation import join_on_groups
from rentforge.operators.intervals import with_interval
from rentforge.operators.models import ModelSpec, fit_bundle, predict
from rentforge.plans import common as C
from rentforge.session import scratch_path
from rentforge.sources import tables

AGREED_RENT_RANGE = (100, 10_000)
DEGRADED_FACTOR = 1.1
AGREED_CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def valid_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with a plausible rent; nulls and NaN are not."""
    return tables.read_table(spark, base_dir, "agreed_rents").where(F.col("agreed_rent").between(*AGREED_RENT_RANGE))


def latest_report(reports: DataFrame, *keys: str) -> DataFrame:
    """The last report per key, as ``actual``; later reports correct earlier ones."""
    return reports.groupBy(*keys).agg(F.max_by("agreed_rent", "reported_at").alias("actual"))


def served_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served estimates against agreed rents: overall, per week of the request and per district.

    ``degraded`` marks segments whose mean absolute error exceeds the served
    model's error on the latest offers by more than a tenth.
    """
    estimates = C.score_with(spark, base_dir, C.accepted_requests(spark, base_dir), P.SERVED_MODEL_ID,
                             keep=["request_id", "ts", "district"])
    rows = with_interval(estimates, C.served_radius(spark, base_dir)).join(
        latest_report(valid_reports(spark, base_dir), "request_id"), "request_id")
    day = utc_day("ts")
    segments = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("ALL").alias("segment")),
        F.struct(F.lit("week").alias("kind"), F.date_sub(day, F.weekday(day)).cast("string").alias("segment")),
        F.struct(F.lit("district").alias("kind"), F.lower(F.trim("district")).alias("segment")))
    error = F.col("actual") - F.col("estimate")
    # Read by the averages and by both passes of the exact median.
    long = C.materialise(rows.select(
        F.inline(segments), error.alias("error"),
        F.col("actual").between(F.col("interval_low"), F.col("interval_high")).cast("double").alias("covered"))
        .where(F.col("segment").isNotNull()))
    keys = ["kind", "segment"]
    means = long.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(F.abs("error")).alias("mae"),
                                    F.avg("error").alias("mean_error"), F.avg("covered").alias("coverage"))
    medians = exact_quantiles(long, F.abs("error"), [0.5], keys, names=["median_ae"]).drop("n")
    usual = E.regression_metrics(C.evaluation_scores(spark, base_dir)).first()["mae"]
    return join_on_groups(means, medians, keys).select(
        *keys, "n", "mae", "median_ae", "mean_error", "coverage",
        (F.col("mae") > DEGRADED_FACTOR * F.lit(usual)).alias("degraded"))


def learn_from_agreed_rents(spark: SparkSession, base_dir: str, cutoff: datetime = AGREED_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """A ridge model of agreed rents against the served model, on requests from ``cutoff`` on.

    It learns from earlier requests and from reports received before ``cutoff`` only.
    The model is saved with its preprocessing as ``agreed_model`` below ``out_dir``.
    """
    requests, reports = mapping.engineer_features(C.accepted_requests(spark, base_dir)), valid_reports(spark, base_dir)
    start = F.lit(cutoff).cast("timestamp")
    train = C.materialise(requests.where(F.col("ts") < start).join(
        latest_report(reports.where(F.col("reported_at") < start), "request_id"), "request_id"))
    test = C.materialise(requests.where(F.col("ts") >= start).join(latest_report(reports, "request_id"), "request_id"))
    n_train = train.count()
    contenders = {"served": (0, C.score_with(spark, base_dir, test, P.SERVED_MODEL_ID, keep=["actual"]))}
    if n_train:
        model = fit_bundle(train, ModelSpec("ridge", {"alpha": 1.0}, label="actual"))
        model.write().save(f"{out_dir or scratch_path(spark, 'agreed-rents')}/agreed_model")
        contenders["agreed"] = (n_train, predict(model, test, ["actual"]).withColumnRenamed("prediction", "estimate"))
    return reduce(DataFrame.unionByName, [
        E.regression_metrics(scored).select(F.lit(name).alias("model"), F.lit(n).cast("long").alias("n_train"),
                                            F.col("n").alias("n_test"), *E.METRIC_COLUMNS)
        for name, (n, scored) in contenders.items()])


def adjust_to_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error per month of requests with and without lifting estimates to the market.

    A month's factor is the median of agreed rent over estimate among all reports
    received before the month began, so it never looks ahead.
    """
    month = F.trunc(utc_day("ts"), "month")
    estimates = C.score_with(spark, base_dir, C.accepted_requests(spark, base_dir), P.SERVED_MODEL_ID,
                             keep=["request_id", "ts"]).select("request_id", month.alias("month"), "estimate")
    reports = C.materialise(valid_reports(spark, base_dir).join(estimates, "request_id"))
    own = latest_report(reports, "month", "request_id", "estimate")
    # A report is known from the month after it until the month after the request's next one.
    known_from = F.add_months(F.trunc(utc_day("reported_at"), "month"), 1)
    known = latest_report(reports.withColumn("known_from", known_from), "request_id", "estimate", "known_from")
    replaced = F.lead("known_from").over(Window.partitionBy("request_id").orderBy("known_from"))
    changes = C.materialise(known.withColumn("replaced", replaced).select(
        (F.col("actual") / F.col("estimate")).alias("value"), F.inline(F.array(
            F.struct(F.unix_date("known_from").alias("time"), F.lit(1).alias("change")),
            F.struct(F.unix_date("replaced").alias("time"), F.lit(-1).alias("change"))))).where("time IS NOT NULL"))
    months = [r["day"] for r in own.select(F.unix_date("month").alias("day")).distinct().collect()]
    factors = exact_running_medians(changes, months)
    factor = F.coalesce("median", F.lit(1.0))
    return (own.join(factors.withColumnRenamed("n", "n_known"), F.unix_date("month") == F.col("time"), "left")
            .withColumn("factor", factor).groupBy("month", "n_known", "factor")
            .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("actual") - F.col("estimate"))).alias("mae_raw"),
                 F.avg(F.abs(F.col("actual") - F.col("factor") * F.col("estimate"))).alias("mae_adjusted"))
            .select(F.timestamp_micros(F.unix_date("month") * 86_400_000_000).alias("month_start"),
                    F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"), "factor", "n", "mae_raw", "mae_adjusted"))
