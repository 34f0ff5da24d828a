"""Streaming jobs: serve quote requests, keep drift current, track weekly drift.

All three read the request log as a file stream, in whatever order its files
arrive. Copies of a request agree in their log time, so a request is a retry if
its id was taken before on the same day of the log; only the ids of the days in
a batch are looked up. Each micro-batch writes its ids and its output to folders
named by its batch id in overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it; with the checkpoint this gives
resume without lost or repeated rows. Drift keeps counters per feature and bin
(and week), added up from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentforge import presets as P
from rentforge.operators import quality
from rentforge.operators.drift import bin_counts, long_values, psi_edges, psi_from_counts, stability
from rentforge.operators.trees import TreeEnsemble, score_ensembles
from rentforge.plans import common as C
from rentforge.session import scratch_path
from rentforge.sources.tables import REQUESTS_SCHEMA

MAX_FILES_PER_BATCH = 64
MICROS_PER_DAY = 86_400_000_000
# JSON logs keep timestamps to the microsecond (Spark's default keeps milliseconds).
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WEEK = ("7 days", "7 days", "4 days")  # epoch + 4 days is a Monday

LOG_SCHEMA = T.StructType(list(REQUESTS_SCHEMA.fields) + [
    T.StructField("predicted_rent", T.DoubleType()), T.StructField("interval_low", T.DoubleType()),
    T.StructField("interval_high", T.DoubleType()), T.StructField("model_name", T.StringType())])

SERVED_COLUMNS = ["request_id", "ts", "living_space", "rooms", "floor", "year_constructed", "postal_code",
                  "district", "predicted_rent", "interval_low", "interval_high", "model_name"]


def request_stream(spark: SparkSession, folder: str, log_glob: str = "quote_requests*.parquet",
                   max_files_per_trigger: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The request log of ``folder`` as a stream: Parquet files, or folders of them, that match ``log_glob``."""
    return (spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{log_glob}"))


def without_retries(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """Requests of a batch whose id no earlier batch has taken, each once.

    Writes the ids taken to ``seen_path``, by batch and day of the log.
    """
    day = F.floor(F.unix_micros("logged_at") / MICROS_PER_DAY).cast("int")
    once = batch.dropDuplicates(["request_id"]).withColumn("__day", day)
    if batch_id > 0:
        first, last = batch.agg(F.min(day), F.max(day)).first()
        seen = (batch.sparkSession.read.schema("request_id bigint, batch_id bigint, __day int").parquet(seen_path)
                .where((F.col("batch_id") < batch_id) & F.col("__day").between(first, last)))
        once = once.join(seen.select("request_id", "__day"), ["request_id", "__day"], "left_anti")
    once = once.persist()
    once.select("request_id", "__day").write.mode("overwrite").partitionBy("__day").parquet(
        f"{seen_path}/batch_id={batch_id}")
    return once


def _run(query_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ----- serving -----

def scored_requests(accepted: DataFrame, ensemble: TreeEnsemble, radius) -> DataFrame:
    """Accepted requests with rounded estimate, interval and model name."""
    scored = score_ensembles(accepted, {ensemble.model_id: ensemble}, keep=list(accepted.columns),
                             with_model_id=False)
    return scored.select(
        *accepted.columns, F.round("estimate", 2).alias("predicted_rent"),
        F.round(radius.low("estimate"), 2).alias("interval_low"),
        F.round(radius.high("estimate"), 2).alias("interval_high"),
        F.lit(ensemble.name).alias("model_name"))


def serve_requests(stream: DataFrame, ensemble: TreeEnsemble, radius, log_path: str, quarantine_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate, score and log a request stream; rejected requests go to quarantine with reasons."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = without_retries(batch, batch_id, f"{checkpoint}-seen")
        batch = quality.request_checks(fresh.drop("__day"))
        accepted = batch.where("accepted").drop("accepted", "reasons")
        (scored_requests(accepted, ensemble, radius).write.mode("overwrite")
         .option("timestampFormat", JSON_TIME).json(f"{log_path}/batch_id={batch_id}"))
        (batch.where(~F.col("accepted")).drop("accepted").write.mode("overwrite")
         .option("timestampFormat", JSON_TIME).json(f"{quarantine_path}/batch_id={batch_id}"))
        fresh.unpersist()

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The prediction log as a table (one row per logged request)."""
    return spark.read.schema(LOG_SCHEMA).option("timestampFormat", JSON_TIME).json(log_path)


def serve_quotes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve the request log as a stream and return the resulting prediction log."""
    out_dir = out_dir or scratch_path(spark, "serve")
    ensemble = C.ensembles(spark, base_dir, [P.SERVED_MODEL_ID])[P.SERVED_MODEL_ID]
    radius = C.served_radius(spark, base_dir)
    query = serve_requests(request_stream(spark, base_dir), ensemble, radius, f"{out_dir}/log",
                           f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return read_log(spark, f"{out_dir}/log").select(*SERVED_COLUMNS)


# ----- drift -----

def frozen_expected(spark: SparkSession, expected: Callable[[], DataFrame], features: Sequence[str], path: str):
    """Bin edges and expected counts, fixed when a stream first starts.

    They are kept at ``path`` and read back from there after a stop, so that
    counts from before and after it share the same bins.
    """
    schema = "feature string, edges array<double>, bin int, count bigint"
    try:
        rows = spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    if not rows:
        long = long_values(expected(), features)
        edges = psi_edges(long)
        rows = [(r["feature"], edges[r["feature"]], r["bin"], r["count"]) for r in bin_counts(long, edges).collect()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    counts = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "feature string, bin int, count bigint")
    return {r[0]: list(r[1]) for r in rows}, counts


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Output of the last completed batch below ``path``."""
    data = spark.read.parquet(path)
    last = data.agg(F.max("batch_id")).first()[0]
    return data.where(F.col("batch_id") == last).drop("batch_id")


def drift_stream(stream: DataFrame, edges, expected_counts: DataFrame, out_dir: str,
                 features: Sequence[str] = tuple(P.DRIFT_FEATURES), weekly: bool = False,
                 available_now: bool = True) -> StreamingQuery:
    """PSI per feature of all accepted requests so far, published after every batch.

    Each batch writes the cumulative ``counts`` per feature and bin and the ``psi``
    that follows from them. With ``weekly``, both are kept per event-time week
    (Monday start, UTC), and late rows count in their own week.
    """
    spark = stream.sparkSession
    extra = ["week_start"] if weekly else []

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = without_retries(batch, batch_id, f"{out_dir}/seen")
        accepted = quality.request_checks(fresh.drop("__day")).where("accepted")
        if weekly:
            accepted = accepted.withColumn("week_start", F.window("ts", *WEEK)["start"])
        counts = bin_counts(long_values(accepted, features, extra), edges, extra)
        if batch_id > 0:
            before = spark.read.schema(counts.schema).parquet(f"{out_dir}/counts/batch_id={batch_id - 1}")
            counts = counts.union(before).groupBy(*extra, "feature", "bin").agg(F.sum("count").alias("count"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        fresh.unpersist()
        total = spark.read.schema(counts.schema).parquet(f"{out_dir}/counts/batch_id={batch_id}")
        psi = psi_from_counts(spark, expected_counts, total, edges, extra)
        columns = [*extra, "feature", "n_actual", "psi"] if weekly else ["feature", "n_expected", "n_actual", "psi"]
        psi.select(*columns, stability().alias("status")).write.mode("overwrite").parquet(
            f"{out_dir}/psi/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint", available_now)


def _drift_job(spark: SparkSession, base_dir: str, out_dir: str, weekly: bool) -> DataFrame:
    edges, expected = frozen_expected(spark, lambda: C.modelling_rows(spark, base_dir), P.DRIFT_FEATURES,
                                      f"{out_dir}/expected")
    drift_stream(request_stream(spark, base_dir), edges, expected, out_dir, weekly=weekly).awaitTermination()
    return latest_batch(spark, f"{out_dir}/psi")


def stream_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift of streamed requests against edges frozen from the modelling rows; final published result."""
    return _drift_job(spark, base_dir, out_dir or scratch_path(spark, "stream-drift"), weekly=False)


def weekly_request_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly drift of streamed requests against the modelling rows; final published result."""
    return _drift_job(spark, base_dir, out_dir or scratch_path(spark, "weekly-drift"), weekly=True)


# ----- DuckDB statement for the final served log, used by the tests -----

def _served_log_sql() -> str:
    from rentforge.plans import monitoring
    from rentforge.plans import sql_fragments as Q

    rounded = "round(({x})::DOUBLE::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE"
    return f"""WITH RECURSIVE {Q.BASE_CTES}, {Q.served_ctes('modelling')}, {Q.SPLIT_SCORED_CTES},
{Q.radius_cte('cal')}, {monitoring.ACCEPTED_CTES},
rq AS (SELECT row_number() OVER () AS rid, *, living_space AS f_living_space, rooms AS f_rooms,
              floor::DOUBLE AS f_floor, year_constructed::DOUBLE AS f_year_constructed FROM accepted),
rroots AS (SELECT DISTINCT model_id, tree_id FROM tree_nodes WHERE model_id = {P.SERVED_MODEL_ID}),
rwalk(rid, model_id, tree_id, node_id) AS (
  SELECT i.rid, r.model_id, r.tree_id, 0 FROM rq i CROSS JOIN rroots r
  UNION ALL
  SELECT w.rid, w.model_id, w.tree_id,
    CASE WHEN v IS NULL OR isnan(v) THEN (CASE WHEN n.default_left THEN n.left_child ELSE n.right_child END)
         WHEN v <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM rwalk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN (SELECT rid, f_living_space, f_rooms, f_floor, f_year_constructed FROM rq) i ON i.rid = w.rid,
  LATERAL (SELECT CASE n.split_feature WHEN 'living_space' THEN i.f_living_space WHEN 'rooms' THEN i.f_rooms
                  WHEN 'floor' THEN i.f_floor WHEN 'year_constructed' THEN i.f_year_constructed END AS v)
  WHERE n.split_feature IS NOT NULL),
rest AS (
  SELECT w.rid, exp(sum(n.leaf_value)) - 1 AS e FROM rwalk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split_feature IS NULL GROUP BY w.rid)
SELECT request_id, ts, living_space, rooms, floor, year_constructed, postal_code, district,
       {rounded.format(x='e')} AS predicted_rent,
       {rounded.format(x='exp(ln(1 + e) - q) - 1')} AS interval_low,
       {rounded.format(x='exp(ln(1 + e) + q) - 1')} AS interval_high,
       (SELECT name FROM tree_models WHERE model_id = {P.SERVED_MODEL_ID}) AS model_name
FROM rq JOIN rest USING (rid), radius"""


SERVED_LOG_SQL = _served_log_sql()
