"""Streaming jobs equal their batch versions, whatever order the log's files arrive in."""

import pytest
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.operators import quality
from rentforge.plans import common as C
from rentforge.plans import monitoring
from rentforge.sources import tables
from rentforge.streaming import jobs

PARTS = 5


@pytest.fixture(scope="module")
def shuffled_log(spark, sf001, tmp_path_factory):
    """The request log cut at random: every file spans the whole period, and some repeats
    of a request lie in another file than the first copy."""
    folder = str(tmp_path_factory.mktemp("requests") / "log")
    log = tables.read_requests(spark, sf001).withColumn("part", (F.rand(11) * PARTS).cast("int"))
    log.write.partitionBy("part").parquet(folder)
    return folder


def arrive(spark, log, live, parts):
    for part in parts:
        spark.read.schema(tables.REQUESTS_SCHEMA).parquet(f"{log}/part={part}").coalesce(1).write.parquet(f"{live}/{part}")


def source(spark, live):
    """One file per batch."""
    return (spark.readStream.schema(tables.REQUESTS_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(live))


def test_serving_logs_every_request_once(spark, sf001, shuffled_log, tmp_path):
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    ensemble = C.ensembles(spark, sf001, [P.SERVED_MODEL_ID])[P.SERVED_MODEL_ID]
    radius = C.served_radius(spark, sf001)
    for parts in ([3, 0], [4, 1, 2]):  # a stop and a restart in between
        arrive(spark, shuffled_log, live, parts)
        jobs.serve_requests(source(spark, live), ensemble, radius, f"{out}/log", f"{out}/quarantine",
                            f"{out}/checkpoint").awaitTermination()
    columns = ["request_id", "predicted_rent", "interval_low", "interval_high"]
    got = jobs.read_log(spark, f"{out}/log").select(columns)
    want = jobs.scored_requests(quality.accepted_requests(tables.read_requests(spark, sf001)), ensemble,
                                radius).select(columns)
    assert sorted(got.collect()) == sorted(want.collect())
    rejected = spark.read.json(f"{out}/quarantine")
    contract = quality.request_contract(tables.read_requests(spark, sf001))
    assert rejected.count() == contract.where("NOT accepted").count()


@pytest.mark.parametrize("weekly", [False, True])
def test_drift_equals_the_batch_result_with_the_first_edges(spark, sf001, shuffled_log, tmp_path, weekly):
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    offers = C.modelling_rows(spark, sf001)
    # After the restart the offers have changed; the edges from before must still hold.
    for parts, rows in (([2, 4], offers), ([1, 3, 0], offers.withColumn("living_space", F.lit(50.0)))):
        arrive(spark, shuffled_log, live, parts)
        edges, expected = jobs.frozen_expected(spark, lambda: rows, P.DRIFT_FEATURES, f"{out}/expected")
        jobs.drift_stream(source(spark, live), edges, expected, out, weekly=weekly).awaitTermination()
    got = jobs.latest_batch(spark, f"{out}/psi")
    counts = jobs.latest_batch(spark, f"{out}/counts")
    if weekly:
        totals = {r[0]: r[1] for r in got.groupBy("feature").agg(F.sum("n_actual")).collect()}
        want = {r["feature"]: r["n_actual"] for r in monitoring.drift_check(spark, sf001).collect()}
        assert totals == want
    else:
        got = {r["feature"]: (r["n_expected"], r["n_actual"], r["psi"]) for r in got.collect()}
        want = {r["feature"]: (r["n_expected"], r["n_actual"], r["psi"])
                for r in monitoring.drift_check(spark, sf001).collect()}
        assert got.keys() == want.keys()
        for feature, expected_row in want.items():
            assert got[feature] == pytest.approx(expected_row, rel=1e-9)
        totals = {feature: row[1] for feature, row in got.items()}
    assert {r[0]: r[1] for r in counts.groupBy("feature").agg(F.sum("count")).collect()} == totals


def test_a_log_stored_as_a_folder_streams_like_a_file(spark, sf0001, tmp_path):
    for name in ("rental_offers", "tree_models", "tree_nodes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    tables.read_requests(spark, sf0001).repartition(3).write.parquet(str(tmp_path / "quote_requests.parquet"))
    for job in (jobs.serve_quotes_stream, jobs.stream_drift, jobs.weekly_request_drift):
        got, want = job(spark, str(tmp_path)).collect(), job(spark, sf0001).collect()
        assert want and sorted(map(str, got)) == sorted(map(str, want))
