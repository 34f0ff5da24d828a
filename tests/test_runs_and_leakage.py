"""Feature selection, leakage counts, the run table, regional models and models of agreed rents."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rentforge.operators.leakage import leakage_counts
from rentforge.operators.mapping import select_features
from rentforge.operators.models import predict
from rentforge.plans import common as C
from rentforge.plans import feedback, learning, preparation, runs


def test_selected_features_skip_absent_columns(spark, sf0001):
    rows = spark.createDataFrame([(1, "x", None, True), (1, "x", None, True)], "b int, a string, c double, other boolean")
    lists = {"first": ["a", "gone", "b"], "second": ["c", "a"]}
    chosen, names = select_features(rows, lists)
    assert names == {"first": ["a", "b"], "second": ["c"]}
    assert chosen.collect() == [("x", 1, None)] * 2
    for column in ("a", "b", "c"):
        assert select_features(rows.drop(column), lists)[0].columns == [c for c in ("a", "b", "c") if c != column]
    whole = preparation.select_features(spark, sf0001)
    assert whole.columns[0] == "living_space" and len(whole.columns) == 17
    assert whole.count() == preparation.cleaning_recipe(spark, sf0001).count()


def test_leakage_counts_equal_a_plain_search(spark):
    rows = [("train", 1, "a", 1.0, "p"), ("train", 2, None, 2.0, None), ("train", 2, None, 2.0, None),
            ("test", 1, "b", 3.0, "q"), ("test", 3, None, 2.0, None), ("test", 3, None, 2.0, None),
            ("test", 4, "a", None, "p"), ("test", 5, "c", 5.0, "r"), ("test", None, "A", 1.0, "P")]
    split = spark.createDataFrame(rows, "split string, id int, kind string, size double, place string")
    got = leakage_counts(split, ["id"], ["kind", "size", "place"], ["place"]).first()
    train, test = ([r[1:] for r in rows if r[0] == part] for part in ("train", "test"))
    offer = [r[0] in {t[0] for t in train} for r in test]
    content = [r[1:] in {t[1:] for t in train} for r in test]
    place = [r[3] in {t[3] for t in train} for r in test]
    known = sum(a or b for a, b in zip(offer, content))
    assert tuple(got) == (6, sum(offer), sum(content), sum(place), pytest.approx(known / 6))
    empty = leakage_counts(split.limit(0), ["id"], ["kind"], ["place"]).first()
    assert tuple(empty) == (0, 0, 0, 0, None)


def test_no_split_by_group_knows_its_test_content(spark, sf001):
    found = {r["split"]: r for r in learning.audit_split_leakage(spark, sf001).collect()}
    assert found["split_grouped"]["same_location"] == found["split_grouped"]["same_content"] == 0
    assert found["split_region_holdout"]["same_content"] == 0
    assert all(max(r["same_offer"], r["same_content"], r["same_location"]) <= r["n_test"] for r in found.values())


def test_runs_are_recorded_once_in_any_order(spark, sf0001, scratch):
    whole = sorted(runs.track_model_runs(spark, sf0001).collect())
    days = sorted({r["snapshot"] for r in whole}, reverse=True)
    for day in days:
        runs.track_model_runs(spark, sf0001, f"{scratch}/runs", snapshots=[day])
    files = {f for _, _, names in os.walk(f"{scratch}/runs") for f in names if f.startswith("part-")}
    again = sorted(runs.track_model_runs(spark, sf0001, f"{scratch}/runs").collect())
    assert files == {f for _, _, names in os.walk(f"{scratch}/runs") for f in names if f.startswith("part-")}
    assert [r[:5] for r in again] == [r[:5] for r in whole]
    assert [r["mae"] for r in again] == pytest.approx([r["mae"] for r in whole])
    assert all(sum(r["best"] for r in whole if r["snapshot"] == day) == 1 for day in days)


def test_a_region_alone_equals_its_ridge_model(spark, sf0001, scratch):
    ridge = learning.ridge_regression(spark, sf0001).first()
    rows = C.modelling_rows(spark, sf0001)
    found = runs.region_errors(rows, f"{scratch}/model")
    assert found[:2] == (ridge["n_train"], ridge["n_test"]) and found[2] == pytest.approx(ridge["mae"])
    assert PipelineModel.load(f"{scratch}/model").stages
    assert runs.region_errors(rows.limit(0), f"{scratch}/none") is None
    assert runs.region_errors(rows.limit(1), f"{scratch}/none") is None


def test_later_reports_never_change_the_model_of_agreed_rents(spark, sf0001, scratch):
    cutoff = datetime(2026, 6, 1, tzinfo=timezone.utc)
    changed = f"{scratch}/changed"
    os.mkdir(changed)
    for name in os.listdir(sf0001):
        if name != "agreed_rents.parquet":
            os.symlink(f"{sf0001}/{name}", f"{changed}/{name}")
    reports = spark.read.parquet(f"{sf0001}/agreed_rents.parquet")
    late = F.col("reported_at") >= F.lit(cutoff)
    reports = reports.withColumn("agreed_rent", F.when(late, F.col("agreed_rent") / 2 + 100).otherwise(F.col("agreed_rent")))
    reports.union(reports).write.parquet(f"{changed}/agreed_rents.parquet")
    estimates = []
    for i, base in enumerate((sf0001, changed)):
        table = {r["model"]: r for r in feedback.learn_from_agreed_rents(spark, base, out_dir=f"{scratch}/{i}").collect()}
        assert table["agreed"]["n_train"] > 0 == table["served"]["n_train"]
        model = PipelineModel.load(f"{scratch}/{i}/agreed_model")
        requests = learning.request_features(spark, sf0001)
        estimates.append({r[0]: r[1] for r in predict(model, requests, ["request_id"]).collect()})
    assert estimates[0] == pytest.approx(estimates[1])
    early = feedback.learn_from_agreed_rents(spark, sf0001, cutoff=datetime(2000, 1, 1, tzinfo=timezone.utc))
    assert [r["model"] for r in early.collect()] == ["served"]
