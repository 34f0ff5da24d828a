"""Holding out every group at once equals fitting each hold-out by itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.operators.group_holdout import errors_without_each_group, medians_without_each_group
from rentforge.operators.models import ModelSpec, fit_bundle, predict
from rentforge.plans import common as C


def test_every_district_equals_a_separate_ridge_fit(spark, sf0001):
    rows = C.modelling_rows(spark, sf0001).withColumn(
        "district", F.when(F.col("living_space") > 120, None).when(F.col("living_space") < 30, "").otherwise(F.col("district")))
    rows = rows.withColumn("floor", F.when(F.col("rooms") == 2, float("nan")).otherwise(F.col("floor"))).persist()
    got = {r["district"]: r for r in errors_without_each_group(
        rows, "district", P.NUMERIC_FEATURES, P.CATEGORICAL_FEATURES, P.TARGET).collect()}
    named = [r[0] for r in rows.select("district").distinct().collect() if r[0] is not None]
    assert set(got) == set(named) and "" in got
    for district in ["", *sorted(named)[1:4]]:
        own = F.col("district").eqNullSafe(district)
        scored = predict(fit_bundle(rows.where(~own), ModelSpec("ridge", {"alpha": 1.0})), rows.where(own), [P.TARGET]).toPandas()
        error = (scored[P.TARGET] - scored["prediction"]).to_numpy()
        guess = np.median(rows.where(~own).select(P.TARGET).toPandas()[P.TARGET])
        want = (rows.count() - len(error), len(error), abs(error).mean(), np.sqrt((error ** 2).mean()), np.median(abs(error)),
                error.mean(), abs(scored[P.TARGET] - guess).mean())
        assert tuple(got[district])[1:] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_medians_without_a_group_that_holds_most_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(str(g), float(v)) for g, v in zip(rng.choice(4, 3000, p=[0.7, 0.2, 0.09, 0.01]), rng.integers(0, 900, 3000))]
    rows += [(None, 5.0), ("empty", None), ("0", float("nan"))]
    got = medians_without_each_group(spark.createDataFrame(rows, "g string, x double"), ["x"], "g")
    for g in ("0", "1", "2", "3", "empty"):
        assert got.at[g, "x"] == np.median([x for own, x in rows if own != g and x is not None and x == x])


def test_one_group_alone_leaves_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([("a", 1.0, "k", 5.0), ("a", 2.0, "l", 6.0)], "g string, x double, c string, y double")
    assert errors_without_each_group(rows, "g", ["x"], ["c"], "y").collect() == []
