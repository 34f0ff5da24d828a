"""Agreed rents against served estimates, recomputed row by row in pandas; strict encoding."""

import numpy as np
import pandas as pd
import pytest

from rentforge import presets as P
from rentforge.operators.preprocess import fit_preprocessor, require_known_categories
from rentforge.plans import common as C
from rentforge.plans import feedback
from rentforge.sources import tables


@pytest.fixture(scope="module")
def reported(spark, sf0001):
    """Every valid report of an accepted request, with the estimate."""
    scored = C.score_with(spark, sf0001, C.accepted_requests(spark, sf0001), P.SERVED_MODEL_ID,
                          keep=["request_id", "ts"]).toPandas()
    reports = tables.read_table(spark, sf0001, "agreed_rents").toPandas().drop_duplicates()
    reports = reports[(reports.agreed_rent >= 100) & (reports.agreed_rent <= 10_000)].sort_values("reported_at")
    return reports.merge(scored, on="request_id")


def test_overall_accuracy(spark, sf0001, reported):
    last = reported.groupby("request_id").last()
    error = last.agreed_rent - last.estimate
    got = feedback.served_accuracy(spark, sf0001).where("kind = 'all'").first()
    assert (got["n"], got["mae"], got["median_ae"], got["mean_error"]) == pytest.approx(
        (len(last), error.abs().mean(), error.abs().median(), error.mean()))


def test_market_factor_uses_only_earlier_reports(spark, sf0001, reported):
    got = feedback.adjust_to_market(spark, sf0001).toPandas().sort_values("month_start")
    months = reported.ts.dt.to_period("M").dt.to_timestamp()
    assert got.month_start.tolist() == sorted(months.unique().tolist())
    for row in got.itertuples():
        known = reported[reported.reported_at < row.month_start].groupby("request_id").last()
        factor = (known.agreed_rent / known.estimate).median() if len(known) else 1.0
        own = reported[months == row.month_start].groupby("request_id").last()
        assert (row.n_known, row.factor, row.n) == pytest.approx((len(known), factor, len(own)))
        assert row.mae_adjusted == pytest.approx(np.abs(own.agreed_rent - factor * own.estimate).mean())


def test_strict_encoding_names_the_unseen_value(spark):
    fitted = fit_preprocessor(spark.createDataFrame(pd.DataFrame({"tint": ["red", "blue"]})), [], ["tint"])
    known = spark.createDataFrame(pd.DataFrame({"tint": ["blue"]}))
    assert require_known_categories(fitted, known) is known
    with pytest.raises(ValueError, match="tint: 'green'"):
        require_known_categories(fitted, spark.createDataFrame(pd.DataFrame({"tint": ["red", "green"]})))
