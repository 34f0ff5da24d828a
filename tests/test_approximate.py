"""One-pass quantiles are values of the data whose rank is close to the exact one; trees keep their leaf limit."""

import numpy as np
import pytest
from rentforge.plans import common as C
from rentforge.plans import preparation


def rank_error(values: np.ndarray, value: float, share: float) -> float:
    """How many places ``value`` lies from the exact rank of the quantile."""
    values = np.sort(values)
    assert value in values
    first, last = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right") - 1
    exact = share * (len(values) - 1)
    return max(0.0, first - exact, exact - last)


def test_outlier_fences(spark, sf001):
    offers = C.offers(spark, sf001).select("state", "base_rent").toPandas().dropna(subset="base_rent")
    fences = preparation.approx_outlier_fences(spark, sf001).collect()
    assert {r["state"] for r in fences} == {"ALL", *offers.state}
    for r in fences:
        values = offers.base_rent[(offers.state == r["state"]) | (r["state"] == "ALL")].to_numpy()
        assert r["n"] == len(values)
        assert max(rank_error(values, r["q1"], 0.25), rank_error(values, r["q3"], 0.75)) <= max(1, 0.001 * len(values))
        assert r["upper"] - r["q3"] == pytest.approx(3 * (r["q3"] - r["q1"]))


def test_segment_medians(spark, sf001):
    offers = C.mapped_offers(spark, sf001).select("district", "postal_code", "base_rent").toPandas()
    for r in preparation.approx_segment_medians(spark, sf001).collect():
        values = offers.base_rent[offers[r["kind"]] == r["segment"]].dropna().to_numpy()
        assert r["n"] == len(values)
        if len(values):
            assert rank_error(values, r["median_rent"], 0.5) <= max(1, 0.01 * len(values))
