"""Comparable offers: the nearest in size, found without looking at every size of a postal code."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from rentforge.plans.listings import _spaces_around, nearest_offers

OFFERS = "scout_id long, postal_code string, living_space double, rooms double, base_rent double, scraped_at timestamp"


def test_nearest_offers_equal_a_comparison_with_every_offer(spark):
    rng = np.random.default_rng(2)
    day = datetime(2019, 5, 10)
    offers = [(i, f"{1 + i % 3}", float(rng.integers(30, 60)), None if i % 17 == 0 else float(rng.integers(1, 4)), 500.0,
               day + timedelta(days=int(rng.integers(0, 3)))) for i in range(150)] + [(900, "4", 50.0, 2.0, 500.0, day)]
    requests = [(i, f" {1 + i % 5}", float(rng.integers(20, 140) / 2), float(rng.integers(1, 5))) for i in range(120)]
    got = nearest_offers(spark.createDataFrame(requests, "request_id long, postal_code string, living_space double, rooms double"),
                         spark.createDataFrame(offers, OFFERS), 4)
    want = set()
    for request, code, space, rooms in requests:
        # Unknown rooms come first among equal living spaces.
        near = sorted((abs(o[2] - space), -1 if o[3] is None else abs(o[3] - rooms), -o[5].timestamp(), o[0])
                      for o in offers if o[1] == code.strip())
        want |= {(request, rank, o[3]) for rank, o in enumerate(near[:4], 1)}
    assert {(r["request_id"], r["rank"], r["scout_id"]) for r in got.collect()} == want


def test_a_request_meets_few_living_spaces_of_its_postal_code(spark):
    offers = spark.range(500).selectExpr("'1' AS code", "id / 4 AS living_space", "2.0D AS rooms")
    sizes = spark.createDataFrame([("1", -1.0, 2.0), ("1", 60.1, 2.0), ("1", 999.0, 2.0)], "code string, living_space double, rooms double")
    around = _spaces_around(sizes, offers, 3).select("living_space", F.array_sort("around.space").alias("spaces")).collect()
    assert {r["living_space"]: r["spaces"] for r in around} == {
        -1.0: [0.0, 0.25, 0.5], 60.1: [59.5, 59.75, 60.0, 60.25, 60.5, 60.75], 999.0: [124.25, 124.5, 124.75]}
