"""Operator semantics on small frames built here, including null and edge rows."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_quantile_values, exact_quantiles, exact_running_medians
from rentforge.operators import cleaning, drift, mapping, quality, splits
from rentforge.operators.preprocess import fit_preprocessor, infer_feature_roles, sql_lookup


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


# ----- quantiles -----

def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert exact_quantile_values(df, "x", [0.5])[1] == [2.5]


@pytest.mark.parametrize("bins", [2, 7, 1000])
def test_running_medians_equal_a_median_of_all_members(spark, bins):
    rng = np.random.default_rng(5)
    joined = rng.integers(0, 20, 400)
    members = [(int(a), int(a + rng.integers(1, 9)), float(v)) for a, v in zip(joined, rng.normal(size=400).round(1))]
    changes = spark.createDataFrame([(t, v, c) for a, b, v in members for t, c in ((a, 1), (b, -1))],
                                    "time long, value double, change int")
    times = [-1, 0, 3, 11, 19, 24, 40]
    got = {r["time"]: (r["n"], r["median"]) for r in exact_running_medians(changes, times, bins).collect()}
    alive = {t: [v for a, b, v in members if a <= t < b] for t in times}
    assert got == {t: (len(v), pytest.approx(np.median(v))) for t, v in alive.items() if v}
    assert exact_running_medians(changes.limit(0), times).count() == 0


@pytest.mark.parametrize("small_group", [0, 10 ** 9])
def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark, small_group):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3000).round(1), np.full(2000, 0.5)])
    groups = rng.integers(0, 3, size=vals.size)
    data = [(None if i % 11 == 0 else str(g), float(v)) for i, (g, v) in enumerate(zip(groups, vals))]
    data += [("0", None), ("0", float("nan"))]
    df = spark.createDataFrame(data, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_quantiles(df, "x", probs, ["g"], accuracy=100, small_group=small_group).collect()}
    for g in [None, "0", "1", "2"]:
        sub = [v for k, v in data if k == g and v is not None and not math.isnan(v)]
        assert np.allclose(got[g], np.quantile(sub, probs), rtol=0, atol=1e-12)


def test_brackets_are_narrowed_until_few_values_are_collected(spark):
    values = np.concatenate([np.random.default_rng(8).lognormal(size=20_000), np.full(7_000, 1.25)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.05, 0.5, 0.77, 1.0]
    got = exact_quantile_values(df, "x", probs, accuracy=40, small_group=50, max_inside=20)[1]
    assert got == pytest.approx(np.quantile(values, probs).tolist(), abs=1e-12)


# ----- data-quality checks -----

def test_schema_check_lists_absent_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = quality.schema_check(spark, {"t": df}, {"t": ["a", "b", "c"]})
    assert sorted(rows(out, "column_name", "present")) == [("a", True), ("b", True), ("c", False)]


def test_missing_profile_flags_shares_above_the_threshold(spark):
    heating = ["gas", None, "oil", None, None, None, "gas", None]
    width = [3.5, float("nan"), 2.0, 1.0, None, 8.0, 9.5, 4.0]
    df = spark.createDataFrame(list(zip(heating, width)), "heating string, width double")
    found = dict((r["column_name"], (r["null_share"], r["flagged"])) for r in quality.missing_profile(df, 0.6).collect())
    assert found == {"heating": (5 / 8, True), "width": (2 / 8, False)}


def test_a_row_seen_four_times_gives_three_duplicates(spark):
    # An empty text, a null and a null in the other column are three different rows.
    df = spark.createDataFrame([("loft", 7.0)] * 4 + [("", None), (None, None), (None, 0.0), (None, -0.0)],
                               "kind string, price double")
    out = quality.duplicate_rows(df).first()
    assert (out["n_rows"], out["duplicates"]) == (8, 4)
    assert quality.duplicate_rows(df, ["price"]).first()["duplicates"] == 5


def test_range_bounds_are_inclusive_and_nulls_pass(spark):
    areas = [None, 12.0, 11.9, 240.0, 240.5, 999.0, 12.0, -3.0, 60.0]
    df = spark.createDataFrame([(a,) for a in areas], "area double")
    found = quality.range_violations(df, [("area", 12, 240)]).first()
    assert [found[c] for c in ("n_below", "n_above", "n_violations")] == [2, 2, 4]


def test_target_profile_counts_and_order_statistics(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, None, 310.0, -4.5, 0.0, None, 777.0, 95.0)], "price double")
    found = quality.target_profile(df, "price").first().asDict()
    expected = {"count": 6, "missing": 2, "n_zero": 2, "n_negative": 1, "min": -4.5, "max": 777.0, "median": 47.5}
    assert {k: found[k] for k in expected} == expected


def test_validation_fails_on_each_kind_of_bad_target(spark):
    def valid(prices):
        offers = [(p, 35.0 + i, 1.5) for i, p in enumerate(prices)]
        report = quality.validation_report(
            spark.createDataFrame(offers, "base_rent double, living_space double, rooms double"))
        return report.where("check = 'valid'").first()["value"] == 1.0

    assert valid([410.0, 655.5, 980.0])
    assert not valid([410.0, -655.5, 980.0])
    areas = quality.validation_report(spark.createDataFrame([(33.0,), (71.0,)], "living_space double"))
    assert [r["check"] for r in areas.where("issue").collect()].count("target_missing") == 1


def test_request_rules_give_reasons_in_order(spark):
    df = spark.createDataFrame(
        [(1, 60.0, 2.5, None, None), (2, 5.0, 2.0, 1, 1990), (3, 60.0, 0.0, 60, 1700),
         (4, None, 2.0, None, None), (5, float("nan"), 3.0, 0, 2030), (6, 10.0, 20.0, 50, 1800)],
        "request_id long, living_space double, rooms double, floor int, year_constructed int")
    got = {r["request_id"]: (r["accepted"], r["reasons"]) for r in quality.request_checks(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["living_space"])
    assert got[3] == (False, ["rooms", "floor", "year_constructed"])
    assert got[4] == (False, ["living_space"])
    assert got[5] == (False, ["living_space"])
    assert got[6] == (True, [])


# ----- mapping and features -----

def test_district_from_path(spark):
    df = spark.createDataFrame([("A_A",), ("Old_A_B",), ("A_B_A_B",), ("A",), (None,), ("Groß_See_Groß_See",)], "p string")
    got = rows(df.select(X.district_from_path("p").alias("d")), "d")
    assert got == [("A",), ("Old A",), ("A B",), ("",), (None,), ("Groß See",)]


def test_region_filter_passes_all_without_region_column(spark):
    df = spark.createDataFrame([("Kernstadt", 1), ("kernstadt", 2), ("Kernstadt ", 3)], "state string, x int")
    assert rows(mapping.region_filter(df), "x") == [(1,)]
    assert mapping.region_filter(df.drop("state")).count() == 3


def test_features_at_the_edges_of_their_bins(spark):
    ages = {5: "very_new", 6: "new", 30: "medium"}
    offers = [(2026 - age, 45.5, 2.0) for age in ages]
    out = mapping.engineer_features(spark.createDataFrame(offers, "year_constructed int, living_space double, rooms double"))
    assert {int(r["building_age"]): r["age_bin"] for r in out.collect()} == ages
    odd = mapping.engineer_features(spark.createDataFrame(
        [(None, 64.0, 4.0), (1500, 0.0, 1.0)], "year_constructed int, living_space double, rooms double")).collect()
    assert odd[0]["building_age"] is None and odd[0]["age_bin"] is None
    assert odd[0]["rooms_per_m2"] == 0.0625 and odd[1]["rooms_per_m2"] == 0.1
    assert odd[0]["log_size"] == pytest.approx(math.log(65.0)) and odd[1]["size_bin"] is None


def test_amenity_score_counts_true_flags(spark):
    df = spark.createDataFrame([(True, True, False, True), (True, False, False, True), (False, True, False, False),
                                (True, True, True, False), (None, None, True, None)],
                               "has_kitchen boolean, has_balcony boolean, has_garden boolean, cellar boolean")
    assert rows(mapping.engineer_features(df), "amenity_score") == [(3,), (2,), (1,), (3,), (1,)]
    two = mapping.engineer_features(df.select("has_kitchen", "cellar"))
    assert "amenity_score" in two.columns and "building_age" not in two.columns


def test_clip_keeps_missing(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (0.5,), (9.0,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(X.clip("x", 0.0, 1.0)).collect()]
    assert got[:4] == [None, 0.0, 0.5, 1.0] and math.isnan(got[4])


# ----- cleaning -----

def test_outlier_remove_drops_nulls_only_when_outliers_exist(spark):
    base = [(float(v),) for v in range(1, 21)] + [(None,)]
    df = spark.createDataFrame(base, "y double")
    kept, lo, hi = cleaning.handle_outliers(df, "y", "iqr", 3.0, "remove")
    assert kept.count() == 21
    df2 = spark.createDataFrame(base + [(1000.0,)], "y double")
    kept2, _, _ = cleaning.handle_outliers(df2, "y", "iqr", 3.0, "remove")
    assert kept2.count() == 20
    capped, _, hi2 = cleaning.handle_outliers(df2, "y", "iqr", 3.0, "cap")
    assert capped.agg(F.max("y")).first()[0] == hi2 and capped.where("y IS NULL").count() == 1


def test_enforce_range_modes(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (500.0,), (600.0,), (None,)], "a double")
    assert rows(cleaning.enforce_range(df, "a", 10, 500, "remove"), "a") == [(10.0,), (500.0,)]
    assert rows(cleaning.enforce_range(df, "a", 10, 500, "cap"), "a") == [(10.0,), (10.0,), (500.0,), (500.0,), (None,)]
    assert rows(cleaning.enforce_range(df, "a", 10, 500, "nan"), "a") == [(None,), (10.0,), (500.0,), (None,), (None,)]


def test_impute_numeric_and_categorical(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (None, None), (4.0, "b"), (3.0, "a")], "x double, c string")
    assert rows(cleaning.impute_numeric(df, ["x"], "median"), "x")[2] == (2.5,)
    assert rows(cleaning.impute_numeric(df, ["x"], "mean"), "x")[2] == (2.5,)
    assert cleaning.impute_numeric(df, ["x"], "drop").count() == 4
    assert rows(cleaning.impute_categorical(df, ["c"], "mode"), "c")[2] == ("a",)
    assert rows(cleaning.impute_categorical(df, ["c"], "unknown"), "c")[2] == ("unknown",)


def test_deduplicate_modes(spark):
    t = lambda d: datetime(2020, 1, d, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, t(1), 10.0), (1, t(3), 30.0), (2, t(2), 20.0), (2, t(2), 20.0), (3, t(5), 50.0)],
                               "scout_id long, scraped_at timestamp, rent double")
    first = dict(rows(cleaning.deduplicate(df, ["scout_id"], "scraped_at", "first"), "scout_id", "rent"))
    last = dict(rows(cleaning.deduplicate(df, ["scout_id"], "scraped_at", "last"), "scout_id", "rent"))
    none = rows(cleaning.deduplicate(df, ["scout_id"], "scraped_at", "none"), "scout_id")
    assert first == {1: 10.0, 2: 20.0, 3: 50.0}
    assert last == {1: 30.0, 2: 20.0, 3: 50.0}
    assert none == [(3,)]


def test_one_pass_gives_all_deduplication_modes(spark):
    at = lambda hour: datetime(2022, 6, 1, hour, tzinfo=timezone.utc)
    df = spark.createDataFrame([(8, at(5), "b"), (8, at(2), "a"), (9, at(7), None), (8, at(9), "c")],
                               "scout_id long, scraped_at timestamp, note string")
    got = rows(cleaning.deduplicate_all_modes(df, ["scout_id"], "scraped_at"), "mode", "scout_id", "note")
    assert sorted(got, key=str) == [("first", 8, "a"), ("first", 9, None), ("last", 8, "c"), ("last", 9, None),
                                    ("none", 9, None)]


def test_cleaning_recipe_audit_adds_up(spark):
    data = [(float(r), float(a), float(n)) for r, a, n in
            [(500, 50, 2), (600, 60, 2), (700, 70, 3), (800, 80, 3), (900, 90, 4), (900, 90, 4),
             (50, 50, 2), (800, 5, 2), (800, 50, 25)]] + [(None, 50.0, 2.0)]
    df = spark.createDataFrame(data, "base_rent double, living_space double, rooms double")
    cleaned, audit = cleaning.cleaning_recipe(df, with_audit=True)
    steps = {r["step"]: (r["rows_before"], r["rows_affected"]) for r in audit.collect()}
    assert steps["missing_target"] == (10, 1)
    assert steps["range_base_rent"] == (9, 1)
    assert steps["range_living_space"] == (8, 1)
    assert steps["range_rooms"] == (7, 1)
    assert steps["duplicates"] == (6, 1)
    removed = sum(v[1] for k, v in steps.items() if k != "cap_base_rent")
    assert 10 - removed == cleaned.count() == 5


@pytest.mark.parametrize("texts", [[], ["a"], ["", "a", "it's", "back\\slash", "Köln", "\n"], [str(i) for i in range(500)]])
def test_lookup_finds_each_text_and_nothing_else(spark, texts):
    numbers = {t: float(i) for i, t in enumerate(texts)}
    asked = spark.createDataFrame([(t,) for t in [*texts, "b", "", None]], "text string")
    found = asked.select("text", F.expr(sql_lookup({t: f"{v}D" for t, v in numbers.items()}, "text")).alias("v")).collect()
    assert [r["v"] for r in found] == [numbers.get(r["text"]) for r in found]


# ----- preprocessing -----

def test_scaling_divides_by_the_population_deviation_of_training_rows(spark):
    seen = [12.0, 20.0, 20.0, 44.0, 64.0]
    prep = fit_preprocessor(spark.createDataFrame([(v, k) for v, k in zip(seen, "qrrsq")], "width double, kind string"),
                            ["width"], ["kind"])
    later = spark.createDataFrame([(0.0, "s"), (None, "t"), (32.0, "q")], "width double, kind string")
    got = [r["num__width"] for r in prep.prepared(later).collect()]
    assert got == pytest.approx([(v - np.mean(seen)) / np.std(seen) for v in (0.0, 20.0, 32.0)])
    assert prep.feature_names() == ["num__width", "cat__kind_r", "cat__kind_s"]
    # A value that training never saw sets no slot, like the first one.
    assert [r["position"] for r in prep.long_form(later, ["width"]).where("position > 0").collect()] == [2]


def test_gaps_take_the_training_median_and_their_own_category(spark):
    halls = spark.createDataFrame([(30.0, "wood"), (None, "brick"), (90.0, None), (float("nan"), "wood"), (50.0, "stone"),
                                   (70.0, "brick")], "height double, wall string")
    prep = fit_preprocessor(halls, ["height"], ["wall"])
    assert prep.medians == {"height": 60.0}
    assert prep.categories == {"wall": ["brick", "stone", "unknown", "wood"]}
    gap, exact = prep.prepared(spark.createDataFrame([(None, None), (60.0, "unknown")], halls.schema)).collect()
    assert gap["num__height"] == exact["num__height"] and gap["cat__wall"] == exact["cat__wall"]


def test_assembled_vector_holds_what_the_long_form_lists(spark):
    halls = spark.createDataFrame([(i, 7.0 * i, i % 3, "ABCD"[i % 4]) for i in range(12)],
                                  "id long, height double, doors int, wall string")
    prep = fit_preprocessor(halls, ["height", "doors"], ["wall"])
    assembled = halls
    for stage in prep.stages(halls):
        assembled = stage.transform(assembled)
    dense = {r["id"]: np.zeros(5) for r in halls.collect()}
    for r in prep.long_form(halls, ["id"]).collect():
        dense[r["id"]][r["position"]] = r["value"]
    for r in assembled.collect():
        assert r["features"].toArray() == pytest.approx(dense[r["id"]])


def test_roles_follow_types_and_leave_flags_out(spark):
    schema = spark.createDataFrame([], "wall string, lift boolean, doors int, height double, built date").schema
    roles = [("wall", "categorical"), ("doors", "numeric"), ("height", "numeric")]
    assert infer_feature_roles(schema) == roles
    assert infer_feature_roles(schema, exclude=["wall"], requested=["height", "wall", "colour"]) == roles[2:]


# ----- splits -----

def test_random_split_depends_only_on_seed_and_rows(spark):
    df = spark.createDataFrame([(i % 37, datetime(2021, 3, 1 + i % 28, i % 24, tzinfo=timezone.utc), float(i))
                                for i in range(333)], "scout_id long, scraped_at timestamp, y double")
    chosen = lambda frame: sorted(r["y"] for r in splits.split_random(frame).where("split = 'test'").collect())
    first = chosen(df)
    assert len(first) == math.ceil(0.2 * 333)
    assert chosen(df.repartition(5)) == first
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert chosen(df) == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_grouped_split_holds_out_whole_groups(spark):
    df = spark.createDataFrame([(i, "A" if i < 50 else "B") for i in range(100)] + [(100, None)],
                               "scout_id long, postal_code string")
    out = splits.split_grouped(df, "postal_code")
    per_group = out.groupBy("postal_code").agg(F.countDistinct("split").alias("k"), F.first("split").alias("s"))
    assert per_group.where("k > 1").count() == 0
    assert per_group.where("s = 'test'").count() == math.ceil(0.2 * 3)


def test_region_holdout_takes_exactly_the_listed_regions(spark):
    places = ["harbour", "hill", None, "harbour", "old town", "hill", "mill"]
    df = spark.createDataFrame(list(enumerate(places)), "scout_id long, area string")
    out = splits.split_region_holdout(df, "area", ["hill", "mill"])
    assert {r["scout_id"] for r in out.where("split = 'test'").collect()} == {1, 5, 6}
    assert {r["scout_id"] for r in out.where("split = 'train'").collect()} == {0, 2, 3, 4}
    with pytest.raises(ValueError):
        splits.split_region_holdout(df, "area", ["island"])


def test_temporal_split_latest_fifth(spark):
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    data = [(start + timedelta(days=i),) for i in range(100)] + [(None,)]
    out = splits.split_temporal(spark.createDataFrame(data, "scraped_at timestamp"))
    test = out.where("split = 'test'")
    assert test.count() == 20
    assert test.agg(F.min("scraped_at")).first()[0].date().isoformat() == "2020-03-21"
    assert out.where("scraped_at IS NULL").first()["split"] == "train"


def test_three_way_and_kfold_laws(spark):
    rng = np.random.default_rng(5)
    codes = [f"{c:05d}" for c in rng.zipf(1.6, 800) % 60]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)] + [(10 ** 6, None)], "scout_id long, postal_code string")
    three = splits.split_three_way(df)
    assert three.count() == df.count()
    assert three.groupBy("postal_code").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    g = df.select("postal_code").distinct().count()
    n_test = three.where("split = 'test'").select("postal_code").distinct().count()
    n_cal = three.where("split = 'calibration'").select("postal_code").distinct().count()
    assert n_test == math.ceil(0.2 * g) and n_cal == math.ceil(0.2 * (g - n_test))
    folds = splits.group_kfold(df)
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    largest = df.groupBy("postal_code").count().agg(F.max("count")).first()[0]
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(abs(s - df.count() / 5) <= largest for s in sizes.values())
    assert folds.groupBy("postal_code").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0


# ----- intervals and drift -----


def test_psi_of_known_shares(spark):
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "x double")
    base = frame(range(1000))
    assert drift.psi_report(base, frame(range(1000)), ["x"]).first()["psi"] == pytest.approx(0.0, abs=1e-12)
    # Only the upper half of the ten bins: five shares double, five fall to the floor.
    half = drift.psi_report(base, frame(range(500, 1000)), ["x"]).first()["psi"]
    assert half == pytest.approx(5 * (0.1 * math.log(2) + (1e-4 - 0.1) * math.log(1e-3)), rel=0.02)


def test_psi_zero_with_two_or_fewer_edges(spark):
    exp = spark.createDataFrame([(1.0,)] * 50, "x double")
    act = spark.createDataFrame([(1.0,), (5.0,)], "x double")
    assert drift.psi_report(exp, act, ["x"]).first()["psi"] == 0.0
