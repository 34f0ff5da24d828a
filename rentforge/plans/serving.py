"""Jobs around the served model: scoring, accuracy, intervals and error analysis.

The served model is the imported log-scale ensemble; evaluation rows are the
modelling rows scraped on or after the evaluation start, calibration rows the
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_median, exact_quantiles
from rentforge.operators import evaluation as E
from rentforge.operators import intervals as I
from rentforge.operators.splits import MAX_BROADCAST_GROUPS
from rentforge.operators.trees import score_ensembles
from rentforge.plans import common as C
from rentforge.plans import sql_fragments as Q
from rentforge.session import scratch_path
from rentforge.sources import sinks, tables

IDS = list(P.IDENTITY)


def tree_ensemble_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw offer scored by every imported tree-ensemble model."""
    offers = C.offers(spark, base_dir)
    ens = C.ensembles(spark, base_dir)
    return score_ensembles(offers, ens, C.tree_inputs(offers, rooms_col="no_rooms"), keep=IDS)


def _evaluation_scores(spark, base_dir):
    return C.evaluation_scores(spark, base_dir)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the served model on the latest scraped offers."""
    return E.regression_metrics(_evaluation_scores(spark, base_dir))


def conformal_calibrate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radius of the 90% conformal interval learnt on calibration offers."""
    return I.radius_rows(C.served_radius(spark, base_dir), spark)


def approx_interval_radius(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Conformal radius from a one-pass approximate quantile of the calibration scores."""
    scored = C.calibration_scores(spark, base_dir)
    return I.radius_rows(I.calibrate(scored, approximate=True, accuracy=accuracy), spark)


def _intervals(spark, base_dir) -> DataFrame:
    radius = C.served_radius(spark, base_dir)
    return I.with_interval(_evaluation_scores(spark, base_dir), radius)


def conformal_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each evaluation offer's estimate with its conformal interval."""
    return _intervals(spark, base_dir).select(*IDS, "actual", "estimate", "interval_low", "interval_high")


def interval_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and median width of the interval, overall and per district."""
    return I.interval_coverage(_intervals(spark, base_dir), segment_col="district")


def calibrate_by_district(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coverage and median width per district, with the common radius and with the district's own.

    The radii are written to ``district_radii`` below ``out_dir``; the row without a
    district holds the common radius, for districts that are absent.
    """
    common = C.served_radius(spark, base_dir).q
    calibration = C.calibration_scores(spark, base_dir)
    path = f"{out_dir or scratch_path(spark, 'district-intervals')}/district_radii"
    sinks.write_table(I.radius_per_group(calibration, "district").unionByName(
        spark.createDataFrame([(None, common)], "district string, q double")), path)
    radii = spark.read.parquet(path).where(F.col("district").isNotNull())

    rows = C.evaluation_scores(spark, base_dir).where(F.col("district").isNotNull()).join(radii, "district", "left")
    actual, middle = F.col("actual"), F.log1p("estimate")

    def interval(kind: str, q: Column) -> Column:
        low, high = F.expm1(middle - q), F.expm1(middle + q)
        return F.struct(F.lit(kind).alias("kind"), actual.between(low, high).cast("double").alias("covered"),
                        (high - low).alias("width"))

    # Read by the averages and by both passes of the exact median.
    long = C.materialise(rows.select("district", "q", F.inline(F.array(
        interval("before", F.lit(common)), interval("after", F.coalesce("q", F.lit(common)))))))
    before, after = F.col("kind") == "before", F.col("kind") == "after"
    coverage = long.groupBy("district").agg(
        F.count_if(before).alias("n_test"), F.first("q").alias("own_q"),
        F.avg(F.when(before, F.col("covered"))).alias("coverage_before"),
        F.avg(F.when(after, F.col("covered"))).alias("coverage_after"))
    widths = exact_quantiles(long, "width", [0.5], ["district", "kind"], names=["median"]).groupBy("district").agg(
        F.max(F.when(before, F.col("median"))).alias("width_before"),
        F.max(F.when(after, F.col("median"))).alias("width_after"))
    known = calibration.groupBy("district").agg(F.count("*").alias("n_calibration"))
    return coverage.join(widths, "district", "left").join(known, "district", "left").select(
        "district", F.coalesce("n_calibration", F.lit(0)).cast("long").alias("n_calibration"), "n_test",
        F.col("own_q").isNotNull().alias("own"), F.coalesce("own_q", F.lit(common)).alias("q"),
        "coverage_before", "coverage_after", "width_before", "width_after")


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current metro offers scored with the served model, interval and price per m2."""
    mapped = C.mapped_offers(spark, base_dir)
    radius = C.served_radius(spark, base_dir)
    name = C.ensembles(spark, base_dir, [P.SERVED_MODEL_ID])[P.SERVED_MODEL_ID].name
    scored = C.score_with(spark, base_dir, mapped, P.SERVED_MODEL_ID, keep=IDS + ["living_space"])
    predicted = F.round(F.col("estimate"), 2)
    area = F.col("living_space")
    return scored.select(
        *IDS, predicted.alias("predicted_rent"),
        F.round(radius.low("estimate"), 2).alias("interval_low"),
        F.round(radius.high("estimate"), 2).alias("interval_high"),
        F.when(area.isNotNull() & (area > 0), F.round(predicted / area, 2)).alias("price_per_m2"),
        F.lit(name).alias("model_name"))


def errors_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation errors of the served model per district."""
    scored = _evaluation_scores(spark, base_dir).withColumn("segment", F.col("district"))
    return E.error_segments(scored, "segment")


def residual_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of the served model's residuals on evaluation offers."""
    return E.residual_profile(_evaluation_scores(spark, base_dir))


def worst_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten evaluation offers with the largest absolute error."""
    return E.worst_rows(_evaluation_scores(spark, base_dir), 10)


def error_report(scored: DataFrame, top_k: int = 10) -> DataFrame:
    """Errors by price band, area band and the ``top_k`` districts with most rows."""
    price = X.right_closed_bins(F.col("actual"), P.PRICE_EDGES, P.PRICE_LABELS)
    area = X.right_closed_bins(F.col("living_space"), P.AREA_EDGES, P.AREA_LABELS)
    top = E.top_segments(scored, "district", top_k)
    district = F.when(F.col("district").isin(top), F.col("district")) if top else F.lit(None).cast("string")
    long = scored.select("actual", "estimate", F.inline(F.array(
        F.struct(F.lit("price").alias("kind"), price.alias("segment")),
        F.struct(F.lit("area").alias("kind"), area.alias("segment")),
        F.struct(F.lit("district").alias("kind"), district.alias("segment")))))
    return E.error_segments(long, "segment", group_cols=["kind"])


def error_analysis_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where the served model errs: price bands, area bands and busiest districts.

    The ten worst rows are written beside the report as Parquet.
    """
    scored = _evaluation_scores(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "error-analysis")
    sinks.write_table(E.worst_rows(scored, 10), f"{out_dir}/worst_predictions")
    return error_report(scored)


def every_kth_code(codes: DataFrame, col: str, k: int = 5) -> DataFrame:
    """Distinct non-null values in code-point order, flagged at positions 1, 1+k, 1+2k, ..."""
    w = Window.orderBy(F.col(col))
    distinct = codes.where(F.col(col).isNotNull()).select(col).distinct()
    return distinct.withColumn("__pos", F.row_number().over(w)).where(((F.col("__pos") - 1) % k) == 0).select(col)


def unseen_postcode_baseline_errors(spark: SparkSession, base_dir: str, top_k: int = 10) -> DataFrame:
    """Median-baseline errors on held-out postal codes for the busiest districts.

    Every fifth postal code (in code-point order) is held out; the baseline
    is the exact median rent of the other rows.
    """
    rows = C.modelling_rows(spark, base_dir)
    held = every_kth_code(rows, "postal_code").withColumn("__test", F.lit(True))
    n_codes = held.count()
    small = F.broadcast(held) if n_codes <= MAX_BROADCAST_GROUPS else held
    labelled = rows.join(small, "postal_code", "left").withColumn("__test", F.coalesce("__test", F.lit(False)))
    baseline = exact_median(labelled.where(~F.col("__test")), P.TARGET)
    test = labelled.where(F.col("__test") & F.col("district").isNotNull()).withColumns(
        {"actual": F.col(P.TARGET), "estimate": F.lit(baseline).cast("double")})
    top = E.top_segments(test, "district", top_k)
    seg = E.error_segments(test.where(F.col("district").isin(top)), "district")
    return seg.withColumn("baseline", F.lit(baseline).cast("double"))


# ----- DuckDB statements computing the same results, used by the tests -----

_SERVED = f"WITH RECURSIVE {Q.BASE_CTES}, {Q.served_ctes('modelling')}, {Q.SPLIT_SCORED_CTES}"

ENSEMBLE_SCORES_SQL = f"""WITH RECURSIVE
inp AS (SELECT row_number() OVER () AS rid, scout_id, scraped_at, living_space AS f_living_space,
               no_rooms AS f_rooms, floor::DOUBLE AS f_floor, year_constructed::DOUBLE AS f_year_constructed
        FROM rental_offers),
{Q.tree_walk_ctes('inp')}
SELECT s.model_id, i.scout_id, i.scraped_at, s.raw_sum,
       CASE WHEN m.expm1 THEN exp(s.raw_sum) - 1 ELSE s.raw_sum END AS estimate
FROM scores s JOIN inp i ON i.rid = s.rid JOIN tree_models m ON m.model_id = s.model_id"""

SERVED_ACCURACY_SQL = f"{_SERVED} {Q.metrics_select('ev')}"

CONFORMAL_RADIUS_SQL = f"{_SERVED}, {Q.radius_cte('cal')} SELECT n, alpha, level, q FROM radius"

SCORED_INTERVALS_SQL = f"""{_SERVED}, {Q.radius_cte('cal')},
iv AS (SELECT ev.*, exp(ln(1 + estimate) - q) - 1 AS interval_low, exp(ln(1 + estimate) + q) - 1 AS interval_high
       FROM ev, radius)"""

EVALUATION_INTERVALS_SQL = f"{SCORED_INTERVALS_SQL} SELECT scout_id, scraped_at, actual, estimate, interval_low, interval_high FROM iv"

INTERVAL_COVERAGE_SQL = f"""{SCORED_INTERVALS_SQL},
seg AS (SELECT 'ALL' AS segment, * FROM iv UNION ALL SELECT district AS segment, * FROM iv WHERE district IS NOT NULL)
SELECT segment, count(*) AS n, avg((interval_low <= actual AND actual <= interval_high)::DOUBLE) AS coverage,
       quantile_cont(interval_high - interval_low, 0.5) AS median_width
FROM seg GROUP BY segment"""

DISTRICT_CALIBRATION_SQL = f"""{_SERVED}, {Q.radius_cte('cal')},
known AS (SELECT district, count(*) AS n, list_sort(list(abs(ln(1 + actual) - ln(1 + estimate)))) AS s
          FROM cal WHERE district IS NOT NULL GROUP BY district),
place AS (SELECT *, least(1.0, ceil((n + 1) * 0.9) / n) * (n - 1) AS p FROM known),
own AS (SELECT district, n, n >= 9 AS own,
               s[floor(p)::INT + 1] + (p - floor(p)) * (s[ceil(p)::INT + 1] - s[floor(p)::INT + 1]) AS q FROM place),
rows AS (SELECT ev.*, coalesce(own.n, 0) AS n, coalesce(own, false) AS own, radius.q AS q1,
                CASE WHEN own THEN own.q ELSE radius.q END AS q2
         FROM ev LEFT JOIN own USING (district), radius WHERE district IS NOT NULL),
iv AS (SELECT *, exp(ln(1 + estimate) - q1) - 1 AS l1, exp(ln(1 + estimate) + q1) - 1 AS h1,
              exp(ln(1 + estimate) - q2) - 1 AS l2, exp(ln(1 + estimate) + q2) - 1 AS h2 FROM rows)
SELECT district, n, count(*), own, q2, avg((actual BETWEEN l1 AND h1)::DOUBLE), avg((actual BETWEEN l2 AND h2)::DOUBLE),
       quantile_cont(h1 - l1, 0.5), quantile_cont(h2 - l2, 0.5)
FROM iv GROUP BY district, n, own, q2"""


def r2(x: str) -> str:
    """Half-up rounding to cents of the shortest decimal form of a double, as Spark's ``round``."""
    return f"round(({x})::DOUBLE::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE"


BATCH_SCORES_SQL = f"""WITH RECURSIVE {Q.BASE_CTES}, {Q.served_ctes('modelling')}, {Q.SPLIT_SCORED_CTES},
{Q.radius_cte('cal')},
inp2 AS (SELECT row_number() OVER () AS rid, scout_id, scraped_at, living_space, living_space AS f_living_space,
                rooms AS f_rooms, floor::DOUBLE AS f_floor, year_constructed::DOUBLE AS f_year_constructed
         FROM mapped),
roots2 AS (SELECT DISTINCT model_id, tree_id FROM tree_nodes WHERE model_id = {P.SERVED_MODEL_ID}),
walk2(rid, model_id, tree_id, node_id) AS (
  SELECT i.rid, r.model_id, r.tree_id, 0 FROM inp2 i CROSS JOIN roots2 r
  UNION ALL
  SELECT w.rid, w.model_id, w.tree_id,
    CASE WHEN v IS NULL OR isnan(v) THEN (CASE WHEN n.default_left THEN n.left_child ELSE n.right_child END)
         WHEN v <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk2 w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN (SELECT rid, f_living_space, f_rooms, f_floor, f_year_constructed FROM inp2) i ON i.rid = w.rid,
  LATERAL (SELECT CASE n.split_feature WHEN 'living_space' THEN i.f_living_space WHEN 'rooms' THEN i.f_rooms
                  WHEN 'floor' THEN i.f_floor WHEN 'year_constructed' THEN i.f_year_constructed END AS v)
  WHERE n.split_feature IS NOT NULL),
est AS (
  SELECT w.rid, exp(sum(n.leaf_value)) - 1 AS e FROM walk2 w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split_feature IS NULL GROUP BY w.rid)
SELECT i.scout_id, i.scraped_at, {r2('e')} AS predicted_rent,
       {r2('exp(ln(1 + e) - q) - 1')} AS interval_low, {r2('exp(ln(1 + e) + q) - 1')} AS interval_high,
       CASE WHEN i.living_space > 0 THEN {r2(r2('e') + ' / i.living_space')} END AS price_per_m2,
       (SELECT name FROM tree_models WHERE model_id = {P.SERVED_MODEL_ID}) AS model_name
FROM inp2 i JOIN est ON est.rid = i.rid, radius"""

DISTRICT_ERRORS_SQL = f"{_SERVED} {Q.segments_select('ev', 'district')}"

RESIDUAL_MOMENTS_SQL = f"""{_SERVED}
SELECT count(*) AS n, avg(actual - estimate) AS mean, stddev_pop(actual - estimate) AS std,
       min(actual - estimate) AS min, max(actual - estimate) AS max,
       quantile_cont(actual - estimate, 0.25) AS q25, quantile_cont(actual - estimate, 0.5) AS q50,
       quantile_cont(actual - estimate, 0.75) AS q75,
       skewness(actual - estimate) AS skewness, kurtosis(actual - estimate) AS kurtosis
FROM ev"""

LARGEST_ERRORS_SQL = f"""{_SERVED}
SELECT (row_number() OVER (ORDER BY abs(actual - estimate) DESC, scout_id, scraped_at))::INT AS rank,
       scout_id, scraped_at, actual, estimate, abs(actual - estimate) AS abs_error, living_space, rooms
FROM ev ORDER BY abs(actual - estimate) DESC, scout_id, scraped_at LIMIT 10"""

BANDED_ERRORS_SQL = f"""{_SERVED},
top AS (SELECT district FROM ev WHERE district IS NOT NULL GROUP BY district ORDER BY count(*) DESC, district LIMIT 10),
long AS (
  SELECT 'price' AS kind, {Q.bins_sql('actual', P.PRICE_EDGES, P.PRICE_LABELS)} AS seg, actual, estimate FROM ev
  UNION ALL
  SELECT 'area', {Q.bins_sql('living_space', P.AREA_EDGES, P.AREA_LABELS)}, actual, estimate FROM ev
  UNION ALL
  SELECT 'district', district, actual, estimate FROM ev WHERE district IN (SELECT district FROM top))
{Q.segments_select('long', 'seg', 'kind')}"""

UNSEEN_POSTCODE_ERRORS_SQL = f"""WITH {Q.BASE_CTES},
codes AS (SELECT postal_code, row_number() OVER (ORDER BY postal_code) AS pos
          FROM (SELECT DISTINCT postal_code FROM modelling WHERE postal_code IS NOT NULL)),
held AS (SELECT postal_code FROM codes WHERE (pos - 1) % 5 = 0),
labelled AS (SELECT m.*, postal_code IN (SELECT postal_code FROM held) AND postal_code IS NOT NULL AS is_test
             FROM modelling m),
base AS (SELECT quantile_cont(base_rent, 0.5) AS b FROM labelled WHERE NOT is_test),
test AS (SELECT l.*, base_rent AS actual, b AS estimate FROM labelled l, base WHERE is_test AND district IS NOT NULL),
top AS (SELECT district FROM test GROUP BY district ORDER BY count(*) DESC, district LIMIT 10),
seg AS ({Q.segments_select('(SELECT * FROM test WHERE district IN (SELECT district FROM top))', 'district')})
SELECT segment AS district, n, mean_actual, mae, median_ae, mean_error, std_error, (SELECT b FROM base) AS baseline
FROM seg"""
