"""Data preparation jobs: mapping, checks, cleaning and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import approx_quantiles
from rentforge.operators import cleaning, mapping, quality
from rentforge.operators.preprocess import category_vocabulary as vocabulary
from rentforge.plans import common as C
from rentforge.plans import sql_fragments as Q
from rentforge.session import scratch_path
from rentforge.sources import sinks, tables

IDS = list(P.IDENTITY)


def region_filter(spark: SparkSession, base_dir: str, region: str = P.DEFAULT_REGION) -> DataFrame:
    """Offers of one region, all columns unchanged."""
    return mapping.region_filter(C.offers(spark, base_dir), region)


def district_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct location path with its derived district and row count."""
    return mapping.district_counts(C.offers(spark, base_dir))


def schema_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro offers under the system's column names, with the district added."""
    return C.mapped_offers(spark, base_dir)


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns present or absent in the mapped offers and the request log."""
    offers = C.mapped_offers(spark, base_dir)
    requests = tables.read_requests(spark, base_dir)
    required = {"rental_offers": P.REQUIRED_COLUMNS + [P.TARGET], "quote_requests": P.REQUIRED_COLUMNS}
    return quality.schema_check(spark, {"rental_offers": offers, "quote_requests": requests}, required)


def missing_profile(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Share of missing values per mapped column, flagged above the threshold."""
    return quality.missing_profile(C.mapped_offers(spark, base_dir), threshold)


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated rows over whole rows and over listing content (no id, no scrape time)."""
    offers = C.offers(spark, base_dir)
    content = [c for c in offers.columns if c not in ("scout_id", "scraped_at")]
    return quality.duplicate_count(offers, {"whole_row": offers.columns, "content": content})


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values below and above the allowed bounds of the main numeric columns."""
    return quality.range_violations(C.mapped_offers(spark, base_dir), P.VALUE_RANGES)


def target_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the rent before cleaning."""
    return quality.target_profile(C.mapped_offers(spark, base_dir), P.TARGET)


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard data checks of the metro offers with a verdict row."""
    return quality.validation_report(C.mapped_offers(spark, base_dir), P.TARGET)


def request_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each request id with the failed rules as reasons."""
    return quality.request_contract(tables.read_requests(spark, base_dir))


def impute_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns filled by median, by mean, or incomplete rows dropped; one block per mode."""
    mapped = C.mapped_offers(spark, base_dir)
    cols = P.IMPUTE_NUMERIC
    parts = []
    for mode in ("median", "mean", "drop"):
        out = cleaning.impute_numeric(mapped, cols, mode)
        parts.append(out.select(F.lit(mode).alias("mode"), *IDS, *[F.col(c).cast("double") for c in cols]))
    return _union(parts)


def impute_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text categories filled by the most frequent value or by ``'unknown'``."""
    mapped = C.mapped_offers(spark, base_dir)
    cols = P.IMPUTE_CATEGORICAL
    parts = []
    for mode in ("mode", "unknown"):
        out = cleaning.impute_categorical(mapped, cols, mode)
        parts.append(out.select(F.lit(mode).alias("mode"), *IDS, *cols))
    return _union(parts)


def deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated scrapes reduced to the first, the latest, or dropped when seen twice."""
    return cleaning.deduplicate_all_modes(C.offers(spark, base_dir), ["scout_id"], "scraped_at")


def _outlier_job(spark: SparkSession, base_dir: str, method: str) -> DataFrame:
    mapped = C.mapped_offers(spark, base_dir)
    parts = []
    for action in ("cap", "remove"):
        out, lower, upper = cleaning.handle_outliers(mapped, P.TARGET, method, P.OUTLIER_FACTOR, action)
        parts.append(out.select(F.lit(action).alias("mode"), *IDS, P.TARGET,
                                F.lit(lower).cast("double").alias("lower"),
                                F.lit(upper).cast("double").alias("upper")))
    return _union(parts)


def outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent capped into, or rows outside removed from, 3 x IQR fences."""
    return _outlier_job(spark, base_dir, "iqr")


def outliers_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent capped into, or rows outside removed from, mean +/- 3 sample std."""
    return _outlier_job(spark, base_dir, "zscore")


def enforce_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Living space kept inside [10, 500] by removing, clipping or blanking values."""
    mapped = C.mapped_offers(spark, base_dir)
    lo, hi = P.CLEAN_AREA_RANGE
    parts = []
    for mode in ("remove", "cap", "nan"):
        out = cleaning.enforce_range(mapped, "living_space", lo, hi, mode)
        parts.append(out.select(F.lit(mode).alias("mode"), *IDS, "living_space"))
    return _union(parts)


def cleaning_recipe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped metro offers after the standard cleaning."""
    return cleaning.cleaning_recipe(C.mapped_offers(spark, base_dir))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed or changed by each cleaning step."""
    _, audit = cleaning.cleaning_recipe(C.mapped_offers(spark, base_dir), with_audit=True)
    return audit


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, size, density and amenity features of the mapped offers."""
    feats = mapping.engineer_features(C.mapped_offers(spark, base_dir))
    return feats.select(*IDS, "building_age", "age_bin", "size_bin", "log_size", "rooms_per_m2", "amenity_score")


def select_features(spark: SparkSession, base_dir: str, lists: dict | None = None) -> DataFrame:
    """The configured model features of the cleaned metro offers; absent ones are skipped."""
    cleaned = cleaning.cleaning_recipe(C.mapped_offers(spark, base_dir))
    return mapping.select_features(mapping.engineer_features(cleaned), lists)[0]


def import_offers_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load the portal's CSV export into a typed offers table and return it.

    Writes ``offers`` and, for records that don't fit the declared columns, their
    text in ``broken_records`` below ``out_dir``. Repeated records are kept.
    """
    out_dir = out_dir or scratch_path(spark, "imported-offers")
    parsed_path = scratch_path(spark, "parsed-offers")
    # Parsed once for both tables.
    tables.read_offers_csv(spark, csv_path).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    broken = F.col(tables.BROKEN_RECORD)
    sinks.write_table(parsed.where(broken.isNull()).drop(tables.BROKEN_RECORD), f"{out_dir}/offers")
    sinks.write_table(parsed.where(broken.isNotNull()).select(broken), f"{out_dir}/broken_records")
    return spark.read.schema(tables.OFFERS_SCHEMA).parquet(f"{out_dir}/offers")


def prepare_modelling_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, clean and engineer the metro offers; write the modelling table.

    Writes ``modelling_table``, ``validation_report`` and ``cleaning_audit`` as
    Parquet below ``out_dir`` (by default a fresh folder in the shared
    checkpoint folder) and returns the table as read back.
    """
    own_folder = out_dir is None
    out_dir = out_dir or scratch_path(spark, "modelling")
    # The checks, the audit and the cleaning each pass over the metro rows;
    # keep them (memory, spilling to disk) for the length of the job.
    mapped = C.mapped_offers(spark, base_dir).persist()
    report = quality.validation_report(mapped, P.TARGET)
    cleaned, audit = cleaning.cleaning_recipe(mapped, with_audit=True)
    feats = mapping.engineer_features(cleaned)
    table = feats.select(*[F.col(c).cast("double").alias(c) if c == "floor" else F.col(c)
                           for c in P.MODELLING_COLUMNS])
    sinks.write_table(table, f"{out_dir}/modelling_table")
    sinks.write_table(report, f"{out_dir}/validation_report")
    sinks.write_table(audit, f"{out_dir}/cleaning_audit")
    mapped.unpersist()
    written = spark.read.parquet(f"{out_dir}/modelling_table")
    if own_folder:  # a folder named by the caller may be written again
        C.remember_modelling_rows(spark, base_dir, written)
    return written


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories seen in the modelling rows per categorical feature, numbered in code-point order."""
    return vocabulary(C.modelling_rows(spark, base_dir), P.CATEGORICAL_FEATURES)


def approx_outlier_fences(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Rent fences from one-pass approximate quartiles, per state and overall."""
    offers = C.offers(spark, base_dir)
    long = offers.select(F.inline(F.array(
        F.struct(F.col("state").alias("state"), F.col(P.TARGET).alias("v")),
        F.struct(F.lit("ALL").alias("state"), F.col(P.TARGET).alias("v")))))
    q = approx_quantiles(long, "v", [0.25, 0.75], ["state"], accuracy, names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("state", "n", "q1", "q3", (F.col("q1") - P.OUTLIER_FACTOR * iqr).alias("lower"),
                    (F.col("q3") + P.OUTLIER_FACTOR * iqr).alias("upper"))


def approx_segment_medians(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median rent and rent per m2 per district and postal code."""
    mapped = C.mapped_offers(spark, base_dir)
    rent = F.col(P.TARGET)
    area = F.col("living_space")
    per_m2 = F.when(rent.isNotNull() & area.isNotNull() & (area > 0), rent / area)
    long = mapped.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("string").alias("segment"),
                 rent.alias("rent"), per_m2.alias("per_m2"))
        for kind in ("district", "postal_code")]))).where(F.col("segment").isNotNull())
    clean_rent = F.when(~X.is_missing(F.col("rent")), F.col("rent"))
    clean_m2 = F.when(~X.is_missing(F.col("per_m2")), F.col("per_m2"))
    return long.groupBy("kind", "segment").agg(
        F.count(clean_rent).alias("n"),
        F.percentile_approx(clean_rent, 0.5, accuracy).alias("median_rent"),
        F.percentile_approx(clean_m2, 0.5, accuracy).alias("median_rent_per_m2"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- DuckDB statements computing the same results, used by the tests -----


_MAPPED_NAMES = ["scout_id", "state", "district_path", "district", "postal_code", "living_space", "rooms",
                 "floor", "year_constructed", "has_kitchen", "has_balcony", "has_garden", "cellar", "condition",
                 "interior_qual", "heating_type", "firing_types", "base_rent", "service_charge", "total_rent",
                 "scraped_at", "description"]
_DOUBLES = {"living_space", "rooms", "base_rent", "service_charge", "total_rent"}

METRO_OFFERS_SQL = f"SELECT * FROM rental_offers WHERE state = '{P.DEFAULT_REGION}'"

DISTRICT_COUNTS_SQL = (f"SELECT district_path, {Q.district_sql('district_path')} AS district, count(*) AS n "
                       f"FROM rental_offers GROUP BY district_path")

MAPPED_OFFERS_SQL = f"WITH {Q.MAPPED_CTE} SELECT * FROM mapped"

MISSING_SHARES_SQL = f"WITH {Q.MAPPED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(({Q.missing_sql(c) if c in _DOUBLES else c + ' IS NULL'})::DOUBLE) AS null_share, "
    f"avg(({Q.missing_sql(c) if c in _DOUBLES else c + ' IS NULL'})::DOUBLE) > 0.5 AS flagged FROM mapped"
    for c in _MAPPED_NAMES)

DUPLICATE_COUNTS_SQL = """
SELECT 'whole_row' AS key_set, n_rows, n_rows - n_distinct AS duplicates, (n_rows - n_distinct) / n_rows AS share
FROM (SELECT (SELECT count(*) FROM rental_offers) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_offers)) AS n_distinct)
UNION ALL
SELECT 'content', n_rows, n_rows - n_distinct, (n_rows - n_distinct) / n_rows
FROM (SELECT (SELECT count(*) FROM rental_offers) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (scout_id, scraped_at) FROM rental_offers)) AS n_distinct)
"""

RANGE_VIOLATION_COUNTS_SQL = f"WITH {Q.MAPPED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {lo}::DOUBLE AS min_val, {hi}::DOUBLE AS max_val, "
    f"count_if({c} < {lo}) AS n_below, count_if({c} > {hi}) AS n_above, "
    f"count_if({c} < {lo}) + count_if({c} > {hi}) AS n_violations FROM mapped"
    for c, lo, hi in P.VALUE_RANGES)

TARGET_SUMMARY_SQL = f"""WITH {Q.MAPPED_CTE}
SELECT count(base_rent) AS count, count_if(base_rent IS NULL) AS missing, min(base_rent) AS min,
       max(base_rent) AS max, avg(base_rent) AS mean, quantile_cont(base_rent, 0.5) AS median,
       stddev_samp(base_rent) AS std, count_if(base_rent < 0) AS n_negative, count_if(base_rent = 0) AS n_zero
FROM mapped"""

REQUEST_VERDICTS_SQL = """
WITH r AS (SELECT * FROM quote_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
v AS (
  SELECT request_id, list_filter([
    CASE WHEN living_space IS NULL OR isnan(living_space) OR living_space < 10 OR living_space > 500
         THEN 'living_space' END,
    CASE WHEN rooms IS NULL OR isnan(rooms) OR rooms < 0.5 OR rooms > 20 THEN 'rooms' END,
    CASE WHEN floor IS NOT NULL AND (floor < 0 OR floor > 50) THEN 'floor' END,
    CASE WHEN year_constructed IS NOT NULL AND (year_constructed < 1800 OR year_constructed > 2030)
         THEN 'year_constructed' END], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT request_id, len(reasons) = 0 AS accepted, reasons FROM v"""


def _fill(c: str, value: str) -> str:
    return f"CASE WHEN {Q.missing_sql(c)} THEN {value} ELSE {c}::DOUBLE END"


_NUM = P.IMPUTE_NUMERIC
NUMERIC_FILLS_SQL = f"""WITH {Q.MAPPED_CTE},
med AS (SELECT {', '.join(f'quantile_cont({c}, 0.5) FILTER (WHERE NOT {Q.missing_sql(c)}) AS {c}' for c in _NUM)} FROM mapped),
mea AS (SELECT {', '.join(f'avg({c}) FILTER (WHERE NOT {Q.missing_sql(c)}) AS {c}' for c in _NUM)} FROM mapped)
SELECT 'median' AS mode, scout_id, scraped_at, {', '.join(f"{_fill('mapped.' + c, 'med.' + c)} AS {c}" for c in _NUM)}
FROM mapped, med
UNION ALL
SELECT 'mean', scout_id, scraped_at, {', '.join(f"{_fill('mapped.' + c, 'mea.' + c)}" for c in _NUM)}
FROM mapped, mea
UNION ALL
SELECT 'drop', scout_id, scraped_at, {', '.join(f'{c}::DOUBLE' for c in _NUM)}
FROM mapped WHERE {' AND '.join(f'NOT {Q.missing_sql(c)}' for c in _NUM)}"""

_CAT = P.IMPUTE_CATEGORICAL
CATEGORY_FILLS_SQL = f"""WITH {Q.MAPPED_CTE},
modes AS (SELECT {', '.join(f"(SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM mapped WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS {c}" for c in _CAT)})
SELECT 'mode' AS mode, scout_id, scraped_at, {', '.join(f'coalesce(mapped.{c}, modes.{c}) AS {c}' for c in _CAT)}
FROM mapped, modes
UNION ALL
SELECT 'unknown', scout_id, scraped_at, {', '.join(f"coalesce({c}, 'unknown')" for c in _CAT)} FROM mapped"""

FIRST_LAST_SINGLE_SCRAPES_SQL = """
(SELECT 'first' AS mode, * FROM rental_offers
 QUALIFY row_number() OVER (PARTITION BY scout_id ORDER BY scraped_at) = 1)
UNION ALL
(SELECT 'last' AS mode, * FROM rental_offers
 QUALIFY row_number() OVER (PARTITION BY scout_id ORDER BY scraped_at DESC) = 1)
UNION ALL
(SELECT 'none' AS mode, * FROM rental_offers QUALIFY count(*) OVER (PARTITION BY scout_id) = 1)"""


def _fence_sql(fences: str) -> str:
    return f"""WITH {Q.MAPPED_CTE},
f AS ({fences}),
outside AS (SELECT count(*) > 0 AS has FROM mapped, f WHERE base_rent < lo OR base_rent > hi)
SELECT 'cap' AS mode, scout_id, scraped_at,
       CASE WHEN base_rent < lo THEN lo WHEN base_rent > hi THEN hi ELSE base_rent END AS base_rent,
       lo AS lower, hi AS upper
FROM mapped, f
UNION ALL
SELECT 'remove', scout_id, scraped_at, base_rent, lo, hi FROM mapped, f, outside
WHERE NOT has OR (base_rent IS NOT NULL AND base_rent >= lo AND base_rent <= hi)"""


IQR_FENCED_RENTS_SQL = _fence_sql(
    "SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM "
    "(SELECT quantile_cont(base_rent, 0.25) AS q1, quantile_cont(base_rent, 0.75) AS q3 FROM mapped)")

ZSCORE_FENCED_RENTS_SQL = _fence_sql(
    "SELECT m - 3 * s AS lo, m + 3 * s AS hi FROM (SELECT avg(base_rent) AS m, stddev_samp(base_rent) AS s FROM mapped)")

AREA_RANGE_SQL = f"""WITH {Q.MAPPED_CTE}
SELECT 'remove' AS mode, scout_id, scraped_at, living_space FROM mapped
WHERE living_space >= 10 AND living_space <= 500
UNION ALL
SELECT 'cap', scout_id, scraped_at,
       CASE WHEN living_space < 10 THEN 10.0 WHEN living_space > 500 THEN 500.0 ELSE living_space END FROM mapped
UNION ALL
SELECT 'nan', scout_id, scraped_at,
       CASE WHEN living_space >= 10 AND living_space <= 500 THEN living_space END FROM mapped"""

CLEANED_OFFERS_SQL = f"WITH {Q.MAPPED_CTE},{Q.CLEANED_CTE} SELECT * FROM cleaned"

CLEANING_STEP_COUNTS_SQL = f"""WITH {Q.MAPPED_CTE},{Q.CLEANED_CTE},
c AS (SELECT
  count(*) AS t, count_if(step = 1) AS r1, count_if(step = 2) AS r2, count_if(step = 3) AS r3,
  count_if(step = 4) AS r4,
  (SELECT count(*) FROM survivors, fences WHERE base_rent < lo OR base_rent > hi) AS r5,
  (SELECT count(*) FROM capped) - (SELECT count(*) FROM cleaned) AS r6
  FROM tagged),
steps AS (
  SELECT 1 AS step_no, 'missing_target' AS step, t AS rows_before, r1 AS rows_affected FROM c
  UNION ALL SELECT 2, 'range_base_rent', t - r1, r2 FROM c
  UNION ALL SELECT 3, 'range_living_space', t - r1 - r2, r3 FROM c
  UNION ALL SELECT 4, 'range_rooms', t - r1 - r2 - r3, r4 FROM c
  UNION ALL SELECT 5, 'cap_base_rent', t - r1 - r2 - r3 - r4, r5 FROM c
  UNION ALL SELECT 6, 'duplicates', t - r1 - r2 - r3 - r4, r6 FROM c)
SELECT step_no::INT AS step_no, step, rows_before, rows_affected FROM steps WHERE rows_affected > 0"""

OFFER_FEATURES_SQL = f"""WITH {Q.MAPPED_CTE}, f AS ({Q.features_select('mapped')})
SELECT scout_id, scraped_at, building_age, age_bin, size_bin, log_size, rooms_per_m2, amenity_score FROM f"""

MODELLING_TABLE_SQL = f"WITH {Q.BASE_CTES} SELECT * FROM modelling"

CATEGORY_COUNTS_SQL = f"""WITH {Q.BASE_CTES},
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c}::VARCHAR AS category FROM modelling" for c in P.CATEGORICAL_FEATURES)}),
counted AS (SELECT feature, category, count(*) AS n FROM long WHERE category IS NOT NULL GROUP BY ALL)
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category))::INT AS position, n
FROM counted"""

_STAT_SQL = {"count": "count(base_rent)", "missing": "count_if(base_rent IS NULL)", "min": "min(base_rent)",
             "max": "max(base_rent)", "mean": "avg(base_rent)", "median": "quantile_cont(base_rent, 0.5)",
             "std": "stddev_samp(base_rent)", "n_negative": "count_if(base_rent < 0)",
             "n_zero": "count_if(base_rent = 0)"}

VALIDATION_REPORT_SQL = f"""WITH {Q.MAPPED_CTE},
shares AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, avg(({Q.missing_sql(c) if c in _DOUBLES else c + ' IS NULL'})::DOUBLE) AS share FROM mapped"
    for c in _MAPPED_NAMES)}),
dup AS (SELECT (SELECT count(*) FROM mapped) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mapped)) AS d),
checks AS (
  SELECT 'missing_share' AS "check", column_name, share AS value, true AS issue FROM shares WHERE share > 0.5
  UNION ALL SELECT 'duplicates', NULL, d::DOUBLE, d > 0 FROM dup
  {' '.join(f"UNION ALL SELECT 'target_{k}', 'base_rent', ({v})::DOUBLE, "
            f"{'(' + v + ') > 0' if k in ('n_negative', 'n_zero') else 'false'} FROM mapped" for k, v in _STAT_SQL.items())})
SELECT * FROM checks
UNION ALL SELECT 'valid', NULL, CASE WHEN bool_or(issue) THEN 0.0 ELSE 1.0 END, false FROM checks"""
