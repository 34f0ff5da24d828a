"""Drift jobs: Population Stability Index between training data and served requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentforge import presets as P
from rentforge.operators.drift import psi_report, stability
from rentforge.plans import common as C
from rentforge.plans import sql_fragments as Q


def drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of area, rooms and floor between the modelling rows and accepted requests."""
    rep = psi_report(C.modelling_rows(spark, base_dir), C.accepted_requests(spark, base_dir), P.DRIFT_FEATURES)
    return rep.select("feature", "n_expected", "n_actual", "psi", stability().alias("status"))


def psi_between_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of offer features between calibration (earlier) and evaluation (later) scrapes."""
    return psi_report(C.calibration_rows(spark, base_dir), C.evaluation_rows(spark, base_dir),
                      P.DRIFT_FEATURES + [P.TARGET])


# ----- DuckDB statements computing the same results, used by the tests -----

def _long_sql(src: str, features) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {f}::DOUBLE AS value FROM {src} WHERE {f} IS NOT NULL AND NOT isnan({f}::DOUBLE)"
        for f in features)


def psi_sql(expected: str, actual: str, features, with_status: bool) -> str:
    probs = ", ".join(str(i / P.PSI_BINS) for i in range(P.PSI_BINS + 1))
    status = (", CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.25 THEN 'MODERATE' ELSE 'SHIFTED' END AS status"
              if with_status else "")
    return f"""
ex AS ({_long_sql(expected, features)}),
ac AS ({_long_sql(actual, features)}),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [{probs}]))) AS e FROM ex GROUP BY feature),
inner_edges AS (SELECT feature, e[2:len(e) - 1] AS inner_e, len(e) AS k FROM edges),
grid AS (SELECT feature, k, unnest(range(0, greatest(k - 1, 1))) AS bin FROM inner_edges),
ex_b AS (SELECT x.feature, len(list_filter(i.inner_e, lambda t: t <= x.value)) AS bin
         FROM ex x JOIN inner_edges i USING (feature)),
ac_b AS (SELECT x.feature, len(list_filter(i.inner_e, lambda t: t <= x.value)) AS bin
         FROM ac x JOIN inner_edges i USING (feature)),
ex_n AS (SELECT feature, count(*) AS n FROM ex GROUP BY feature),
ac_n AS (SELECT feature, count(*) AS n FROM ac GROUP BY feature),
ex_c AS (SELECT feature, bin, count(*) AS c FROM ex_b GROUP BY ALL),
ac_c AS (SELECT feature, bin, count(*) AS c FROM ac_b GROUP BY ALL),
shares AS (
  SELECT g.feature, g.k, en.n AS n_expected, an.n AS n_actual,
         greatest(coalesce(ec.c, 0) / en.n, {P.PSI_FLOOR}) AS e_s, greatest(coalesce(acc.c, 0) / an.n, {P.PSI_FLOOR}) AS a_s
  FROM grid g JOIN ex_n en USING (feature) JOIN ac_n an USING (feature)
  LEFT JOIN ex_c ec ON ec.feature = g.feature AND ec.bin = g.bin
  LEFT JOIN ac_c acc ON acc.feature = g.feature AND acc.bin = g.bin),
psi AS (
  SELECT feature, any_value(n_expected) AS n_expected, any_value(n_actual) AS n_actual,
         CASE WHEN any_value(k) <= 2 THEN 0.0 ELSE sum((a_s - e_s) * ln(a_s / e_s)) END AS psi
  FROM shares GROUP BY feature)
SELECT feature, n_expected, n_actual, psi{status} FROM psi"""


ACCEPTED_CTES = """
acc_raw AS (SELECT * FROM quote_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
accepted AS (
  SELECT * FROM acc_raw
  WHERE NOT (living_space IS NULL OR isnan(living_space) OR living_space < 10 OR living_space > 500)
    AND NOT (rooms IS NULL OR isnan(rooms) OR rooms < 0.5 OR rooms > 20)
    AND NOT (floor IS NOT NULL AND (floor < 0 OR floor > 50))
    AND NOT (year_constructed IS NOT NULL AND (year_constructed < 1800 OR year_constructed > 2030)))"""

REQUEST_DRIFT_SQL = f"WITH {Q.BASE_CTES}, {ACCEPTED_CTES}, {psi_sql('modelling', 'accepted', P.DRIFT_FEATURES, True)}"

SNAPSHOT_DRIFT_SQL = (
    f"WITH {Q.BASE_CTES}, "
    f"cal AS (SELECT * FROM modelling WHERE scraped_at < {Q.EVALUATION_START_SQL}), "
    f"ev AS (SELECT * FROM modelling WHERE scraped_at >= {Q.EVALUATION_START_SQL}), "
    f"{psi_sql('cal', 'ev', P.DRIFT_FEATURES + [P.TARGET], False)}")


def weekly_psi_sql(features) -> str:
    """PSI of accepted requests per event-time week (Monday start, UTC) and feature."""
    probs = ", ".join(str(i / P.PSI_BINS) for i in range(P.PSI_BINS + 1))
    actual = " UNION ALL ".join(
        f"SELECT date_trunc('week', ts AT TIME ZONE 'UTC') AS week, '{f}' AS feature, {f}::DOUBLE AS value "
        f"FROM accepted WHERE {f} IS NOT NULL AND NOT isnan({f}::DOUBLE)" for f in features)
    return f"""WITH {Q.BASE_CTES}, {ACCEPTED_CTES},
ex AS ({_long_sql('modelling', features)}),
ac AS ({actual}),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [{probs}]))) AS e FROM ex GROUP BY feature),
inner_edges AS (SELECT feature, e[2:len(e) - 1] AS inner_e, len(e) AS k FROM edges),
grid AS (SELECT feature, k, unnest(range(0, greatest(k - 1, 1))) AS bin FROM inner_edges),
ex_b AS (SELECT x.feature, len(list_filter(i.inner_e, lambda t: t <= x.value)) AS bin
         FROM ex x JOIN inner_edges i USING (feature)),
ac_b AS (SELECT x.week, x.feature, len(list_filter(i.inner_e, lambda t: t <= x.value)) AS bin
         FROM ac x JOIN inner_edges i USING (feature)),
ex_n AS (SELECT feature, count(*) AS n FROM ex GROUP BY feature),
ac_n AS (SELECT week, feature, count(*) AS n FROM ac GROUP BY ALL),
ex_c AS (SELECT feature, bin, count(*) AS c FROM ex_b GROUP BY ALL),
ac_c AS (SELECT week, feature, bin, count(*) AS c FROM ac_b GROUP BY ALL),
shares AS (
  SELECT an.week, g.feature, g.k, an.n AS n_actual,
         greatest(coalesce(ec.c, 0) / en.n, {P.PSI_FLOOR}) AS e_s, greatest(coalesce(acc.c, 0) / an.n, {P.PSI_FLOOR}) AS a_s
  FROM ac_n an JOIN grid g USING (feature) JOIN ex_n en USING (feature)
  LEFT JOIN ex_c ec ON ec.feature = g.feature AND ec.bin = g.bin
  LEFT JOIN ac_c acc ON acc.week = an.week AND acc.feature = g.feature AND acc.bin = g.bin),
psi AS (
  SELECT week, feature, any_value(n_actual) AS n_actual,
         CASE WHEN any_value(k) <= 2 THEN 0.0 ELSE sum((a_s - e_s) * ln(a_s / e_s)) END AS psi
  FROM shares GROUP BY week, feature)
SELECT week::TIMESTAMPTZ AS week_start, feature, n_actual, psi,
       CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.25 THEN 'MODERATE' ELSE 'SHIFTED' END AS status
FROM psi"""


WEEKLY_REQUEST_DRIFT_SQL = weekly_psi_sql(P.DRIFT_FEATURES)
