"""DuckDB SQL fragments restating the jobs' rules, used to check them.

The fragments are common table expressions over the tables ``rental_offers``,
``quote_requests``, ``tree_models`` and ``tree_nodes``. Each job module
composes them into a statement that computes the same result as the job, so
a test can compare the two engines row by row.
"""

from __future__ import annotations

from rentforge import presets as P


def district_sql(path: str) -> str:
    tok = f"string_split({path}, '_')"
    n = f"len({tok})"
    half = f"({n} // 2)"
    return (f"CASE WHEN {path} IS NULL THEN NULL "
            f"WHEN {n} % 2 = 0 AND {tok}[1:{half}] = {tok}[{half} + 1:{n}] "
            f"THEN array_to_string({tok}[1:{half}], ' ') "
            f"ELSE array_to_string({tok}[1:{n} - 1], ' ') END")


def bins_sql(value: str, edges, labels) -> str:
    parts = [f"WHEN {value} > {lo} AND {value} <= {hi} THEN '{lab}'"
             for lo, hi, lab in zip(edges[:-1], edges[1:], labels)]
    return "CASE " + " ".join(parts) + " END"


def missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


MAPPED_COLUMNS = (
    "scout_id, state, district_path, {district} AS district, postal_code, living_space, "
    "no_rooms AS rooms, floor, year_constructed, has_kitchen, balcony AS has_balcony, "
    "garden AS has_garden, cellar, condition, interior_qual, heating_type, firing_types, "
    "base_rent, service_charge, total_rent, scraped_at, description"
).format(district=district_sql("district_path"))

MAPPED_CTE = f"mapped AS (SELECT {MAPPED_COLUMNS} FROM rental_offers WHERE state = '{P.DEFAULT_REGION}')"

CLEANED_CTE = f"""
tagged AS (
  SELECT *, CASE
    WHEN {missing_sql('base_rent')} THEN 1
    WHEN base_rent < 100 OR base_rent > 10000 THEN 2
    WHEN {missing_sql('living_space')} OR living_space < 10 OR living_space > 500 THEN 3
    WHEN {missing_sql('rooms')} OR rooms < 0.5 OR rooms > 20 THEN 4
    ELSE 0 END AS step
  FROM mapped),
survivors AS (SELECT * EXCLUDE (step) FROM tagged WHERE step = 0),
fences AS (
  SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (
    SELECT quantile_cont(base_rent, 0.25) AS q1, quantile_cont(base_rent, 0.75) AS q3 FROM survivors)),
capped AS (
  SELECT survivors.* REPLACE (
    CASE WHEN base_rent < lo THEN lo WHEN base_rent > hi THEN hi ELSE base_rent END AS base_rent)
  FROM survivors, fences),
cleaned AS (SELECT DISTINCT * FROM capped)"""


def features_select(src: str) -> str:
    """Engineered feature columns over ``src`` (mapped column names)."""
    age = ("CASE WHEN year_constructed IS NULL THEN NULL "
           "WHEN 2026 - year_constructed < 0 THEN 0.0 WHEN 2026 - year_constructed > 200 THEN 200.0 "
           "ELSE (2026 - year_constructed)::DOUBLE END")
    ratio = ("CASE WHEN rooms IS NULL OR living_space IS NULL THEN NULL "
             "WHEN living_space = 0 THEN (CASE WHEN rooms > 0 THEN 0.1 WHEN rooms < 0 THEN '-inf'::DOUBLE ELSE NULL END) "
             "WHEN rooms / living_space > 0.1 THEN 0.1 ELSE rooms / living_space END")
    amen = " + ".join(f"coalesce({c}, false)::INT" for c in P.AMENITY_COLS)
    inner = (f"SELECT *, {age} AS building_age, "
             f"CASE WHEN living_space > -1 THEN ln(1 + living_space) END AS log_size, "
             f"{ratio} AS rooms_per_m2, ({amen})::INT AS amenity_score FROM {src}")
    return (f"SELECT *, {bins_sql('building_age', P.AGE_EDGES, P.AGE_LABELS)} AS age_bin, "
            f"{bins_sql('living_space', P.SIZE_EDGES, P.SIZE_LABELS)} AS size_bin FROM ({inner})")


MODELLING_CTE = f"""
featured AS ({features_select('cleaned')}),
modelling AS (
  SELECT scout_id, scraped_at, living_space, rooms, floor::DOUBLE AS floor, year_constructed,
         building_age, log_size, rooms_per_m2, amenity_score, postal_code, district, heating_type,
         condition, age_bin, size_bin, base_rent
  FROM featured)"""

BASE_CTES = f"{MAPPED_CTE},{CLEANED_CTE},{MODELLING_CTE}"

EVALUATION_START_SQL = "TIMESTAMPTZ '2019-10-01 00:00:00+00'"


def tree_walk_ctes(inp: str, model_filter: str = "") -> str:
    """CTEs ``walk`` and ``scores(rid, model_id, raw_sum)`` scoring ``inp``.

    ``inp`` must hold ``rid`` and the double columns ``f_living_space``,
    ``f_rooms``, ``f_floor`` and ``f_year_constructed``. Needs ``WITH RECURSIVE``.
    """
    value = ("CASE n.split_feature WHEN 'living_space' THEN i.f_living_space WHEN 'rooms' THEN i.f_rooms "
             "WHEN 'floor' THEN i.f_floor WHEN 'year_constructed' THEN i.f_year_constructed END")
    where = f"WHERE {model_filter}" if model_filter else ""
    return f"""
roots AS (SELECT DISTINCT model_id, tree_id FROM tree_nodes {where}),
walk(rid, model_id, tree_id, node_id) AS (
  SELECT i.rid, r.model_id, r.tree_id, 0 FROM {inp} i CROSS JOIN roots r
  UNION ALL
  SELECT w.rid, w.model_id, w.tree_id,
    CASE WHEN {value} IS NULL OR isnan({value}) THEN
           (CASE WHEN n.default_left THEN n.left_child ELSE n.right_child END)
         WHEN {value} <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN {inp} i ON i.rid = w.rid
  WHERE n.split_feature IS NOT NULL),
scores AS (
  SELECT w.rid, w.model_id, sum(n.leaf_value) AS raw_sum
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split_feature IS NULL
  GROUP BY w.rid, w.model_id)"""


def served_ctes(rows: str, model_id: int = P.SERVED_MODEL_ID, name: str = "scored") -> str:
    """``name``: rows of ``rows`` with ``actual`` and the model's ``estimate`` (WITH RECURSIVE)."""
    inp = (f"inp AS (SELECT row_number() OVER () AS rid, *, living_space::DOUBLE AS f_living_space, "
           f"rooms::DOUBLE AS f_rooms, floor::DOUBLE AS f_floor, year_constructed::DOUBLE AS f_year_constructed "
           f"FROM {rows})")
    return (inp + "," + tree_walk_ctes("inp", f"model_id = {model_id}") +
            f""",
{name} AS (
  SELECT inp.* EXCLUDE (rid, f_living_space, f_rooms, f_floor, f_year_constructed),
         inp.base_rent AS actual,
         CASE WHEN m.expm1 THEN exp(s.raw_sum) - 1 ELSE s.raw_sum END AS estimate
  FROM inp JOIN scores s ON s.rid = inp.rid JOIN tree_models m ON m.model_id = s.model_id)""")


SPLIT_SCORED_CTES = f"""
ev AS (SELECT * FROM scored WHERE scraped_at >= {EVALUATION_START_SQL}),
cal AS (SELECT * FROM scored WHERE scraped_at < {EVALUATION_START_SQL})"""


def radius_cte(cal_rows: str) -> str:
    """``radius(n, alpha, level, q)``: conformal radius from the rows of ``cal_rows``."""
    return f"""
cal_scores AS (SELECT abs(ln(1 + actual) - ln(1 + estimate)) AS s FROM {cal_rows}),
cal_ranked AS (SELECT s, row_number() OVER (ORDER BY s) - 1 AS k FROM cal_scores),
cal_level AS (
  SELECT n, least(1.0, ceil((n + 1) * 0.9) / n) AS level FROM (SELECT count(*) AS n FROM cal_scores)),
cal_pos AS (SELECT n, level, level * (n - 1) AS p FROM cal_level),
radius AS (
  SELECT n, 0.1 AS alpha, level,
         (SELECT s FROM cal_ranked WHERE k = floor(p)) +
         (p - floor(p)) * ((SELECT s FROM cal_ranked WHERE k = least(floor(p) + 1, n - 1)) -
                           (SELECT s FROM cal_ranked WHERE k = floor(p))) AS q
  FROM cal_pos)"""


def metrics_select(src: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    return f"""
SELECT {g}count(*) AS n, avg(abs(actual - estimate)) AS mae,
  sqrt(avg((actual - estimate) * (actual - estimate))) AS rmse,
  CASE WHEN var_pop(actual) * count(*) > 0
       THEN 1 - sum((actual - estimate) * (actual - estimate)) / (var_pop(actual) * count(*))
       WHEN sum((actual - estimate) * (actual - estimate)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
  quantile_cont(abs(actual - estimate), 0.5) AS median_ae,
  100 * avg((abs(actual - estimate) <= 50)::DOUBLE) AS pct_within_50,
  100 * avg((abs(actual - estimate) <= 100)::DOUBLE) AS pct_within_100,
  100 * avg((abs(actual - estimate) <= 200)::DOUBLE) AS pct_within_200
FROM {src} {gb}"""


def segments_select(src: str, segment: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""
SELECT {g}{segment} AS segment, count(*) AS n, avg(actual) AS mean_actual,
  avg(abs(actual - estimate)) AS mae, quantile_cont(abs(actual - estimate), 0.5) AS median_ae,
  avg(actual - estimate) AS mean_error,
  CASE WHEN count(*) > 1 THEN stddev_samp(actual - estimate) END AS std_error
FROM {src} WHERE {segment} IS NOT NULL GROUP BY {g}{segment}"""
