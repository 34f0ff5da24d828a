"""Market jobs over the offers: a district rent index and repost detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.expressions import row_digest, utc_day
from rentforge.functions.quantiles import exact_quantiles
from rentforge.operators import cleaning
from rentforge.operators.evaluation import join_on_groups
from rentforge.plans import common as C
from rentforge.plans import sql_fragments as Q
from rentforge.sources.tables import OFFERS_SCHEMA


def district_rent_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median rent and rent per m2 per district and scrape snapshot of the cleaned metro offers.

    A snapshot is the UTC day of the scrape. ``change_per_m2`` is the change of
    the median rent per m2 against the district's previous snapshot (null for
    its first one). The window runs over the small per-district table.
    """
    cleaned = cleaning.cleaning_recipe(C.mapped_offers(spark, base_dir))
    rows = cleaned.where(F.col("district").isNotNull()).select(
        "district", utc_day("scraped_at").alias("snapshot"), F.col(P.TARGET).alias("rent"),
        (F.col(P.TARGET) / F.col("living_space")).alias("per_m2"))
    keys = ["district", "snapshot"]
    rent = exact_quantiles(rows, "rent", [0.5], keys, names=["median_rent"])
    per_m2 = exact_quantiles(rows, "per_m2", [0.5], keys, names=["median_rent_per_m2"]).drop("n")
    index = join_on_groups(rent, per_m2, keys)
    w = Window.partitionBy("district").orderBy("snapshot")
    return index.select("district", "snapshot", "n", "median_rent", "median_rent_per_m2",
                        (F.col("median_rent_per_m2") - F.lag("median_rent_per_m2").over(w)).alias("change_per_m2"))


def repost_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers reposted under a new id with identical content, linked to the original id.

    Content is every column except the id and the scrape time. Within each
    content, ids are ordered by their first scrape (ties by id); the first is
    the original, every later one a repost. Nulls compare equal.
    """
    offers = C.offers(spark, base_dir)
    content = [c for c in offers.columns if c not in ("scout_id", "scraped_at")]
    ids = (offers.groupBy(row_digest(offers, content).alias("content"), "scout_id", "district_path")
           .agg(F.min("scraped_at").alias("first_seen")))
    originals = ids.groupBy("content").agg(
        F.min(F.struct("first_seen", "scout_id")).alias("original"), F.count("*").alias("n_ids")).where("n_ids > 1")
    return (ids.join(originals, "content").where(F.col("scout_id") != F.col("original.scout_id"))
            .select("scout_id", F.col("original.scout_id").alias("original_scout_id"), "district_path", "first_seen",
                    "n_ids"))


def listing_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offer id: first and last scrape, number of scrapes and the asking-rent change between them.

    Among rows of one id scraped at the same time, the smallest non-null rent
    counts. One aggregation, combined on the map side before the shuffle.
    """
    offers = C.offers(spark, base_dir)
    rent = F.col(P.TARGET)
    tie = F.coalesce(rent, F.lit(float("inf")))
    agg = offers.groupBy("scout_id").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.countDistinct("scraped_at").alias("n_scrapes"),
        F.min_by(rent, F.struct(F.col("scraped_at"), tie)).alias("first_rent"),
        F.max_by(rent, F.struct(F.col("scraped_at"), -tie)).alias("last_rent"))
    return agg.withColumn("rent_change", F.col("last_rent") - F.col("first_rent"))


def district_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, continuing and withdrawn metro offers per district between consecutive snapshots.

    A snapshot is the UTC day of a scrape; snapshots are numbered over the whole
    table. An id is new in a snapshot when it was not seen in the previous one,
    continuing when it was, and withdrawn in a snapshot when it was seen in the
    previous one but not in this (counted under its previous district). The
    window runs per id, so each partition holds one offer's few scrapes.
    """
    mapped = C.mapped_offers(spark, base_dir)
    seen = mapped.select("scout_id", "district", utc_day("scraped_at").alias("snapshot")) \
        .groupBy("scout_id", "snapshot").agg(F.min("district").alias("district"))
    snaps = seen.select("snapshot").distinct().withColumn("k", F.row_number().over(Window.orderBy("snapshot")))
    ids = seen.join(F.broadcast(snaps), "snapshot")
    w = Window.partitionBy("scout_id").orderBy("k")
    flagged = ids.withColumns({"prev_k": F.lag("k").over(w), "next_k": F.lead("k").over(w)})
    present = flagged.groupBy("district", "k").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("prev_k").isNull() | (F.col("prev_k") != F.col("k") - 1)).alias("n_new"),
        F.count_if(F.col("prev_k") == F.col("k") - 1).alias("n_continuing"))
    last_k = snaps.agg(F.max("k")).first()[0] or 0
    gone = (flagged.where((F.col("k") < last_k) & (F.col("next_k").isNull() | (F.col("next_k") != F.col("k") + 1)))
            .groupBy("district", (F.col("k") + 1).alias("k")).agg(F.count(F.lit(1)).alias("n_withdrawn")))
    both = present.join(gone, ["district", "k"], "full_outer").join(F.broadcast(snaps), "k")
    return both.where(F.col("district").isNotNull()).select(
        "district", "snapshot", F.coalesce("n_offers", F.lit(0)).alias("n_offers"),
        F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("n_continuing", F.lit(0)).alias("n_continuing"),
        F.coalesce("n_withdrawn", F.lit(0)).alias("n_withdrawn"))


# ----- DuckDB statements computing the same results, used by the tests -----

DISTRICT_RENT_INDEX_SQL = f"""WITH {Q.MAPPED_CTE},{Q.CLEANED_CTE},
rows AS (SELECT district, (scraped_at AT TIME ZONE 'UTC')::DATE AS snapshot, base_rent AS rent,
                base_rent / living_space AS per_m2 FROM cleaned WHERE district IS NOT NULL),
idx AS (SELECT district, snapshot, count(*) AS n, quantile_cont(rent, 0.5) AS median_rent,
               quantile_cont(per_m2, 0.5) AS median_rent_per_m2 FROM rows GROUP BY ALL)
SELECT district, snapshot, n, median_rent, median_rent_per_m2,
       median_rent_per_m2 - lag(median_rent_per_m2) OVER (PARTITION BY district ORDER BY snapshot) AS change_per_m2
FROM idx"""

_CONTENT = ", ".join(f.name for f in OFFERS_SCHEMA.fields if f.name not in ("scout_id", "scraped_at"))

REPOSTS_SQL = f"""
WITH ids AS (SELECT {_CONTENT}, scout_id, min(scraped_at) AS first_seen FROM rental_offers
             GROUP BY {_CONTENT}, scout_id),
ranked AS (
  SELECT scout_id, district_path, first_seen,
         row_number() OVER (PARTITION BY {_CONTENT} ORDER BY first_seen, scout_id) AS rn,
         first(scout_id) OVER (PARTITION BY {_CONTENT} ORDER BY first_seen, scout_id) AS original_scout_id,
         count(*) OVER (PARTITION BY {_CONTENT}) AS n_ids
  FROM ids)
SELECT scout_id, original_scout_id, district_path, first_seen, n_ids FROM ranked WHERE rn > 1"""

LISTING_LIFETIMES_SQL = """
SELECT scout_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(DISTINCT scraped_at) AS n_scrapes,
       first(base_rent ORDER BY scraped_at, base_rent NULLS LAST) AS first_rent,
       first(base_rent ORDER BY scraped_at DESC, base_rent NULLS LAST) AS last_rent,
       first(base_rent ORDER BY scraped_at DESC, base_rent NULLS LAST)
         - first(base_rent ORDER BY scraped_at, base_rent NULLS LAST) AS rent_change
FROM rental_offers GROUP BY scout_id"""

DISTRICT_SUPPLY_SQL = f"""WITH {Q.MAPPED_CTE},
seen AS (SELECT scout_id, (scraped_at AT TIME ZONE 'UTC')::DATE AS snapshot, min(district) AS district
         FROM mapped GROUP BY ALL),
snaps AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS k FROM (SELECT DISTINCT snapshot FROM seen)),
ids AS (SELECT seen.*, k FROM seen JOIN snaps USING (snapshot)),
flagged AS (SELECT *, lag(k) OVER (PARTITION BY scout_id ORDER BY k) AS prev_k,
                   lead(k) OVER (PARTITION BY scout_id ORDER BY k) AS next_k FROM ids),
present AS (SELECT district, k, count(*) AS n_offers,
                   count_if(prev_k IS NULL OR prev_k <> k - 1) AS n_new, count_if(prev_k = k - 1) AS n_continuing
            FROM flagged GROUP BY ALL),
gone AS (SELECT district, k + 1 AS k, count(*) AS n_withdrawn FROM flagged
         WHERE k < (SELECT max(k) FROM snaps) AND (next_k IS NULL OR next_k <> k + 1) GROUP BY ALL),
both_sides AS (SELECT coalesce(p.district, g.district) AS district, coalesce(p.k, g.k) AS k,
                      coalesce(n_offers, 0) AS n_offers, coalesce(n_new, 0) AS n_new,
                      coalesce(n_continuing, 0) AS n_continuing, coalesce(n_withdrawn, 0) AS n_withdrawn
               FROM present p FULL OUTER JOIN gone g ON p.district = g.district AND p.k = g.k)
SELECT district, snapshot, n_offers, n_new, n_continuing, n_withdrawn
FROM both_sides JOIN snaps USING (k) WHERE district IS NOT NULL"""
