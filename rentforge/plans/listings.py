"""Jobs that judge single offers and requests: comparable offers and mispriced ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions.quantiles import exact_quantiles
from rentforge.operators.intervals import with_interval
from rentforge.plans import common as C
from rentforge.plans import monitoring as M
from rentforge.plans import serving as S
from rentforge.plans import sql_fragments as Q


def latest_scrape(rows: DataFrame, ties: Sequence[str]) -> DataFrame:
    """One row per offer id: the latest scrape, then the smallest values of ``ties``, nulls last.

    Returns the id, the scrape time and the columns of ``ties``.
    """
    order = [(-F.unix_micros("scraped_at")).alias("age")]
    for c in ties:
        order += [F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c)]
    latest = rows.groupBy("scout_id").agg(F.min(F.struct(*order)).alias("last"))
    return latest.select("scout_id", F.timestamp_micros(-F.col("last.age")).alias("scraped_at"),
                         *[F.col("last")[c].alias(c) for c in ties])


def nearest_offers(requests: DataFrame, offers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` offers of each request's postal code that are closest in size.

    Closeness is the difference in living space, then in rooms; ties go to the
    latest scrape, then to the smallest id. Requests and offers of equal size
    behave alike, so each size of a postal code is matched once, and only with
    the sizes that can hold one of its ``k`` nearest offers: those are found among
    the ``k`` living spaces below and above, whatever the postal code offers in all.
    """
    size = ["code", "living_space", "rooms"]
    code = F.trim("postal_code").alias("code")
    wanted = requests.select("request_id", code, "living_space", "rooms").where(F.col("code").isNotNull())
    newest = Window.partitionBy(*size).orderBy(F.col("scraped_at").desc(), "scout_id")
    shortlist = (offers.select(code, "living_space", "rooms", "scout_id", "base_rent", "scraped_at")
                 .withColumn("place", F.row_number().over(newest)).where(F.col("place") <= k).drop("place"))
    sizes = wanted.select(*size).distinct()
    near = sizes.join(_spaces_around(sizes, shortlist, k), ["code", "living_space"]).withColumn(
        "around", F.sort_array(F.transform("around", lambda o: F.struct(
            F.struct(F.abs(o["space"] - F.col("living_space")).alias("space"),
                     F.abs(o["rooms"] - F.col("rooms")).alias("rooms")).alias("away"), o["n"], o["space"], o["rooms"]))))
    # The distance within which there are k offers, or all of them.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.get("around", F.lit(0))["away"].alias("away"))
    near = near.withColumn("reach", F.aggregate("around", start, lambda r, o: F.when(
        r["n"] < k, F.struct((r["n"] + o["n"]).alias("n"), o["away"].alias("away"))).otherwise(r))["away"])
    near = near.select(*size, F.explode(F.filter("around", lambda o: o["away"] <= F.col("reach"))).alias("o")).select(
        *size, F.col("o.space").alias("space"), F.col("o.rooms").alias("near_rooms"))
    found = shortlist.select("code", F.col("living_space").alias("space"), F.col("rooms").alias("offer_rooms"),
                             "scout_id", "base_rent", "scraped_at")
    closest = Window.partitionBy(*size).orderBy(
        F.abs(F.col("space") - F.col("living_space")), F.abs(F.col("offer_rooms") - F.col("rooms")),
        F.col("scraped_at").desc(), "scout_id")
    ranked = (near.join(found, ["code", "space"]).where(F.col("near_rooms").eqNullSafe(F.col("offer_rooms")))
              .withColumn("rank", F.row_number().over(closest)))
    return wanted.join(ranked.where(F.col("rank") <= k), size).select(
        "request_id", "rank", "scout_id", F.col("space").alias("living_space"), F.col("offer_rooms").alias("rooms"),
        "base_rent", "scraped_at")


def _spaces_around(sizes: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """For each living space of ``sizes``, the sizes on offer with the ``k`` living spaces below and above it."""
    kinds = (offers.where("living_space IS NOT NULL").groupBy("code", "living_space", "rooms").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("code", "living_space")
             .agg(F.collect_list(F.struct(F.col("living_space").alias("space"), "rooms", "n")).alias("kinds")))
    # An empty place below all others serves the requests for less than the smallest offer.
    lowest = kinds.select("code", F.lit(None).cast("double").alias("living_space"), F.slice("kinds", 1, 0).alias("kinds")).distinct()
    by_space = Window.partitionBy("code").orderBy("living_space")
    offered = kinds.unionByName(lowest).select("code", "living_space", F.lit(False).alias("asked"), F.flatten(
        F.collect_list("kinds").over(by_space.rowsBetween(1 - k, k))).alias("around"))
    asked = sizes.where("living_space IS NOT NULL").select("code", "living_space", F.lit(True).alias("asked")).distinct()
    upwards = Window.partitionBy("code").orderBy("living_space", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (offered.unionByName(asked, allowMissingColumns=True)
            .withColumn("around", F.last("around", ignorenulls=True).over(upwards)).where("asked").drop("asked"))


def comparable_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five offers closest in size for each accepted request, to check its estimate against."""
    offers = latest_scrape(C.modelling_rows(spark, base_dir), [P.TARGET, "living_space", "rooms", "postal_code"])
    return nearest_offers(C.accepted_requests(spark, base_dir), offers)


def find_mispriced_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest offers whose asking rent lies outside the interval of their estimate.

    Each offer is judged once, by its latest scrape. The median rent per m2 of
    all such offers in its postal code shows the local level.
    """
    offers = latest_scrape(C.evaluation_scores(spark, base_dir), [P.TARGET, "living_space", "postal_code", "estimate"])
    judged = with_interval(offers, C.served_radius(spark, base_dir)).withColumns({
        "rent_per_m2": F.col(P.TARGET) / F.col("living_space"),
        "verdict": F.when(F.col(P.TARGET) > F.col("interval_high"), "overpriced")
                    .when(F.col(P.TARGET) < F.col("interval_low"), "underpriced")})
    level = exact_quantiles(judged.where(F.col("postal_code").isNotNull()), "rent_per_m2", [0.5], ["postal_code"],
                            names=["local_rent_per_m2"]).drop("n")
    return judged.where(F.col("verdict").isNotNull()).join(level, "postal_code", "left").select(
        "scout_id", "scraped_at", "verdict", P.TARGET, "estimate", "interval_low", "interval_high",
        (F.col(P.TARGET) / F.col("estimate") - 1).alias("gap"), "rent_per_m2", "local_rent_per_m2")


# ----- DuckDB statements computing the same results, used by the tests -----

COMPARABLE_OFFERS_SQL = f"""WITH {Q.BASE_CTES}, {M.ACCEPTED_CTES},
latest AS (SELECT * FROM modelling QUALIFY row_number() OVER (PARTITION BY scout_id
             ORDER BY scraped_at DESC, base_rent, living_space, rooms, postal_code NULLS LAST) = 1)
SELECT a.request_id, (row_number() OVER closest)::INT AS rank, o.scout_id, o.living_space, o.rooms, o.base_rent, o.scraped_at
FROM accepted a JOIN latest o ON trim(a.postal_code) = trim(o.postal_code)
WINDOW closest AS (PARTITION BY a.request_id ORDER BY abs(o.living_space - a.living_space), abs(o.rooms - a.rooms),
                   o.scraped_at DESC, o.scout_id)
QUALIFY row_number() OVER closest <= 5"""

MISPRICED_OFFERS_SQL = f"""{S.SCORED_INTERVALS_SQL},
latest AS (SELECT *, base_rent / living_space AS rent_per_m2 FROM iv QUALIFY row_number() OVER (PARTITION BY scout_id
             ORDER BY scraped_at DESC, base_rent, living_space, postal_code NULLS LAST, estimate) = 1),
level AS (SELECT postal_code, quantile_cont(rent_per_m2, 0.5) AS local_rent_per_m2 FROM latest GROUP BY postal_code)
SELECT scout_id, scraped_at, CASE WHEN base_rent > interval_high THEN 'overpriced' ELSE 'underpriced' END AS verdict,
       base_rent, estimate, interval_low, interval_high, base_rent / estimate - 1 AS gap, rent_per_m2, local_rent_per_m2
FROM latest LEFT JOIN level USING (postal_code) WHERE base_rent > interval_high OR base_rent < interval_low"""
