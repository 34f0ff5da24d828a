"""Jobs on tables that lack a column, or whose rows differ by a microsecond."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rentforge.plans import preparation
from rentforge.sources import tables


@pytest.fixture()
def altered(spark, sf0001, tmp_path):
    """A folder with the given columns taken out of the offers and the request log."""
    def make(*columns):
        for name in ("rental_offers", "quote_requests"):
            tables.read_table(spark, sf0001, name).drop(*columns).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make


def test_every_offer_passes_where_no_region_is_known(spark, sf0001, altered):
    assert preparation.region_filter(spark, altered("state")).count() == tables.read_offers(spark, sf0001).count()


def test_absent_columns_are_reported(spark, altered):
    folder = altered("balcony", "floor", "base_rent")
    absent = preparation.schema_check(spark, folder).where("NOT present").select("source", "column_name").collect()
    assert sorted(map(tuple, absent)) == [("quote_requests", "floor"), ("rental_offers", "base_rent"),
                                          ("rental_offers", "floor"), ("rental_offers", "has_balcony")]
    report = preparation.validation_report(spark, folder).where(F.col("check").startswith("target")).collect()
    assert [(r["check"], r["issue"]) for r in report] == [("target_missing", True)]


def test_rows_a_microsecond_apart_are_no_duplicates(spark, tmp_path):
    start = datetime(2019, 5, 1, 12, tzinfo=timezone.utc)
    rows = [tuple(start + timedelta(microseconds=i) if f.name == "scraped_at" else None for f in tables.OFFERS_SCHEMA)
            for i in (0, 1, 1)]
    spark.createDataFrame(rows, tables.OFFERS_SCHEMA).write.parquet(str(tmp_path / "rental_offers.parquet"))
    found = {r["key_set"]: r["duplicates"] for r in preparation.duplicate_count(spark, str(tmp_path)).collect()}
    assert found == {"whole_row": 1, "content": 2}
