"""The portal's CSV export: text arrives unchanged, broken records are set aside."""

import os

import pytest

from rentforge.plans.preparation import import_offers_csv
from rentforge.sources.tables import OFFERS_SCHEMA

HEADER = ",".join(OFFERS_SCHEMA.names)


def record(scout_id="1", postal_code="01067", rent="700.5", text="") -> str:
    values = {"scout_id": scout_id, "postal_code": postal_code, "base_rent": rent, "description": text,
              "scraped_at": "2019-05-10T12:00:00.123456Z"}
    return ",".join(values.get(name, "") for name in OFFERS_SCHEMA.names)


def export(folder: str, *records: str) -> str:
    with open(os.path.join(folder, "offers.csv"), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([HEADER, *records]) + "\n")
    return folder


def test_text_nulls_and_numbers_arrive_unchanged(spark, scratch, tmp_path):
    export(scratch, record("1", text='" two\r\nlines, ""quoted"" \\ \U0001f3e0 "'), record("2", text='""'), record("3", rent="NaN"))
    rows = {r["scout_id"]: r for r in import_offers_csv(spark, scratch, str(tmp_path)).collect()}
    assert rows[1]["description"] == ' two\r\nlines, "quoted" \\ \U0001f3e0 '
    assert (rows[2]["description"], rows[3]["description"]) == ("", None)
    assert rows[1]["postal_code"] == "01067" and rows[1]["base_rent"] == 700.5
    assert rows[3]["base_rent"] != rows[3]["base_rent"]
    assert rows[1]["scraped_at"].microsecond == 123456


def test_broken_records_are_set_aside_with_their_text(spark, scratch, tmp_path):
    # Made up: a number that is text, and records with too few and too many fields.
    broken = [record("one"), "5,short", record("6") + ",more"]
    out = import_offers_csv(spark, export(scratch, record("4"), record("4"), *broken), str(tmp_path))
    assert [r["scout_id"] for r in out.collect()] == [4, 4]
    aside = spark.read.parquet(f"{tmp_path}/broken_records").collect()
    assert sorted(r[0] for r in aside) == sorted(broken)


def test_no_file_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        import_offers_csv(spark, scratch)
