"""Values at the edge of what the fields may hold."""

from __future__ import annotations

import datetime as dt

import pytest
from incidentlens.functions.identity import record_identity
from incidentlens.functions.parsing import valid_int
from incidentlens.plans import analytics, ingest, quality
from incidentlens.schema import INCIDENT_FILES_SCHEMA, INCIDENT_ROWS_SCHEMA

LOW, HIGH = str(-(2**31)), str(2**31 - 1)


def feed(spark, records, file_id=1):
    at = dt.datetime(2020, 1, 1)
    rows = [(i, file_id, i, *r, None, at) for i, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, INCIDENT_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def extreme(spark):
    return feed(spark, [("Peru", y, "DDoS", "IT", "1.00", HIGH, "Insider", "Zero-day", "Firewall", h) for y in (LOW, HIGH) for h in (LOW, HIGH)])


@pytest.mark.parametrize(
    "name",
    [
        "incidents_year_over_year_by_country",
        "attack_pattern_rank_changes",
        "resolution_trend_by_defense",
        "resolution_hours_histogram_by_defense",
        "incident_overview_by_year",
        "cumulative_loss_by_country",
    ],
)
def test_extreme_integers_do_not_stop_an_analysis(extreme, name):
    assert getattr(analytics, name)(extreme).count() > 0


def test_late_arrivals_with_extreme_years(spark, extreme):
    files = spark.createDataFrame([(1, "feed", "a", "s", dt.datetime(2020, 1, 1), None, None)], INCIDENT_FILES_SCHEMA)
    found = {r["year"]: r["lag_years"] for r in quality.late_arrival_profile(extreme, files).collect()}
    assert found == {int(LOW): None, int(HIGH): 2020 - int(HIGH)}


def test_delete_character_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("36\x7f",), ("36",), ("\x7f36",)], "v string")
    assert [r[0] for r in df.select(valid_int("v")).collect()] == [None, 36, None]


def test_identity_keeps_the_place_of_null_elements(spark):
    df = spark.createDataFrame([(["x", None],), ([None, "x"],), (["x", ""],)], "e array<string>")
    assert df.select(*record_identity([], "e")).distinct().count() == 3


def test_ingest_logs_every_delivery_over_stops(spark, tmp_path):
    record = ("Peru", "2019", "DDoS", "IT", "1.00", "5", "Insider", "Zero-day", "Firewall", "3")
    files = [(i, "feed", f"f{i}", "s", dt.datetime(2020, 1, 1) + dt.timedelta(hours=i % 17), None, None) for i in range(60)]
    at = dt.datetime(2020, 1, 1)
    # Deliveries 0 to 19, among them the first to arrive, hold no data rows.
    rows = spark.createDataFrame([(i, i, 1, *record, None, at) for i in range(20, 60)], INCIDENT_ROWS_SCHEMA)
    files = spark.createDataFrame(files, INCIDENT_FILES_SCHEMA)
    for stop in (5, 18, None):
        log = ingest.incremental_file_ingest(
            spark, rows, files, f"{tmp_path}/table", f"{tmp_path}/log", f"{tmp_path}/bad", deliveries_per_job=16, stop_after=stop
        )
    found = log.collect()
    assert sorted(r["load_seq"] for r in found) == list(range(1, 61))
    assert {r["file_id"]: r["rows_loaded"] for r in found} == {i: int(i >= 20) for i in range(60)}
    assert spark.read.parquet(f"{tmp_path}/table").count() == 40


def test_loads_are_planned_by_rows():
    deliveries = [{"file_id": i, "stored_rows": n} for i, n in enumerate([4, 5, 1, 30, 0, 2, 2, 2, 2])]
    jobs = [[d["file_id"] for d in job] for job in ingest._loads(deliveries, rows_per_job=10, deliveries_per_job=4)]
    assert jobs == [[0, 1, 2], [3], [4, 5, 6, 7], [8]]

