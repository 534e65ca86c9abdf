"""Checks of deliveries, label standards, strict reports, association rules
and the master table."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from incidentlens.config import work_dir
from incidentlens.plans.associations import incident_association_rules
from incidentlens.plans.master import _incidents, _label, incident_master_table
from incidentlens.plans.reports import strict_report_run
from incidentlens.schema import FIELDS, INCIDENT_FILES_SCHEMA, INCIDENT_LINES_SCHEMA, TEXT_FIELDS
from incidentlens.sources.tables import read_incident_files
from tests.conftest import assert_rows_equal, data_dir
from tests.fixtures import CLEAN, HEADER, feed_rows


def test_rules_match_brute_force(spark):
    records = CLEAN * 3 + [HEADER, [None] * 10, ["Brazil", "2015"], ["", "2015", "DDoS"]]
    incidents = []
    for record in records:
        cells = dict(zip(["country", "", "attack_type", "target_industry", "", "", "attack_source", "vulnerability", "defense"], record))
        items = frozenset((f, cells[f]) for f in TEXT_FIELDS if cells.get(f))
        if items and cells["country"] != "Country":
            incidents.append(items)
    held = Counter(frozenset(part) for items in incidents for size in range(1, 7) for part in combinations(items, size))
    expected = []
    for items, n in held.items():
        for outcome in items if len(items) > 1 and n * 100 >= 20 * len(incidents) else ():
            condition = items - {outcome}
            if n * 2 >= held[condition]:
                confidence = n / held[condition]
                lift = confidence / (held[frozenset([outcome])] / len(incidents))
                expected.append((*(dict(condition).get(f) for f in TEXT_FIELDS), *outcome, n, confidence, lift))
    assert expected
    assert_rows_equal(incident_association_rules(feed_rows(spark, records), min_percent=20).collect(), expected)


def test_strict_reports_of_clean_numbers_are_written(spark):
    root = work_dir(spark, "strict-test")
    broken = [*CLEAN[:2], [*CLEAN[2][:9], "36h"]]
    status = {r.analysis: (r.status, r.malformed_rows, r.first_malformed_row_id) for r in strict_report_run(feed_rows(spark, broken), root).collect()}
    assert status["best_defense_by_country"] == ("stopped", 1, 3)
    assert status["attack_trends"] == ("completed", 0, None)
    assert spark.read.text(f"{root}/impact_by_industry").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{root}/best_defense_by_country")
    # A second run into the same folder replaces what it may and keeps the rest.
    again = {r.analysis: r.status for r in strict_report_run(feed_rows(spark, CLEAN), root).collect()}
    assert again.pop("max_affected_users_by_year") == "kept"
    assert set(again.values()) == {"completed"}
    assert spark.read.text(f"{root}/best_defense_by_country").count() > 0


def test_master_table_merges_feed_and_exports(spark):
    import datetime as dt

    first, second = CLEAN[0], CLEAN[4]
    rows = feed_rows(spark, [first, [" Brazil", *first[1:]], HEADER, [None] * 10, ["UK", "2015"]])
    lines = spark.createDataFrame(
        [(2, 0, "﻿" + ",".join(HEADER)), (2, 1, ",".join(first) + "\r"), (2, 1, ",".join(first) + "\r"), (2, 2, ",".join(f'"{x}"' for x in second)), (2, 3, "")],
        INCIDENT_LINES_SCHEMA,
    )
    files = spark.createDataFrame([(2, "csv", "b", "s", dt.datetime(2020, 5, 1), None, None), (1, "feed", "a", "s", dt.datetime(2020, 6, 1), None, None)], INCIDENT_FILES_SCHEMA)
    root = work_dir(spark, "master-test")
    table = incident_master_table(files, rows, lines, f"{root}/r", f"{root}/q", f"{root}/t")
    found = {r.country: (r.copies, r.deliveries, str(r.received)) for r in table.withColumn("received", F.to_date("first_received_at")).collect()}
    assert found == {"Brazil": (3, 2, "2020-05-01"), "UK": (1, 1, "2020-05-01")}
    assert [(r.file_id, r.reason) for r in spark.read.parquet(f"{root}/q").collect()] == [(1, "short")]


def test_labels_lose_white_space_at_their_ends_without_a_pattern_search(spark):
    spaces = [chr(c) for c in [*range(0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]
    rows = [(f"{c} New{c}Zealand {c}", f"New{c}Zealand") for c in spaces] + [("\u200bx", "\u200bx"), ("".join(spaces), None), (None, None)]
    trimmed = spark.createDataFrame(rows, "label string, expected string").select(_label("label").alias("label"), "expected")
    assert trimmed.where("NOT label <=> expected").count() == 0
    assert "regexp" not in trimmed._jdf.queryExecution().optimizedPlan().toString()


def test_records_move_once_for_the_master_table(spark, tmp_path):
    fields = [f"'{i}' AS {name}" for i, name in enumerate(FIELDS)]
    spark.range(20).selectExpr("id % 3 AS file_id", *fields, "CAST(NULL AS STRING) AS reason").write.parquet(str(tmp_path / "records"))
    table = _incidents(spark.read.parquet(str(tmp_path / "records")), read_incident_files(spark, data_dir("sf0.001")))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [(r["copies"], r["deliveries"]) for r in table.collect()] == [(20, 3)]
