"""Report layouts, report writing, CSV line parsing and plan shapes."""

from __future__ import annotations

import csv
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from incidentlens.functions import format as fmt
from incidentlens.plans import core, queries as jobs
from incidentlens.plans.reports import rendered_lines, write_analysis_report
from incidentlens.sources.tables import read_incident_rows
from tests.conftest import data_dir
from tests.fixtures import CLEAN, HEADER, feed_rows


def _render(spark, name, row: dict, sep="."):
    df = spark.createDataFrame([row])
    key, value = fmt.report_columns(name, sep)
    r = df.select(key.alias("k"), value.alias("v")).first()
    return f"{r['k']}\t{r['v']}"


def test_single_line_layouts(spark):
    assert _render(spark, "incidents_by_country", {"country": "Australia", "incidents": 297}) == "Australia\t297"
    assert _render(spark, "resolution_by_vulnerability", {"vulnerability": "Zero-day", "avg_resolution_hours": 35.955, "incidents": 785}) == \
        "Zero-day\tAvg Resolution Time: 35.96 hours, Total Attacks: 785"
    assert _render(spark, "impact_by_industry", {"target_industry": "Banking", "avg_affected_users": 505839.09, "avg_loss": 51.17}) == \
        "Banking\tAvg Users: 505839.09, Avg Loss: 51.17M"
    assert _render(spark, "resolution_and_loss_by_country_attack",
                   {"country": "Australia", "attack_type": "DDoS", "avg_resolution_hours": 38.0, "total_loss": 3071.53, "incidents": 61}, ",") == \
        "Australia - DDoS\tAvg Resolution Time: 38,00 hours, Total Loss: $3071,53M, Total Incidents: 61"
    assert _render(spark, "resolution_by_defense_source",
                   {"defense": "Antivirus", "attack_source": "Hacker Group", "avg_resolution_hours": 37.33, "incidents": 138}, ",") == \
        "Antivirus - Hacker Group\tAvg Time: 37,33 h | Incidents: 138"
    assert _render(spark, "top_loss_country_by_attack_type", {"attack_type": "DDoS", "country": "UK", "avg_loss": 57.15}, ",") == \
        "DDoS\tTop Country: UK (Avg Loss: $57,15M)"
    assert _render(spark, "best_defense_by_country", {"country": "Australia", "defense": "Firewall", "avg_resolution_hours": 30.28}, ",") == \
        "Australia\tBest Defense: Firewall (Avg Time: 30,28 hours)"


def test_rounding_is_half_up_on_the_shortest_form(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(fmt.fixed("x")).collect()] == ["2.68", "0.13", "-0.13"]


def test_blocks(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN])
    blocks = {r["year"]: r["block"] for r in fmt.pattern_blocks(core.top_attack_patterns_by_year(feed)).collect()}
    assert blocks[2016] == "\n1. DDoS with Zero-day (Avg Resolution: 12.50 hours)\n2. Malware with Weak Passwords (Avg Resolution: 6.00 hours)"
    trends = {r["key"]: r["block"] for r in fmt.trend_blocks(core.attack_trends(feed)).collect()}
    assert trends["Brazil|DDoS"] == (
        "\nPeriod: 2015-2017\nTotal Occurrences: 3\nYearly Breakdown:\n  2015: 2 attacks\n  2017: 1 attacks\n"
        "Trend: ▼ 50.0% (2 → 1)\n"
    )


def test_report_written_in_key_order_and_refuses_existing(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN, ["  ", "2015", "DDoS"]])
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "by_country")
    write_analysis_report("incidents_by_country", core.incidents_by_country(feed), out)
    lines = []
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == ["\t1", "Brazil\t4", "New Zealand\t2", "UK\t4"]
    with pytest.raises(Exception):
        write_analysis_report("incidents_by_country", core.incidents_by_country(feed), out)
    replaced = os.path.join(os.path.dirname(out), "by_vulnerability")
    write_analysis_report("resolution_by_vulnerability", core.resolution_by_vulnerability(feed), replaced)
    write_analysis_report("resolution_by_vulnerability", core.resolution_by_vulnerability(feed.filter("row_id > 2")), replaced)
    current = spark.read.text(replaced).collect()
    assert any("Total Attacks: 4" in r[0] for r in current)
    kept = os.listdir(os.path.join(os.path.dirname(out), "_previous"))
    assert len(kept) == 1 and kept[0].startswith("by_vulnerability-")


def test_run_all_reports_counts_every_analysis(spark):
    out = tempfile.mkdtemp(prefix="all-reports-")
    counts = {r["report"]: r["records"] for r in jobs.run_all_reports(spark, data_dir("sf0.001"), os.path.join(out, "r")).collect()}
    assert len(counts) == 12 and all(v is not None for v in counts.values())
    for name, records in counts.items():
        assert records == getattr(jobs, name)(spark, data_dir("sf0.001")).count(), name
    with open(os.path.join(out, "r", "value_occurrences", next(
            f for f in sorted(os.listdir(os.path.join(out, "r", "value_occurrences"))) if f.startswith("part-"))), encoding="utf-8") as fh:
        expected = jobs.value_occurrences(spark, data_dir("sf0.001")).first()
        assert fh.read() == f"Brazil\t{expected['occurrences']}\n"


def _python_fields(text: str) -> list[str]:
    line = text[1:] if text.startswith("\ufeff") else text
    line = line[:-1] if line.endswith("\r") else line
    if line.strip("".join(chr(c) for c in range(0x21))) == "":
        return []
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(core.CORE_ANALYSES))
def test_core_plans_stay_in_the_jvm_and_prune_columns(spark, name):
    df = core.CORE_ANALYSES[name][0](read_incident_rows(spark, data_dir("sf0.001")))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "extra_fields" not in plan or name == "value_occurrences"
    assert "ingested_at" not in plan
    assert plan.count("FileScan parquet") == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    df = jobs.costliest_incidents_by_country(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_report_lines_same_with_typed_work_table(spark):
    from incidentlens.config import work_dir
    from incidentlens.plans import reports
    from incidentlens.sources.tables import read_incident_rows
    from tests.conftest import assert_rows_equal

    rows = read_incident_rows(spark, data_dir("odd"))
    direct = reports.report_lines(rows).collect()
    staged = reports.report_lines(rows, work_path=work_dir(spark, "typed-test")).collect()
    assert_rows_equal(staged, direct)


def test_large_report_spreads_over_files_in_key_order(spark):
    from incidentlens.sources.reports import REFUSE_EXISTING, write_report

    df = spark.range(0, 5000).selectExpr("cast(id % 1000 as int) as k", "cast(id as string) as v").repartition(7)
    out = os.path.join(tempfile.mkdtemp(prefix="big-report-"), "r")
    write_report(df.selectExpr("k", "cast(k as string) as key", "v as value"), out, ["k"], mode=REFUSE_EXISTING, file_bytes=10_000)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert 3 <= len(parts) <= 5
    keys = []
    for name in parts:
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            keys += [int(line.split("\t")[0]) for line in fh.read().splitlines()]
    assert len(keys) == 5000 and keys == sorted(keys)


def test_a_core_job_writes_its_report_and_refuses_a_second(spark, tmp_path):
    folder = str(tmp_path / "by_country")
    df = jobs.incidents_by_country(spark, data_dir("sf0.001"), report=folder)
    lines = [r[0] for r in spark.read.text(folder).collect()]
    expected = sorted(((r["country"] or "", r["incidents"]) for r in df.collect()), key=lambda r: r[0].encode())
    assert lines == [f"{country}\t{n}" for country, n in expected]
    with pytest.raises(FileExistsError):
        jobs.incidents_by_country(spark, data_dir("sf0.001"), report=folder)
    for _ in range(2):
        jobs.top_attack_patterns_legacy(spark, data_dir("sf0.001"), report=str(tmp_path / "patterns"))
