"""The reusable operators on small frames built here (all values made up)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from incidentlens.operators import aggregates as A
from incidentlens.operators import ranking as R
from incidentlens.operators.cleaning import fail_on_malformed, match_cells, require_min_fields, typed_incidents
from incidentlens.operators.trends import trend_direction, trend_summary
from incidentlens.functions.parsing import valid_int
from incidentlens.plans import core
from incidentlens.sources.reports import read_incidents_csv, read_text_fields, summary_table_roundtrip
from tests.fixtures import CLEAN, HEADER, feed_rows


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 2), ("b", None, 2), (None, "q", 5)],
        "g string, label string, score int",
    )


def test_group_aggregates(spark, scores):
    got = {r["g"]: (r["incidents"],) for r in A.group_count(scores, ["g"]).collect()}
    assert got == {"a": (3,), "b": (2,), None: (1,)}
    assert {r["g"]: r["avg"] for r in A.group_mean(scores, ["g"], "score").collect()}["a"] == pytest.approx(7 / 3)
    assert {r["g"]: r["max"] for r in A.group_max(scores.withColumn("score", -F.col("score")), ["g"], "score", floor=0).collect()}["a"] == 0
    assert {r["g"]: r["total"] for r in A.regroup_totals(scores, ["g"], "score").collect()}["b"] == 4


def test_ranking(scores):
    best = {r["g"]: r["label"] for r in R.argmax_per_group(scores, ["g"], "score", [F.col("label").asc_nulls_first()]).collect()}
    assert best == {"a": "x", "b": None, None: "q"}
    worst = {r["g"]: r["label"] for r in R.argmin_per_group(scores, ["g"], "score", [F.col("label").asc_nulls_first()]).collect()}
    assert worst["a"] == "z"
    top = sorted((r["rank"], r["label"]) for r in R.top_k_per_group(scores.filter("g = 'a'"), ["g"], [F.desc("score"), F.asc("label")], 2).collect())
    assert top == [(1, "x"), (2, "y")]
    distinct = sorted((r["rank"], r["label"]) for r in R.top_k_distinct_scores(
        scores.filter("g = 'a'"), ["g"], "score", 3, [F.col("label").desc()]).collect())
    assert distinct == [(1, "y"), (2, "z")]
    ordered = [r["g"] for r in R.sort_by_key(scores, ["g"]).collect()]
    assert ordered[0] is None


def test_trend_helpers(spark):
    counts = spark.createDataFrame([("k", 2015, 4), ("k", 2018, 1), ("solo", 2016, 3)], "key string, year int, incidents long")
    rows = trend_summary(counts, ["key"]).collect()
    assert len(rows) == 1 and rows[0]["growth_pct"] == -75.0 and rows[0]["direction"] == "▼"
    flags = spark.createDataFrame([(0.0,), (-0.1,)], "g double").select(trend_direction(F.col("g"))).collect()
    assert [r[0] for r in flags] == ["▲", "▼"]


def test_require_min_fields_and_match_cells(spark):
    feed = feed_rows(spark, [CLEAN[0], ["Brazil", "2015", "Brazil"], ["Chile"]], extra={3: ["Brazil", "x"]})
    assert require_min_fields(feed, 3).count() == 2
    assert match_cells(feed, "Brazil").count() == 4


def test_fail_on_malformed_stops_the_job(spark):
    feed = feed_rows(spark, [CLEAN[0], ["Brazil", "20l9"]])
    with pytest.raises(Exception, match="bad year"):
        fail_on_malformed(feed, {"year": valid_int("year")}, "bad year").collect()


def test_csv_and_text_sources(spark):
    folder = tempfile.mkdtemp(prefix="csv-src-")
    path = os.path.join(folder, "incidents.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(HEADER) + "\n")
        fh.write('Brazil,2015,DDoS,"IT, Services",10.00,100,Insider,Zero-day,Firewall,10,extra\n')
        fh.write("UK,2016\n")
        fh.write(" ,2016,,Banking,1.00,5,Insider,Zero-day,Firewall,10\n")
    df = read_incidents_csv(spark, path)
    rows = df.collect()
    assert [r["attack_type"] for r in rows[1:]] == [None, ""]  # missing, blank
    assert require_min_fields(df, 3).count() == 2
    assert {r["country"]: r["incidents"] for r in core.incidents_by_country(df).collect()} == {"Brazil": 1, "UK": 1, None: 1}
    assert len(rows) == 3 and rows[0]["target_industry"] == "IT, Services" and rows[1]["attack_type"] is None
    unquoted = read_incidents_csv(spark, path, quote="").collect()
    assert unquoted[0]["target_industry"] == '"IT'
    fields = read_text_fields(spark, path).collect()
    assert [len(r["fields"]) for r in fields] == [10, 12, 2, 10]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a|b,c||d|" + "|" * 100_000 + "\n")
    assert read_text_fields(spark, path, "|").first()["fields"] == ["a", "b,c", "", "d"]


def test_summary_roundtrip(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN])
    summary = typed_incidents(feed).groupBy("country").count()
    back = summary_table_roundtrip(spark, summary, os.path.join(tempfile.mkdtemp(prefix="summary-"), "t"))
    assert sorted(back.collect()) == sorted(summary.collect())


def test_number_syntax(spark):
    from incidentlens.functions.parsing import valid_decimal

    # Values made up to probe the integer and decimal rules.
    cases = [" +7 ", "-0", "2147483647", "-2147483648", "2147483648", "1.0", "36 ", "36\u2003", "36\u00a0",
             "\u0661\u0662", "1e2", ".5", "5.", "1,204.50", "$45.10", "12.5M", "NaN", "Infinity", "\t-12.30\n", "0.0000005", ""]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: (r["i"], None if r["d"] is None else str(r["d"])) for r in
           df.select("s", valid_int("s").alias("i"), valid_decimal("s").alias("d")).collect()}
    assert got[" +7 "] == (7, "7.000000")
    assert got["-0"] == (0, "0.000000")
    assert got["2147483647"][0] == 2147483647 and got["-2147483648"][0] == -2147483648
    assert got["2147483648"] == (None, "2147483648.000000")
    assert got["1.0"] == (None, "1.000000")
    assert got["36 "] == (36, "36.000000")
    for bad in ("36\u2003", "36\u00a0", "\u0661\u0662", "1e2", ".5", "5.", "1,204.50", "$45.10", "12.5M", "NaN", "Infinity", ""):
        assert got[bad] == (None, None), bad
    assert got["\t-12.30\n"] == (None, "-12.300000")
    assert got["0.0000005"] == (None, "0.000001")


def test_command_line_turns_a_csv_file_into_a_report(spark):
    from incidentlens.__main__ import main

    folder = tempfile.mkdtemp(prefix="cli-")
    path = os.path.join(folder, "incidents.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(HEADER) + "\n" + "\n".join(",".join(r) for r in CLEAN) + "\n")
    for job, expected in (("resolution_by_vulnerability", [
        "Weak Passwords\tAvg Resolution Time: 14.00 hours, Total Attacks: 4",
        "Zero-day\tAvg Resolution Time: 24.17 hours, Total Attacks: 6",
    ]), ("value_occurrences", ["Brazil\t4"])):
        out = os.path.join(folder, job)
        main([job, "--csv", path, "--report", out])
        part = next(f for f in sorted(os.listdir(out)) if f.startswith("part-"))
        with open(os.path.join(out, part), encoding="utf-8") as fh:
            assert fh.read().splitlines() == expected
