"""Relations that must hold between analyses, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from incidentlens.plans import analytics, core
from incidentlens.sources.tables import read_incident_rows
from tests.conftest import assert_rows_equal, data_dir
from tests.fixtures import CLEAN, HEADER, feed_rows


def _total(df, column="incidents"):
    return df.agg(F.sum(column)).first()[0]


def test_counts_agree_on_clean_rows(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN])
    n = len(CLEAN)
    for analysis in (core.incidents_by_country, core.incidents_by_attack_type, core.resolution_by_vulnerability,
                     core.resolution_and_loss_by_country_attack, core.resolution_by_defense_source):
        assert _total(analysis(feed)) == n, analysis.__name__


def test_trend_totals_match_country_attack_counts(spark):
    rows = read_incident_rows(spark, data_dir("sf0.01"))
    trends = {(r["country"], r["attack_type"]): r["incidents"] for r in core.attack_trends(rows).collect()}
    per_year = analytics.incident_summary(rows).groupBy("country", "attack_type").agg(F.sum("incidents").alias("n"))
    counts = {(r["country"], r["attack_type"]): r["n"] for r in per_year.collect()}
    for k, v in trends.items():
        assert counts[k] == v


def test_results_do_not_depend_on_partitioning(spark):
    rows = read_incident_rows(spark, data_dir("sf0.01"))
    shuffled = rows.repartition(13, "row_id")
    for analysis in (core.best_defense_by_country, core.top_attack_patterns_by_year, core.attack_trends,
                     analytics.costliest_incidents_by_country, analytics.resolution_quantiles_by_vulnerability):
        assert_rows_equal(analysis(shuffled).collect(), analysis(rows).collect(), analysis.__name__)
