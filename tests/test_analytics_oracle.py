"""Further analytics and quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from incidentlens.plans import analytics_sql, lines_sql, quality_sql, queries as jobs
from tests.conftest import data_dir, duck_for, spark_vs_sql

CASES = {
    "costliest_incidents_by_country": analytics_sql.COSTLIEST_INCIDENTS_BY_COUNTRY,
    "resolution_quantiles_by_vulnerability": analytics_sql.RESOLUTION_QUANTILES_BY_VULNERABILITY,
    "resolution_hours_histogram_by_defense": analytics_sql.RESOLUTION_HOURS_HISTOGRAM_BY_DEFENSE,
    "defense_ranking_by_country": analytics_sql.DEFENSE_RANKING_BY_COUNTRY,
    "defense_matrix_by_country": analytics_sql.DEFENSE_MATRIX_BY_COUNTRY,
    "incident_rollup_country_attack": analytics_sql.INCIDENT_ROLLUP_COUNTRY_ATTACK,
    "loss_per_user_by_industry": analytics_sql.LOSS_PER_USER_BY_INDUSTRY,
    "loss_outliers_by_attack_type": analytics_sql.LOSS_OUTLIERS_BY_ATTACK_TYPE,
    "loss_concentration_by_country": analytics_sql.LOSS_CONCENTRATION_BY_COUNTRY,
    "trend_direction_summary": analytics_sql.TREND_DIRECTION_SUMMARY,
    "incident_overview_by_year": analytics_sql.INCIDENT_OVERVIEW_BY_YEAR,
    "loss_by_country_year": analytics_sql.LOSS_BY_COUNTRY_YEAR,
    "attack_type_share_by_country": analytics_sql.ATTACK_TYPE_SHARE_BY_COUNTRY,
    "incidents_year_over_year_by_country": analytics_sql.INCIDENTS_YEAR_OVER_YEAR_BY_COUNTRY,
    "cumulative_loss_by_country": analytics_sql.CUMULATIVE_LOSS_BY_COUNTRY,
    "attack_pattern_rank_changes": analytics_sql.ATTACK_PATTERN_RANK_CHANGES,
    "linear_trend_by_country_attack": analytics_sql.LINEAR_TREND_BY_COUNTRY_ATTACK,
    "source_vulnerability_crosstab": analytics_sql.SOURCE_VULNERABILITY_CROSSTAB,
    "worst_loss_year_by_country": analytics_sql.WORST_LOSS_YEAR_BY_COUNTRY,
    "first_seen_patterns_by_country": analytics_sql.FIRST_SEEN_PATTERNS_BY_COUNTRY,
    "incident_summary_table": analytics_sql.INCIDENT_SUMMARY_TABLE,
    "resolution_trend_by_defense": analytics_sql.RESOLUTION_TREND_BY_DEFENSE,
    "loss_share_by_source_and_industry": analytics_sql.LOSS_SHARE_BY_SOURCE_AND_INDUSTRY,
    "incident_row_validation": quality_sql.INCIDENT_ROW_VALIDATION,
    "malformed_row_summary": quality_sql.MALFORMED_ROW_SUMMARY,
    "file_reconciliation": quality_sql.FILE_RECONCILIATION,
    "label_spelling_profile": quality_sql.LABEL_SPELLING_PROFILE,
    "duplicate_incident_records": quality_sql.DUPLICATE_INCIDENT_RECORDS,
    "distinct_incidents_by_country": quality_sql.DISTINCT_INCIDENTS_BY_COUNTRY,
    "late_arrival_profile": quality_sql.LATE_ARRIVAL_PROFILE,
    "value_occurrences_in_lines": quality_sql.VALUE_OCCURRENCES_IN_LINES,
    "ingest_incident_rows": quality_sql.INGEST_INCIDENT_ROWS,
    "incremental_file_ingest": quality_sql.INCREMENTAL_FILE_INGEST,
    "line_width_profile": lines_sql.LINE_WIDTH_PROFILE,
    "ingest_incident_lines": lines_sql.INGEST_INCIDENT_LINES,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    spark_vs_sql(getattr(jobs, name)(spark, d), duck_for(d), CASES[name])


def test_incremental_ingest_survives_stops(spark):
    import os

    from incidentlens.config import work_dir
    from incidentlens.plans.ingest import incremental_file_ingest
    from incidentlens.sources.tables import read_incident_files, read_incident_rows

    d = data_dir("sf0.01")
    root = work_dir(spark, "incremental-test")
    args = (spark, read_incident_rows(spark, d), read_incident_files(spark, d),
            os.path.join(root, "t"), os.path.join(root, "log"), os.path.join(root, "q"))
    first = incremental_file_ingest(*args, deliveries_per_job=2, stop_after=3).count()
    assert first == 3
    log = incremental_file_ingest(*args, deliveries_per_job=5)
    spark_vs_sql(log, duck_for(d), quality_sql.INCREMENTAL_FILE_INGEST)
    table = spark.read.parquet(os.path.join(root, "t"))
    assert table.count() == table.select("row_id").distinct().count()
    assert table.count() == spark.read.parquet(os.path.join(root, "log")).agg({"rows_loaded": "sum"}).first()[0]


def test_incremental_ingest_logs_a_published_but_unlogged_delivery(spark):
    import os
    import shutil

    from incidentlens.config import work_dir
    from incidentlens.plans.ingest import incremental_file_ingest
    from incidentlens.sources.tables import read_incident_files, read_incident_rows

    d = data_dir("sf0.01")
    rows, files = read_incident_rows(spark, d), read_incident_files(spark, d)
    first = work_dir(spark, "incremental-first")
    incremental_file_ingest(spark, rows, files, *(os.path.join(first, p) for p in ("t", "log", "q")), stop_after=1)
    published = [p for p in os.listdir(os.path.join(first, "t")) if p.startswith("file_id=")]
    assert len(published) == 1
    # A run that stopped after publishing a delivery but before logging it.
    second = work_dir(spark, "incremental-second")
    shutil.copytree(os.path.join(first, "t", published[0]), os.path.join(second, "t", published[0]))
    log = incremental_file_ingest(spark, rows, files, *(os.path.join(second, p) for p in ("t", "log", "q")), deliveries_per_job=4)
    spark_vs_sql(log, duck_for(d), quality_sql.INCREMENTAL_FILE_INGEST)
    table = spark.read.parquet(os.path.join(second, "t"))
    assert table.count() == table.select("row_id").distinct().count()
