"""Ready-to-run jobs: each takes a session and the folder holding the
incident tables, and returns the job's result as a DataFrame.

These are thin bindings of the analyses to the stored tables; the analyses
themselves take DataFrames and live in the other ``plans`` modules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentlens.config import materialize, work_dir
from incidentlens.plans import analytics, associations, core, deliveries, ingest, master, quality, reports
from incidentlens.sources.tables import read_incident_files, read_incident_lines, read_incident_rows, read_sender_profiles


def _reported(name: str, result: DataFrame, report: str | None) -> DataFrame:
    """Computes ``result`` once, writes it as the analysis' text report to the
    folder ``report`` (by default a fresh one under the checkpoint folder) and
    returns it."""
    saved = materialize(result)
    reports.write_analysis_report(name, saved, report or work_dir(saved.sparkSession, f"report-{name}"))
    return saved


def incidents_by_country(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("incidents_by_country", core.incidents_by_country(read_incident_rows(spark, data_dir)), report)


def incidents_by_attack_type(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("incidents_by_attack_type", core.incidents_by_attack_type(read_incident_rows(spark, data_dir)), report)


def value_occurrences(spark: SparkSession, data_dir: str, value: str = "Brazil", report: str | None = None) -> DataFrame:
    return _reported("value_occurrences", core.value_occurrences(read_incident_rows(spark, data_dir), value), report)


def max_affected_users_by_year(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("max_affected_users_by_year", core.max_affected_users_by_year(read_incident_rows(spark, data_dir)), report)


def resolution_by_vulnerability(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("resolution_by_vulnerability", core.resolution_by_vulnerability(read_incident_rows(spark, data_dir)), report)


def impact_by_industry(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("impact_by_industry", core.impact_by_industry(read_incident_rows(spark, data_dir)), report)


def resolution_and_loss_by_country_attack(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("resolution_and_loss_by_country_attack", core.resolution_and_loss_by_country_attack(read_incident_rows(spark, data_dir)), report)


def resolution_by_defense_source(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("resolution_by_defense_source", core.resolution_by_defense_source(read_incident_rows(spark, data_dir)), report)


def top_loss_country_by_attack_type(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("top_loss_country_by_attack_type", core.top_loss_country_by_attack_type(read_incident_rows(spark, data_dir)), report)


def best_defense_by_country(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("best_defense_by_country", core.best_defense_by_country(read_incident_rows(spark, data_dir)), report)


def top_attack_patterns_by_year(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("top_attack_patterns_by_year", core.top_attack_patterns_by_year(read_incident_rows(spark, data_dir)), report)


def top_attack_patterns_legacy(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("top_attack_patterns_legacy", core.top_attack_patterns_legacy(read_incident_rows(spark, data_dir)), report)


def attack_trends(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    return _reported("attack_trends", core.attack_trends(read_incident_rows(spark, data_dir)), report)


def attack_trends_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.attack_trends_legacy(read_incident_rows(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the feed once into a typed work table, then renders the ten reports."""
    return reports.report_lines(read_incident_rows(spark, data_dir), work_path=work_dir(spark, "typed-feed"))


def pattern_report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pattern_report_blocks(read_incident_rows(spark, data_dir))


def trend_report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_report_blocks(read_incident_rows(spark, data_dir))


def run_all_reports(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes all twelve reports under ``output_root`` (a fresh folder under
    the checkpoint folder when not given) and returns the record counts."""
    root = output_root or work_dir(spark, "reports")
    return reports.run_all_reports(read_incident_rows(spark, data_dir), root, work_dir(spark, "typed-feed"))


def costliest_incidents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.costliest_incidents_by_country(read_incident_rows(spark, data_dir))

def resolution_quantiles_by_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_quantiles_by_vulnerability(read_incident_rows(spark, data_dir))

def resolution_hours_histogram_by_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_hours_histogram_by_defense(read_incident_rows(spark, data_dir))

def defense_ranking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.defense_ranking_by_country(read_incident_rows(spark, data_dir))

def defense_matrix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.defense_matrix_by_country(read_incident_rows(spark, data_dir))

def incident_rollup_country_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.incident_rollup_country_attack(read_incident_rows(spark, data_dir))

def loss_per_user_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loss_per_user_by_industry(read_incident_rows(spark, data_dir))

def loss_outliers_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loss_outliers_by_attack_type(read_incident_rows(spark, data_dir))

def loss_concentration_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loss_concentration_by_country(read_incident_rows(spark, data_dir))

def trend_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trend_direction_summary(read_incident_rows(spark, data_dir))

def incident_overview_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.incident_overview_by_year(read_incident_rows(spark, data_dir))

def loss_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loss_by_country_year(read_incident_rows(spark, data_dir))

def attack_type_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.attack_type_share_by_country(read_incident_rows(spark, data_dir))

def incidents_year_over_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.incidents_year_over_year_by_country(read_incident_rows(spark, data_dir))

def cumulative_loss_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cumulative_loss_by_country(read_incident_rows(spark, data_dir))

def attack_pattern_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.attack_pattern_rank_changes(read_incident_rows(spark, data_dir))

def linear_trend_by_country_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.linear_trend_by_country_attack(read_incident_rows(spark, data_dir))

def source_vulnerability_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.source_vulnerability_crosstab(read_incident_rows(spark, data_dir))

def worst_loss_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.worst_loss_year_by_country(read_incident_rows(spark, data_dir))

def first_seen_patterns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_seen_patterns_by_country(read_incident_rows(spark, data_dir))

def robust_mean_loss_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.robust_mean_loss_by_attack_type(read_incident_rows(spark, data_dir))

def incident_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incident_row_validation(read_incident_rows(spark, data_dir))

def label_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_spelling_profile(read_incident_rows(spark, data_dir))

def duplicate_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_incident_records(read_incident_rows(spark, data_dir))

def distinct_incidents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_incidents_by_country(read_incident_rows(spark, data_dir))

def malformed_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_row_summary(read_incident_rows(spark, data_dir), read_incident_files(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(read_incident_rows(spark, data_dir), read_incident_files(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_reconciliation(
        read_incident_files(spark, data_dir), read_incident_rows(spark, data_dir), read_incident_lines(spark, data_dir)
    )


def line_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_width_profile(read_incident_lines(spark, data_dir))


def value_occurrences_in_lines(spark: SparkSession, data_dir: str, value: str = "Brazil") -> DataFrame:
    return quality.value_occurrences_in_lines(read_incident_lines(spark, data_dir), value)


def incident_summary_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes the summary under ``path`` (default: a fresh folder under the
    checkpoint folder) and returns it as read back."""
    target = path or work_dir(spark, "incident-summary")
    return analytics.incident_summary_table(spark, read_incident_rows(spark, data_dir), target)


def ingest_incident_rows(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes the typed feed table and its quarantine; returns the table."""
    root = output_root or work_dir(spark, "ingest-rows")
    return ingest.ingest_incident_rows(
        read_incident_rows(spark, data_dir), os.path.join(root, "incidents"), os.path.join(root, "quarantine")
    )


def ingest_incident_lines(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes the typed table of the CSV exports and its quarantine; returns the table."""
    root = output_root or work_dir(spark, "ingest-lines")
    return ingest.ingest_incident_lines(
        read_incident_lines(spark, data_dir), os.path.join(root, "incidents"), os.path.join(root, "quarantine")
    )


def incremental_file_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Loads every feed delivery in arrival order; returns the load log."""
    root = output_root or work_dir(spark, "incremental-ingest")
    return ingest.incremental_file_ingest(
        spark,
        read_incident_rows(spark, data_dir),
        read_incident_files(spark, data_dir),
        os.path.join(root, "incidents"),
        os.path.join(root, "load_log"),
        os.path.join(root, "quarantine"),
    )


def resolution_trend_by_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_trend_by_defense(read_incident_rows(spark, data_dir))


def loss_share_by_source_and_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loss_share_by_source_and_industry(read_incident_rows(spark, data_dir))


def redelivery_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.redelivery_verification(
        read_incident_files(spark, data_dir), read_incident_rows(spark, data_dir), read_incident_lines(spark, data_dir)
    )


def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_drift_check(read_incident_files(spark, data_dir), read_incident_rows(spark, data_dir))


def incident_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.incident_association_rules(read_incident_rows(spark, data_dir))


def incident_master_table(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes the master table and the quarantine of unusable records; returns the table."""
    root = output_root or work_dir(spark, "master")
    return master.incident_master_table(
        read_incident_files(spark, data_dir), read_incident_rows(spark, data_dir), read_incident_lines(spark, data_dir),
        *(os.path.join(root, part) for part in ("records", "quarantine", "incidents")),
    )


def standardized_incident_labels(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Writes the table of spellings and their standard forms; returns the rows' labels."""
    return master.standardized_incident_labels(read_incident_rows(spark, data_dir), table_path or work_dir(spark, "standard-labels"))


def strict_report_run(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes the strict reports that the feed's numbers allow; returns what became of each."""
    return reports.strict_report_run(read_incident_rows(spark, data_dir), output_root or work_dir(spark, "strict-reports"))
