"""Text reports of the core analyses, and the entry point that runs them all."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions import format as fmt
from incidentlens.functions.parsing import DECIMAL_PATTERN, trimmed, valid_int
from incidentlens.operators.cleaning import count_matching_cells, typed_incidents
from incidentlens.plans import core
from incidentlens.plans.quality import data_row
from incidentlens.schema import FIELDS
from incidentlens.sources.reports import REFUSE_EXISTING, REPLACE_EXISTING, write_report

log = logging.getLogger(__name__)

# The counting reports refuse an existing report folder; the others replace
# theirs, keeping the previous folder under ``_previous``.
REFUSING_REPORTS = (
    "incidents_by_country",
    "incidents_by_attack_type",
    "value_occurrences",
    "max_affected_users_by_year",
)


# Column names of a rendered line, apart from any analysis column name.
KEY = "_report_key"
VALUE = "_report_value"


def report_mode(name: str) -> str:
    return REFUSE_EXISTING if name in REFUSING_REPORTS else REPLACE_EXISTING


def rendered_lines(name: str, result: DataFrame, decimal_sep: str = ".") -> tuple[DataFrame, list[str]]:
    """The analysis rows as (sort keys..., key, value), and the sort keys."""
    if name in ("top_attack_patterns_by_year", "top_attack_patterns_legacy"):
        blocks = fmt.pattern_blocks(result, decimal_sep)
        return blocks.select("year", F.col("year").cast("string").alias(KEY), F.col("block").alias(VALUE)), ["year"]
    _, order = core.CORE_ANALYSES[name]
    if name == "attack_trends":
        label = fmt.key_label("country", "attack_type", sep="|")
        return result.select(*order, label.alias(KEY), fmt.trend_block(decimal_sep).alias(VALUE)), order
    key, value = fmt.report_columns(name, decimal_sep)
    return result.select(*order, key.alias(KEY), value.alias(VALUE)), order


def write_analysis_report(name: str, result: DataFrame, path: str, decimal_sep: str = ".") -> None:
    """Writes one analysis' report in ascending key order.

    The four counting reports refuse an existing folder; the others replace it.
    """
    lines, order = rendered_lines(name, result, decimal_sep)
    write_report(lines, path, order, key=KEY, value=VALUE, mode=report_mode(name))


def report_lines(rows: DataFrame, decimal_sep: str = ".", work_path: str | None = None) -> DataFrame:
    """The one-line reports of the ten single-line analyses as (report, key, value).

    With ``work_path``, the feed is parsed once into a typed table there and
    the ten analyses read it, instead of each parsing the feed again.
    """
    if work_path:
        rows = typed_feed_table(rows, work_path)
    parts = []
    for name in fmt.SINGLE_LINE_REPORTS:
        analysis, _ = core.CORE_ANALYSES[name]
        key, value = fmt.report_columns(name, decimal_sep)
        parts.append(analysis(rows).select(F.lit(name).alias("report"), key.alias("key"), value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pattern_report_blocks(rows: DataFrame, decimal_sep: str = ".") -> DataFrame:
    """One row per year with its block of top-pattern lines."""
    return fmt.pattern_blocks(core.top_attack_patterns_by_year(rows), decimal_sep)


def trend_report_blocks(rows: DataFrame, decimal_sep: str = ".") -> DataFrame:
    """One row per trend group with its multi-line block."""
    return fmt.trend_blocks(core.attack_trends(rows), decimal_sep)


# Typed columns the twelve core analyses read.
_CORE_COLUMNS = (
    "is_header", "is_empty",
    "country", "attack_type", "target_industry", "attack_source", "vulnerability", "defense",
    "has_country", "has_attack_type", "has_target_industry", "has_attack_source", "has_vulnerability", "has_defense",
    "year", "financial_loss", "affected_users", "resolution_hours", "resolution_hours_decimal",
)


def typed_feed_table(rows: DataFrame, work_path: str, value: str = "Brazil") -> DataFrame:
    """Parses the feed once into a compact typed table at ``work_path`` (a new
    folder on shared storage) and returns it as read back.

    It holds the columns the core analyses read, plus the per-row count of
    cells equal to ``value``.
    """
    typed = typed_incidents(rows).select(
        *_CORE_COLUMNS, count_matching_cells([f"raw_{f}" for f in FIELDS], value, "extra_fields").alias(core.VALUE_CELLS)
    )
    typed.write.parquet(work_path)
    return rows.sparkSession.read.parquet(work_path)


def run_all_reports(rows: DataFrame, output_root: str, work_path: str, value: str = "Brazil") -> DataFrame:
    """Runs the twelve core analyses over one read of the feed and writes
    every report under ``output_root/<analysis>``.

    The feed is read and parsed once into a compact typed table at
    ``work_path`` (Parquet on shared storage, so a lost executor costs no
    re-read of the feed); each analysis then reads only its own columns of
    it.  Each analysis runs on its own: a failure in one is logged and
    does not touch the others.  An analysis that fails has a null record
    count; one whose report can't be written, for example because an earlier
    one must not be replaced, still has its count.  Returns
    one row per analysis with the number of rows it produced.
    """
    spark = rows.sparkSession
    feed = typed_feed_table(rows, work_path, value)
    counts: list[tuple[str, int | None]] = []
    for name, (analysis, _) in core.CORE_ANALYSES.items():
        try:
            result = analysis(feed, value) if name == "value_occurrences" else analysis(feed)
            result = result.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                counts.append((name, result.count()))
                write_analysis_report(name, result, os.path.join(output_root, name))
            finally:
                result.unpersist()
        except Exception:
            log.exception("report %s failed", name)
            if not counts or counts[-1][0] != name:
                counts.append((name, None))
    return spark.createDataFrame(counts, "report string, records bigint")


# Numbers that must be valid in every row for a strict report, and whether
# they may be missing.
STRICT_NUMBERS = {
    "max_affected_users_by_year": (["affected_users"], True),
    "resolution_by_vulnerability": (["resolution_hours"], False),
    "best_defense_by_country": (["resolution_hours"], False),
    "impact_by_industry": (["financial_loss", "affected_users"], False),
    "top_loss_country_by_attack_type": (["financial_loss"], False),
    "attack_trends": (["year"], True),
}


def _malformed(numbers: list[str], may_be_missing: bool) -> Column:
    fault = F.lit(False)
    for name in numbers:
        valid = trimmed(name).rlike(DECIMAL_PATTERN) if name == "financial_loss" else valid_int(name).isNotNull()
        fault = fault | F.when(F.col(name).isNull(), not may_be_missing).otherwise(~valid)
    return fault


def _publish_report(name: str, rows: DataFrame, path: str) -> str:
    """Runs and writes one analysis; returns what became of it."""
    analysis, _ = core.CORE_ANALYSES[name]
    try:
        write_analysis_report(name, analysis(rows), path)
    except FileExistsError:
        return "kept"
    except Exception:
        log.exception("report %s failed", name)
        return "failed"
    return "completed"


def strict_report_run(rows: DataFrame, output_root: str) -> DataFrame:
    """Writes the reports that must not rest on malformed numbers, each only if
    the feed has none that it reads.

    One pass over the feed finds the malformed rows of every analysis.
    Reports go to ``output_root/<analysis>``, each on its own.  Returns one row
    per analysis with the number of malformed rows, the smallest id among them
    and its status: ``stopped`` by malformed rows, ``completed``, ``kept`` when
    an earlier report that must not be replaced is there, or ``failed`` (the
    log has the error).
    """
    faults = {name: _malformed(*needs) for name, needs in STRICT_NUMBERS.items()}
    counts = [F.count_if(fault).alias(f"{name}_rows") for name, fault in faults.items()]
    firsts = [F.min(F.when(fault, F.col("row_id"))).alias(f"{name}_first") for name, fault in faults.items()]
    found = rows.where(data_row(rows)).agg(*counts, *firsts).first()
    outcome = []
    for name in faults:
        malformed = found[f"{name}_rows"]
        status = "stopped" if malformed else _publish_report(name, rows, os.path.join(output_root, name))
        outcome.append((name, status, malformed, found[f"{name}_first"]))
    return rows.sparkSession.createDataFrame(outcome, "analysis string, status string, malformed_rows bigint, first_malformed_row_id bigint")
