"""Loading deliveries into the typed incident table, with a quarantine.

Feed rows and CSV lines both end as one typed row per record: text fields
trimmed (blank is null), year, affected users and hours as integers, loss as
a decimal rounded half up to six places; an invalid or absent number is
null, and so is a loss of more than twelve digits before its fraction.  Records that are short or hold an invalid number are also written to
a quarantine with the reason, so nothing is silently lost.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from incidentlens.config import materialize
from incidentlens.functions.parsing import key, valid_decimal, valid_int
from incidentlens.operators.ordering import sequence_number
from incidentlens.operators.cleaning import typed_incidents
from incidentlens.plans.quality import parsed_lines, typed_verdict, verdict
from incidentlens.schema import FIELDS, STORED_LOSS_TYPE, TEXT_FIELDS
from incidentlens.sources.publish import folder_names, move_into_place, publish_new, staging_path

log = logging.getLogger(__name__)

# Reasons a record is quarantined, in the order they are checked.
QUARANTINE_REASONS = ("short", "bad_year", "bad_loss", "bad_users", "bad_hours")


def typed_fields(f: dict[str, Column]) -> list[Column]:
    """The ten typed columns of the incident table from raw field columns."""
    out = []
    for name in FIELDS:
        if name in TEXT_FIELDS:
            out.append(key(f[name]).alias(name))
        elif name == "financial_loss":
            out.append(valid_decimal(f[name], STORED_LOSS_TYPE).alias(name))
        else:
            out.append(valid_int(f[name]).alias(name))
    return out


def typed_incident_rows(rows: DataFrame) -> DataFrame:
    """Feed rows (headers and all-null rows removed) as typed incident rows,
    with ``reason`` set for rows to quarantine (null for clean rows) and their
    fields as stored in ``_raw``."""
    typed = typed_incidents(rows).filter(~F.col("is_header") & ~F.col("is_empty"))
    typed = typed.withColumn("financial_loss", F.col("financial_loss").try_cast(STORED_LOSS_TYPE))
    v = typed_verdict()
    return typed.select(
        "row_id", "file_id", "line_no", "ingested_at", *FIELDS,
        F.when(v != "ok", v).alias("reason"),
        F.when(v != "ok", F.struct(*[F.col(f"raw_{name}").alias(name) for name in FIELDS])).alias("_raw"),
    )


def quarantined_rows(typed: DataFrame) -> DataFrame:
    """The rows of :func:`typed_incident_rows` that have a reason, with their fields as stored."""
    return typed.filter(F.col("reason").isNotNull()).select("row_id", "file_id", "line_no", "_raw.*", "reason")


def ingest_incident_rows(rows: DataFrame, table_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The typed incident table of the feed; written to ``table_path`` and its
    quarantine (rows with a reason, raw fields kept) to ``quarantine_path``
    when given.  Returns the table as read back when written."""
    return _publish_incidents(typed_incident_rows(rows), ["reason", "_raw"], quarantined_rows, table_path, quarantine_path)


def _publish_incidents(
    typed: DataFrame, extra: list[str], quarantined: Callable[[DataFrame], DataFrame], table_path: str | None, quarantine_path: str | None
) -> DataFrame:
    """Writes the table and its quarantine from one parse of the records."""
    spark, schema = typed.sparkSession, typed.drop(*extra).schema
    if not table_path and not quarantine_path:
        return typed.drop(*extra)
    typed = typed.persist(StorageLevel.DISK_ONLY) if table_path and quarantine_path else typed
    try:
        if quarantine_path:
            publish_new(spark, quarantine_path, lambda folder: quarantined(typed).write.parquet(folder))
        if table_path:
            publish_new(spark, table_path, lambda folder: typed.drop(*extra).write.parquet(folder))
    finally:
        typed.unpersist()
    return spark.read.schema(schema).parquet(table_path) if table_path else typed.drop(*extra)


def _line_fields(fields: Column) -> dict[str, Column]:
    return {name: F.get(fields, i) for i, name in enumerate(FIELDS)}


def typed_incident_lines(lines: DataFrame) -> DataFrame:
    """Distinct CSV lines (blank and header lines skipped) as typed incident
    rows, with ``reason`` for lines to quarantine."""
    parsed = parsed_lines(lines).filter(~F.col("is_blank") & ~F.col("is_header"))
    f = _line_fields(F.col("fields"))
    reason = verdict(f, header=F.lit(False), empty=F.lit(False), short=F.size("fields") < len(FIELDS), loss_type=STORED_LOSS_TYPE)
    return parsed.select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), *typed_fields(f),
        F.when(reason != "ok", reason).alias("reason"),
        F.col("fields").alias("_fields"),
    )


def quarantined_lines(typed: DataFrame) -> DataFrame:
    """The lines of :func:`typed_incident_lines` that have a reason, with all their fields."""
    return typed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", F.col("_fields").alias("fields"), "reason")


def ingest_incident_lines(lines: DataFrame, table_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The typed incident table of the CSV exports; the quarantine keeps the
    parsed fields and the reason."""
    return _publish_incidents(typed_incident_lines(lines), ["reason", "_fields"], quarantined_lines, table_path, quarantine_path)


LOAD_LOG_SCHEMA = "file_id bigint, load_seq int, rows_loaded bigint"
# Most rows and deliveries that one job of the incremental load takes, and rows of a delivery per file.
ROWS_PER_JOB = 500_000_000
DELIVERIES_PER_JOB = 5_000
ROWS_PER_FILE = 2_000_000


def feed_delivery_order(files: DataFrame) -> DataFrame:
    """(file_id, load_seq) of every feed delivery, numbered from 1 in
    arrival order (received_at, then file_id)."""
    feed = files.filter(F.col("channel") == "feed").select("file_id", "received_at")
    numbered = sequence_number(feed, ["received_at", "file_id"], "load_seq")
    return numbered.select("file_id", F.col("load_seq").cast("int").alias("load_seq"))


def read_load_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The load log, empty when nothing was loaded yet."""
    try:
        return spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)


def _loads(pending: Iterable[Row], rows_per_job: int, deliveries_per_job: int) -> Iterator[list[Row]]:
    """Cuts deliveries, in order, into jobs of at most so many rows and
    deliveries; one with more rows forms a job of its own."""
    job, size = [], 0
    for delivery in pending:
        if job and (size + delivery["stored_rows"] > rows_per_job or len(job) == deliveries_per_job):
            yield job
            job, size = [], 0
        job.append(delivery)
        size += delivery["stored_rows"]
    if job:
        yield job


def incremental_file_ingest(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    table_path: str,
    log_path: str,
    quarantine_path: str,
    deliveries_per_job: int = DELIVERIES_PER_JOB,
    stop_after: int | None = None,
    rows_per_job: int = ROWS_PER_JOB,
) -> DataFrame:
    """Loads feed deliveries in arrival order and returns the load log.

    Deliveries not yet in the load log are taken in arrival order, as many per
    Spark job as hold ``rows_per_job`` rows, so the number of passes over the
    feed follows its size and not the number of deliveries.  Each job parses
    its rows once, writes them to a staging folder and then renames each
    delivery's folder into place as the ``file_id=<id>`` partition of the
    incident table (likewise for the quarantine).  Output of an interrupted
    attempt stays in staging and never reaches the table; a delivery already
    in place is kept, never doubled.  Only then are the deliveries appended to
    the load log, one line each with its position in arrival order.  A restart
    skips logged deliveries, so every delivery is loaded exactly once whatever
    stops happen.  ``stop_after`` ends the run after that many deliveries, as a
    planned stop.

    The delivery list stays distributed: the driver reads it part by part and
    holds the ids of one job.  A delivery without data rows is logged with 0.
    """
    order = feed_delivery_order(files)
    sizes = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    waiting = order.join(read_load_log(spark, log_path).select("file_id"), "file_id", "left_anti").join(sizes, "file_id", "left")
    pending = materialize(waiting.fillna(0, ["stored_rows"])).orderBy("load_seq")
    for job in _loads(islice(pending.toLocalIterator(), stop_after), rows_per_job, deliveries_per_job):
        loaded = _load_deliveries(rows, [d["file_id"] for d in job if d["stored_rows"]], table_path, quarantine_path)
        entries = [(d["file_id"], d["load_seq"], loaded.get(d["file_id"], 0)) for d in job]
        spark.createDataFrame(entries, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
        log.info("loaded %d deliveries, up to number %d", len(job), job[-1]["load_seq"])
    return read_load_log(spark, log_path)


def _load_deliveries(rows: DataFrame, ids: list[int], table_path: str, quarantine_path: str) -> dict[int, int]:
    """Puts the deliveries' rows in place and returns how many each has in the table."""
    if not ids:
        return {}
    spark = rows.sparkSession
    # A delivery goes to few files, and a very large one to several tasks.
    part = F.floor(F.col("line_no") / ROWS_PER_FILE)
    typed = typed_incident_rows(rows.filter(F.col("file_id").isin(ids))).repartition("file_id", part).persist(StorageLevel.DISK_ONLY)
    try:
        for output, root in ((typed.drop("reason", "_raw"), table_path), (quarantined_rows(typed), quarantine_path)):
            staging = staging_path(spark, os.path.join(root, "batch"))
            output.write.partitionBy("file_id").parquet(staging)
            for name in folder_names(spark, staging):
                # A delivery published by an interrupted earlier run keeps that output.
                move_into_place(spark, os.path.join(staging, name), os.path.join(root, name))
        return {r["file_id"]: r["n"] for r in typed.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        typed.unpersist()
