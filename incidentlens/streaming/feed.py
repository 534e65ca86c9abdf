"""Structured Streaming jobs over landing folders of incident deliveries.

Feed rows land as Parquet files (the ``incident_rows`` schema) in a landing
folder, oldest first; CSV deliveries land as Parquet files of
``incident_lines``.  Each job reads its folder as a file stream, keeps its
progress and state in a checkpoint folder, and writes through an
exactly-once sink: the file sink, or ``foreachBatch`` writes published per
batch id, so a batch replayed after a failure keeps its first output.
Jobs run with an available-now trigger (process what has landed, then
stop) or any processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incidentlens.functions.identity import record_identity
from incidentlens.functions.parsing import is_header, key, present, valid_decimal
from incidentlens.plans.ingest import quarantined_lines, typed_incident_lines
from incidentlens.plans.quality import data_row
from incidentlens.schema import INCIDENT_LINES_SCHEMA, INCIDENT_ROWS_SCHEMA
from incidentlens.sources.publish import publish


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed rows landing in ``landing_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(INCIDENT_ROWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """CSV delivery lines landing in ``landing_dir``, oldest deliveries first.

    A batch takes whole deliveries up to ``bytes_per_batch``, so that many
    small ones cost few batches; ``files_per_batch`` limits their number instead.
    """
    reader = spark.readStream.schema(INCIDENT_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- incident counts per country -------------------------------------------------


def country_counts(stream: DataFrame) -> DataFrame:
    """Running incident count per trimmed country (stateful aggregation)."""
    rows = stream.filter(present("country") & ~is_header("country"))
    return rows.groupBy(key("country").alias("country")).agg(F.count(F.lit(1)).alias("incidents"))


def start_incidents_by_country(
    stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keeps per-country counts up to date; after each micro-batch the full
    table of counts is published as ``output_dir/batch_id=<n>``.

    The counts live in the state store of ``checkpoint``; one row per
    country, so each snapshot is small.  A replayed batch rewrites its own
    snapshot, so readers of the newest snapshot never see a double count.
    """

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch finds its snapshot in place and leaves it.
        publish(batch.sparkSession, os.path.join(output_dir, f"batch_id={batch_id}"), lambda folder: batch.write.parquet(folder))

    writer = country_counts(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot)
    return _start(writer, available_now, processing_time)


def latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published snapshot of a snapshot-publishing job."""
    snapshots = spark.read.parquet(output_dir)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


# --- hourly loss per attack type -------------------------------------------------


def hourly_loss(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Incidents and exact loss per attack type per UTC clock hour of landing.

    The watermark trails the latest landing time by ``lateness``; a window
    is final, and emitted once, when the watermark passes its end.
    """
    watermarked = stream.withWatermark("ingested_at", lateness)
    rows = watermarked.filter(present("attack_type") & ~is_header("country"))
    agg = rows.groupBy(F.window("ingested_at", "1 hour"), key("attack_type").alias("attack_type")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(valid_decimal("financial_loss")).alias("_loss"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), "attack_type", "incidents", F.col("_loss").cast("double").alias("total_loss")
    )


def start_loss_by_attack_hourly(
    stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Appends each finished hourly window to a Parquet table (file sink, exactly once)."""
    writer = hourly_loss(stream).writeStream.outputMode("append").format("parquet").option("path", output_dir).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, available_now, processing_time)


# --- dropping repeated records within a horizon -----------------------------------

# State groups of the record dedup; a fixed number, whatever the session settings.
DEDUP_BUCKETS = 256
_DEDUP_OUT = "row_id long, file_id long, ingested_at timestamp"
_DEDUP_STATE = "h1 array<long>, h2 array<long>, last_kept array<long>"


def _keep_first_in_horizon(horizon_micros: int):
    """The per-bucket state function of :func:`start_dedup` (a closure, so it
    ships to Python workers by value).

    State: for each record kept within the horizon, its identity and the
    landing time of its last kept copy.  Records are handled with array
    operations; only records with several copies in one batch are walked
    one copy at a time.
    """

    def keep(key_values, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        rows = rows.sort_values(["_h1", "_h2", "_t", "row_id"], kind="stable", ignore_index=True)
        if state.exists:
            h1s, h2s, lasts = state.get
            known = pd.DataFrame({"_h1": np.asarray(h1s, dtype="int64"), "_h2": np.asarray(h2s, dtype="int64"),
                                  "_last": np.asarray(lasts, dtype="int64")})
        else:
            known = pd.DataFrame({"_h1": np.array([], dtype="int64"), "_h2": np.array([], dtype="int64"),
                                  "_last": np.array([], dtype="int64")})
        t = rows["_t"].to_numpy()
        h1 = rows["_h1"].to_numpy()
        h2 = rows["_h2"].to_numpy()
        first = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
        starts = np.flatnonzero(first)
        sizes = np.diff(np.r_[starts, len(rows)])
        prev = rows.loc[starts, ["_h1", "_h2"]].merge(known, on=["_h1", "_h2"], how="left")["_last"].to_numpy()
        has_prev = ~pd.isna(prev)
        prev_val = np.where(has_prev, prev, 0).astype("int64")
        keep_mask = np.zeros(len(rows), dtype=bool)
        last = np.where(has_prev, prev_val, np.iinfo("int64").min)
        # Records with one copy in this batch: decided with array operations.
        single = sizes == 1
        keep_single = single & (~has_prev | (t[starts] - prev_val > horizon_micros))
        keep_mask[starts[keep_single]] = True
        last[keep_single] = t[starts[keep_single]]
        # Records with several copies here: walk the copies, skipping ahead.
        for g in np.flatnonzero(~single):
            s_, e_ = starts[g], starts[g] + sizes[g]
            current = None if not has_prev[g] else int(prev_val[g])
            i = s_
            while i < e_:
                if current is None or t[i] - current > horizon_micros:
                    keep_mask[i] = True
                    current = int(t[i])
                    i += 1
                else:
                    i = s_ + int(np.searchsorted(t[s_:e_], current + horizon_micros, side="right"))
            last[g] = current
        touched = pd.DataFrame({"_h1": h1[starts], "_h2": h2[starts], "_last": last})
        merged = pd.concat([known, touched], ignore_index=True).drop_duplicates(["_h1", "_h2"], keep="last")
        # Entries older than the horizon before the watermark can no longer
        # suppress a row, since rows arrive at or after the watermark.
        floor = state.getCurrentWatermarkMs() * 1000 - horizon_micros
        live = merged[merged["_last"] >= floor]
        if len(live):
            state.update((live["_h1"].tolist(), live["_h2"].tolist(), live["_last"].tolist()))
            newest = int(live["_last"].max())
            state.setTimeoutTimestamp(max(newest // 1000 + horizon_micros // 1000, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        kept = rows[keep_mask]
        if len(kept):
            yield kept[["row_id", "file_id", "ingested_at"]]

    return keep


def start_dedup(
    stream: DataFrame,
    output_dir: str,
    checkpoint: str,
    horizon_hours: int = 24,
    buckets: int = DEDUP_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps a record unless an equal record (all ten fields as stored, null
    equal to null) was kept at most ``horizon_hours`` earlier.

    Records are spread over ``buckets`` state groups by their 128-bit
    identity (:func:`incidentlens.functions.identity.record_identity`);
    each group keeps the last kept landing time of its records and forgets
    a record once the watermark is a full horizon past it, so state never
    outlives the horizon.  Rows arrive in landing order, and the watermark
    stays a second behind, since Spark drops rows that are not later than it.
    A record repeated very often stays one entry.  ``buckets`` must stay the
    same for as long as the checkpoint is used.
    """
    horizon = horizon_hours * 3600 * 1_000_000
    h1, h2 = record_identity()
    rows = stream.withWatermark("ingested_at", "1 second").filter(data_row(stream))
    keyed = rows.select("row_id", "file_id", "ingested_at", F.unix_micros("ingested_at").alias("_t"), h1, h2)
    keyed = keyed.withColumn("_bucket", F.pmod(F.col("_h1"), F.lit(buckets)))
    kept = keyed.groupBy("_bucket").applyInPandasWithState(
        _keep_first_in_horizon(horizon), _DEDUP_OUT, _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = kept.writeStream.outputMode("append").format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


# --- first sighting of each pattern ------------------------------------------------

_FIRST_OUT = "country string, attack_type string, vulnerability string, first_row_id long, first_ingested_at timestamp"
_FIRST_STATE = "seen boolean"


def _first_in_landing_order():
    """The per-pattern state function of :func:`start_pattern_first_seen`."""

    def emit(key_values, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for b in batches:
            if not len(b):
                continue
            top = b.iloc[np.lexsort((b["row_id"].to_numpy(), b["_t"].to_numpy()))[0]]
            if best is None or (top["_t"], top["row_id"]) < (best["_t"], best["row_id"]):
                best = top
        if best is None or state.exists:
            return
        state.update((True,))
        country, attack_type, vulnerability = key_values
        yield pd.DataFrame(
            {
                "country": [country],
                "attack_type": [attack_type],
                "vulnerability": [vulnerability],
                "first_row_id": [best["row_id"]],
                "first_ingested_at": [best["ingested_at"]],
            }
        )

    return emit


def start_pattern_first_seen(
    stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Emits each (country, attack type, vulnerability) once, with its first
    row in landing order; the state holds one flag per combination seen."""
    rows = stream.filter(present("country") & present("attack_type") & present("vulnerability") & ~is_header("country"))
    keyed = rows.select(
        key("country").alias("country"), key("attack_type").alias("attack_type"), key("vulnerability").alias("vulnerability"),
        "row_id", "ingested_at", F.unix_micros("ingested_at").alias("_t"),
    )
    alerts = keyed.groupBy("country", "attack_type", "vulnerability").applyInPandasWithState(
        _first_in_landing_order(), _FIRST_OUT, _FIRST_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


# --- CSV deliveries into the incident table ----------------------------------------


def start_file_ingest(
    stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Types each newly landed CSV delivery into the incident table.

    Every micro-batch (one or more whole deliveries) is parsed, de-duplicated on
    (file_id, line_no), typed and written as ``batch_id=<n>`` of the table
    and of the quarantine.  A replayed batch finds its folders already
    published and leaves them, so each delivery is loaded exactly once.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = typed_incident_lines(batch).persist()
        try:
            table = typed.drop("reason", "_fields")
            quarantined = quarantined_lines(typed)
            publish(spark, os.path.join(table_dir, f"batch_id={batch_id}"), lambda folder: table.write.parquet(folder))
            publish(spark, os.path.join(quarantine_dir, f"batch_id={batch_id}"), lambda folder: quarantined.write.parquet(folder))
        finally:
            typed.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _start(writer, available_now, processing_time)
