"""Checks of whole deliveries: whether a re-sent one repeats its original, and
how far the labels of each one differ from everything delivered before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.identity import record_identity
from incidentlens.functions.parsing import trimmed
from incidentlens.plans.quality import data_row
from incidentlens.schema import FIELDS, TEXT_FIELDS


def _stored_records(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id`` and the 128-bit identity of every stored record.

    Feed rows are identified by their fields and extra fields, CSV lines by
    their text; a line that was stored several times counts once.
    """
    feed = rows.select("file_id", *record_identity(FIELDS, "extra_fields"))
    text = [F.xxhash64(F.lit(seed), "text").alias(name) for seed, name in (("line", "_h1"), ("second-line", "_h2"))]
    csv = lines.select("file_id", "line_no", *text).dropDuplicates(["file_id", "line_no"]).drop("line_no")
    return feed.unionByName(csv)


def redelivery_verification(files: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Each re-sent delivery compared, record by record, with the one it repeats.

    Equal records are paired, each used once.  ``status`` is ``exact`` when
    nothing is missing or added, ``changed`` otherwise, and ``no_original``
    when the earlier delivery is not listed.  Only records of deliveries that
    take part are compared, as two hashes each.
    """
    resent = files.where("redelivery_of IS NOT NULL").select("file_id", F.col("redelivery_of").alias("original_id"))
    sides = resent.select(
        F.col("file_id").alias("check"),
        F.explode(F.array(F.struct(F.col("file_id").alias("id"), F.lit(1).alias("again")), F.struct(F.col("original_id").alias("id"), F.lit(0).alias("again")))).alias("side"),
    ).select("check", F.col("side.id").alias("file_id"), "side.again")
    equal = _stored_records(rows, lines).join(sides, "file_id").groupBy("check", "_h1", "_h2").agg(
        F.count_if(F.col("again") == 0).alias("first"), F.count_if(F.col("again") == 1).alias("second")
    )
    counts = equal.groupBy(F.col("check").alias("file_id")).agg(
        F.sum("first").alias("first"), F.sum("second").alias("second"), F.sum(F.least("first", "second")).alias("common")
    )
    known = files.select(F.col("file_id").alias("original_id"), F.lit(True).alias("known"))
    first, second, common = (F.coalesce(c, F.lit(0)) for c in ("first", "second", "common"))
    return resent.join(counts, "file_id", "left").join(known, "original_id", "left").select(
        "file_id",
        "original_id",
        first.alias("original_records"),
        second.alias("resent_records"),
        common.alias("common_records"),
        (first - common).alias("missing_records"),
        (second - common).alias("added_records"),
        F.when(F.col("known").isNull(), "no_original").when((first == common) & (second == common), "exact").otherwise("changed").alias("status"),
    )


def _earlier_total(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``earlier``: the sum of ``value`` over all earlier deliveries with equal ``keys``.

    Days are summed first and deliveries within their day after, so that a
    label found in every delivery is not summed up by a single task.
    """
    within = Window.partitionBy(*keys, "day").orderBy("received_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy(*keys, "day").agg(F.sum(value).alias("of_day")).select(*keys, "day", F.coalesce(F.sum("of_day").over(before), F.lit(0)).alias("days_before"))
    same_day = F.coalesce(F.sum(value).over(within), F.lit(0))
    return counts.withColumn("same_day", same_day).join(days, [*keys, "day"]).withColumn("earlier", F.col("days_before") + F.col("same_day")).drop("same_day", "days_before")


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(18,0)")


def delivery_drift_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per feed delivery and label field, how far its labels differ from all
    earlier deliveries together.

    ``distance`` is half the summed difference of the labels' shares: 0 for
    equal mixes, 1 for mixes without a common label, null for the first
    delivery.  ``new_labels`` counts labels never seen in the field before.
    Null and blank are one label.  Labels that only earlier deliveries hold
    add what the others leave of their shares, so each delivery is compared
    through its own labels only, in whole numbers.
    """
    labels = [F.coalesce(trimmed(name), F.lit("")).alias(name) for name in TEXT_FIELDS]
    long = rows.where(data_row(rows)).select("file_id", *labels).unpivot(["file_id"], list(TEXT_FIELDS), "field", "label")
    feed = files.where("channel = 'feed'").select("file_id", "received_at", F.to_date("received_at").alias("day"))
    counts = long.groupBy("file_id", "field", "label").agg(F.count(F.lit(1)).alias("held")).join(feed, "file_id")
    per_label = _earlier_total(counts, ["field", "label"], "held").select("file_id", "field", "held", F.col("earlier").alias("held_before"))
    sizes = counts.groupBy("file_id", "field", "received_at", "day").agg(F.sum("held").alias("records"))
    sizes = _earlier_total(sizes, ["field"], "records").select("file_id", "field", "records", F.col("earlier").alias("earlier_records"))

    before = _whole("held_before") * _whole("records")
    apart = F.abs(_whole("held") * _whole("earlier_records") - before) - before
    both = _whole("records") * _whole("earlier_records")
    return (
        per_label.join(sizes, ["file_id", "field"])
        .groupBy("file_id", "field", "records", "earlier_records")
        .agg(F.count_if(F.col("held_before") == 0).alias("new_labels"), F.sum(apart).alias("apart"))
        .select(
            "file_id", "field", "records", "earlier_records", "new_labels",
            F.when(F.col("earlier_records") > 0, (both + F.col("apart")).cast("double") / (2 * both.cast("double"))).alias("distance"),
        )
    )
