"""Data-quality profiles of the deliveries: row verdicts, reconciliation,
line widths, label spellings, repeated records and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from incidentlens.functions.csvline import clean_line, split_csv_line, split_on_every_comma
from incidentlens.functions.identity import record_identity
from incidentlens.functions.parsing import all_null, is_header, key, trimmed, valid_decimal, valid_int
from incidentlens.operators.cleaning import typed_incidents
from incidentlens.schema import FIELDS, HEADER_COUNTRY, LOSS_TYPE, TEXT_FIELDS


def verdict(fields: dict[str, Column] | None = None, header: Column | None = None, empty: Column | None = None, short: Column | None = None,
            loss_type: DecimalType = LOSS_TYPE) -> Column:
    """The first reason a record is not usable, or ``ok``.

    In order: ``header``, ``empty`` (all ten fields null), ``short`` (the
    tenth field missing), then ``bad_year``, ``bad_loss``, ``bad_users`` and
    ``bad_hours`` when that number is not valid, or a loss has no room in
    ``loss_type``.  Defaults read the raw feed columns.
    """
    f = fields or {name: F.col(name) for name in FIELDS}
    header = is_header(f["country"]) if header is None else header
    empty = all_null(f.values()) if empty is None else empty
    short = f["resolution_hours"].isNull() if short is None else short
    return _verdict(header, empty, short, valid_int(f["year"]), valid_decimal(f["financial_loss"], loss_type),
                    valid_int(f["affected_users"]), valid_int(f["resolution_hours"]))


def _verdict(header, empty, short, year, loss, users, hours) -> Column:
    return (
        F.when(header, "header")
        .when(empty, "empty")
        .when(short, "short")
        .when(year.isNull(), "bad_year")
        .when(loss.isNull(), "bad_loss")
        .when(users.isNull(), "bad_users")
        .when(hours.isNull(), "bad_hours")
        .otherwise("ok")
    )


def typed_verdict() -> Column:
    """:func:`verdict` over rows already passed through ``typed_incidents``,
    reusing their parsed values instead of parsing the fields again."""
    return _verdict(
        F.col("is_header"), F.col("is_empty"), ~F.col("has_resolution_hours"),
        F.col("year"), F.col("financial_loss"), F.col("affected_users"), F.col("resolution_hours"),
    )


def incident_row_validation(rows: DataFrame) -> DataFrame:
    """Every feed row with its verdict."""
    return typed_incidents(rows).select("row_id", "file_id", typed_verdict().alias("verdict"))


def malformed_row_summary(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per delivery and verdict, with the sender, to show who sends bad data.

    Rows are counted per (file, verdict) before the join, so only the small
    count table meets the delivery list.
    """
    counts = typed_incidents(rows).groupBy("file_id", typed_verdict().alias("verdict")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(files.select("file_id", "sender"), "file_id", "left").select("file_id", "sender", "verdict", "row_count")


def data_row(rows: DataFrame) -> Column:
    """True for a feed row that carries data: not a header, not all null."""
    return ~is_header("country") & ~all_null(FIELDS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); stored copies of a line are identical."""
    return lines.dropDuplicates(["file_id", "line_no"])


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``fields`` (quote-aware split) and skip flags."""
    cleaned = distinct_lines(lines).withColumn("_line", clean_line("text"))
    fields = split_csv_line("_line")
    return cleaned.select(
        "file_id", "line_no", fields.alias("fields"),
        (trimmed("_line") == "").alias("is_blank"),
        F.coalesce(trimmed(F.get(fields, 0)) == F.lit(HEADER_COUNTRY), F.lit(False)).alias("is_header"),
    )


def file_reconciliation(files: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Each delivery's declared row count against the data rows received."""
    feed = rows.filter(data_row(rows)).groupBy("file_id").agg(F.count(F.lit(1)).alias("_feed_rows"))
    csv = parsed_lines(lines).filter(~F.col("is_blank") & ~F.col("is_header")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_csv_rows")
    )
    joined = files.join(feed, "file_id", "left").join(csv, "file_id", "left")
    received = F.coalesce(F.when(F.col("channel") == "feed", F.col("_feed_rows")).when(F.col("channel") == "csv", F.col("_csv_rows")), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("received_rows") == F.col("declared_rows"), "match")
        .when(F.col("received_rows") < F.col("declared_rows"), "short")
        .otherwise("over")
    )
    return joined.select("file_id", "channel", "declared_rows", received.alias("received_rows")).withColumn("status", status)


def line_width_profile(lines: DataFrame) -> DataFrame:
    """How many distinct lines have each number of fields."""
    return parsed_lines(lines).groupBy(F.size("fields").cast("int").alias("fields")).agg(F.count(F.lit(1)).alias("lines"))


def label_spelling_profile(rows: DataFrame) -> DataFrame:
    """Every raw spelling of each text field with its trimmed form and frequency."""
    data = rows.filter(~is_header("country")).select(*TEXT_FIELDS)
    long = data.unpivot([], list(TEXT_FIELDS), "field", "raw_value")
    counts = long.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("field", "raw_value", key("raw_value").alias("trimmed"), "row_count")


def duplicate_incident_records(rows: DataFrame) -> DataFrame:
    """Sets of records equal in all ten fields and the extra fields, as stored.

    Records are grouped on their 128-bit identity (null equal to null), so
    the shuffle carries four numbers per row, not the record.  Count,
    minimum and distinct count all combine partially before the shuffle, so
    a record repeated a huge number of times does not overload one task.
    """
    h1, h2 = record_identity(FIELDS, "extra_fields")
    data = rows.filter(data_row(rows)).select("row_id", "file_id", h1, h2)
    groups = data.groupBy("_h1", "_h2").agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_id").alias("files"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_row_id", "copies", "files")


def distinct_incidents_by_country(rows: DataFrame) -> DataFrame:
    """Incidents per country beside the count of distinct records among them
    (records compared on their 128-bit identity)."""
    h1, h2 = record_identity(FIELDS)
    data = rows.filter(data_row(rows) & F.col("country").isNotNull()).select(key("country").alias("country"), h1, h2)
    return data.groupBy("country").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("_h1", "_h2").alias("distinct_incidents"),
    )


def late_arrival_profile(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per (UTC year the delivery arrived, incident year), with the lag
    (null when it exceeds 32 bits)."""
    data = rows.filter(~is_header("country")).select("file_id", valid_int("year").alias("year")).filter(F.col("year").isNotNull())
    per_file = data.groupBy("file_id", "year").agg(F.count(F.lit(1)).alias("_n"))
    arrived = files.select("file_id", F.year(F.to_utc_timestamp("received_at", F.current_timezone())).alias("received_year"))
    joined = per_file.join(arrived, "file_id")
    out = joined.groupBy("received_year", "year").agg(F.sum("_n").alias("row_count"))
    return out.select("received_year", "year", F.try_subtract("received_year", "year").alias("lag_years"), "row_count")


def value_occurrences_in_lines(lines: DataFrame, value: str = "Brazil") -> DataFrame:
    """Cells of the stored CSV lines equal to ``value``, splitting on every comma.

    Quotes mean nothing here and every stored copy counts: this is the raw
    line view, independent of CSV parsing and de-duplication.
    """
    cells = split_on_every_comma("text")
    per_line = F.size(F.filter(cells, lambda c: c == F.lit(value)))
    counted = lines.agg(F.sum(per_line).cast("bigint").alias("occurrences"))
    return counted.select(F.lit(value).alias("value"), "occurrences").filter(F.col("occurrences") > 0)
