"""Sinks: ``key<TAB>value`` text reports and round-tripped summary tables.

A report is written in ascending key order: a global sort range-partitions
the rows, so part files in name order hold ascending keys.  Values may span
several lines; the text writer keeps embedded newlines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.csvline import clean_line, split_csv_line, split_plain
from incidentlens.schema import FIELDS
from incidentlens.sources.publish import publish_new, publish_replacing

# Report folders of the counting reports are never replaced: a rerun into an
# existing folder fails.  The other reports replace their folder, keeping
# the previous one under ``_previous`` (see :mod:`incidentlens.sources.publish`).
REFUSE_EXISTING = "refuse"
REPLACE_EXISTING = "replace"
# A report of up to this size is one file.
FILE_BYTES = 128 << 20


def write_report(
    df: DataFrame,
    path: str,
    order_keys: Sequence[str],
    key: str = "key",
    value: str = "value",
    mode: str = REPLACE_EXISTING,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Writes ``key<TAB>value`` lines sorted by ``order_keys`` (nulls first).

    The lines are measured first: up to ``file_bytes`` go to one sorted file,
    more to as many files of about that size, in key order by name, each
    sorted by a task of its own.
    """
    line = F.concat(F.coalesce(F.col(key), F.lit("")), F.lit("\t"), F.coalesce(F.col(value), F.lit("")))
    places = [f"_order_{i}" for i in range(len(order_keys))]
    order = [F.col(place).asc_nulls_first() for place in places]

    def write(folder: str) -> None:
        lines = df.select(*[F.col(k).alias(place) for k, place in zip(order_keys, places)], line.alias("value")).persist()
        try:
            size = lines.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 0
            ranged = lines.repartition(1) if size <= file_bytes else lines.repartitionByRange(-(-size // file_bytes), *order)
            ranged.sortWithinPartitions(*order).select("value").write.text(folder)
        finally:
            lines.unpersist()

    if mode == REFUSE_EXISTING:
        publish_new(df.sparkSession, path, write)
    else:
        publish_replacing(df.sparkSession, path, write)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads a report back as one row per text line, in file order."""
    return spark.read.text(path)


def write_summary_table(summary: DataFrame, path: str) -> None:
    """Saves a first-level summary as Parquet for later rankings (a new folder)."""
    publish_new(summary.sparkSession, path, lambda folder: summary.write.parquet(folder))


def summary_table_roundtrip(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Writes the summary and returns it as read back from storage."""
    write_summary_table(summary, path)
    return spark.read.schema(summary.schema).parquet(path)


def read_incidents_csv(spark: SparkSession, path: str, header: bool = True, quote: str | None = '"') -> DataFrame:
    """Reads comma-separated incident records by position as ten text columns.

    A blank field is an empty string; a field that the line doesn't reach is
    null, as are blank ones at its end.  Extra fields are ignored.  With
    ``header``, the first line of each file is skipped.  Without a ``quote``
    every comma separates fields.
    """
    # Read as one column, so that Spark finds the headers and splits large files.
    whole_lines = {"header": header, "sep": "\x01", "quote": "", "mode": "PERMISSIVE"}
    lines = spark.read.schema("line string").options(**whole_lines).csv(path)
    fields = split_csv_line(clean_line("line")) if quote else split_plain(clean_line("line"))
    return lines.select(fields.alias("fields")).select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)])


def read_text_fields(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Reads text lines of any width as ``fields: array<string>``, split on
    ``sep`` as it stands and without trailing empty fields."""
    return spark.read.text(path).select(split_plain("value", sep).alias("fields"))
