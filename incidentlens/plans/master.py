"""The master table of incidents, and standard forms of their labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from incidentlens.functions.csvline import clean_line, split_csv_line
from incidentlens.functions.parsing import TRIM_CHARS, all_null, is_header, key, valid_decimal, valid_int
from incidentlens.operators.ranking import top_k_per_group
from incidentlens.plans.quality import distinct_lines
from incidentlens.schema import FIELDS, HEADER_COUNTRY, TEXT_FIELDS
from incidentlens.sources.publish import publish_new

def _typed(name: str) -> Column:
    if name in TEXT_FIELDS:
        return key(name)
    return valid_decimal(name) if name == "financial_loss" else valid_int(name)


def _parsed_records(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """All records of the feed and the CSV exports but headers and empty ones,
    typed, with the ``reason`` and the fields as sent of those not usable."""
    fields = split_csv_line(clean_line("text"))
    csv = distinct_lines(lines).select("file_id", "line_no", fields.alias("f"))
    csv = csv.select("file_id", "line_no", *[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)])
    records = rows.select("file_id", "line_no", *FIELDS).unionByName(csv).where(~is_header("country"))
    records = records.where(F.coalesce(*[key(name) for name in FIELDS]).isNotNull())
    typed = records.select("file_id", "line_no", F.array(*FIELDS).alias("sent"), *[_typed(name).alias(name) for name in FIELDS])
    reason = (
        F.when(F.get("sent", F.lit(len(FIELDS) - 1)).isNull(), "short")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("financial_loss").isNull(), "bad_loss")
        .when(F.col("affected_users").isNull(), "bad_users")
        .when(F.col("resolution_hours").isNull(), "bad_hours")
    )
    typed = typed.withColumn("reason", reason)
    return typed.withColumn("sent", F.when(F.col("reason").isNotNull(), F.col("sent")))


def _incidents(records: DataFrame, files: DataFrame) -> DataFrame:
    """The usable records counted per incident.

    They are dealt by their fields alone, so that one move of the wide records
    serves both counts: per delivery and per incident.
    """
    usable = records.where("reason IS NULL").select(*FIELDS, "file_id").repartition(*FIELDS)
    per_delivery = usable.groupBy(*FIELDS, "file_id").agg(F.count(F.lit(1)).alias("held"))
    return per_delivery.join(files.select("file_id", "received_at"), "file_id", "left").groupBy(*FIELDS).agg(
        F.sum("held").alias("copies"), F.count("file_id").alias("deliveries"), F.min("received_at").alias("first_received_at")
    )


def incident_master_table(files: DataFrame, rows: DataFrame, lines: DataFrame, records_path: str, quarantine_path: str, table_path: str) -> DataFrame:
    """Every incident of the feed and the CSV exports once, with the number of
    its records and deliveries and when the first of them was received.

    Records with equal typed fields are one incident.  All records are parsed
    once into ``records_path``; those left out go to ``quarantine_path`` with
    the reason, and the incidents to ``table_path`` (all new folders).
    """
    spark = rows.sparkSession
    parsed = _parsed_records(rows, lines)
    publish_new(spark, records_path, lambda folder: parsed.write.parquet(folder))
    records = spark.read.schema(parsed.schema).parquet(records_path)
    left_out = records.where("reason IS NOT NULL").select("file_id", "line_no", "sent", "reason")
    publish_new(spark, quarantine_path, lambda folder: left_out.write.parquet(folder))

    table = _incidents(records, files)
    publish_new(spark, table_path, lambda folder: table.write.parquet(folder))
    return spark.read.schema(table.schema).parquet(table_path)


# Control characters and all Unicode white space.
_SPACES = TRIM_CHARS + "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _label(name: str) -> Column:
    """The label without white space of any kind around it; blank is null."""
    label = F.btrim(name, F.lit(_SPACES))
    return F.when(label != "", label)


@F.pandas_udf(StringType())
def _spelling_key(labels: pd.Series) -> pd.Series:
    """Equal for labels that differ only in case, apostrophe or Unicode form."""
    return labels.map(lambda label: unicodedata.normalize("NFC", label.replace("’", "'").lower()))


def standard_labels(labels: DataFrame) -> DataFrame:
    """``field, label, standard`` for every spelling in the label columns: the
    spelling among its variants that most rows hold, or the smallest of those."""
    long = labels.select(*TEXT_FIELDS).unpivot([], list(TEXT_FIELDS), "field", "label").where("label IS NOT NULL")
    counts = long.groupBy("field", "label").agg(F.count(F.lit(1)).alias("held"))
    variants = counts.withColumn("variant", _spelling_key("label"))
    best = top_k_per_group(variants, ["field", "variant"], [F.col("held").desc(), F.col("label").asc()], 1)
    return variants.join(best.select("field", "variant", F.col("label").alias("standard")), ["field", "variant"]).select("field", "label", "standard")


def standardized_incident_labels(rows: DataFrame, table_path: str) -> DataFrame:
    """Every feed row's labels in their standard form.

    The table of all spellings and their standard forms is written to
    ``table_path`` (a new folder).  Spellings are few, so Python sees them
    only; the rows are matched with those that change.
    """
    spark = rows.sparkSession
    labels = rows.where(~all_null(FIELDS)).select("row_id", *[_label(name).alias(name) for name in TEXT_FIELDS])
    labels = labels.where(F.col("country").isNull() | (F.col("country") != HEADER_COUNTRY))
    standard = standard_labels(labels)
    publish_new(spark, table_path, lambda folder: standard.write.parquet(folder))
    changed = spark.read.schema(standard.schema).parquet(table_path).where("label != standard")
    for name in TEXT_FIELDS:
        forms = changed.where(F.col("field") == name).select(F.col("label").alias(name), F.col("standard").alias(f"standard_{name}"))
        labels = labels.join(forms, name, "left")
    return labels.select("row_id", *[F.coalesce(f"standard_{name}", name).alias(name) for name in TEXT_FIELDS])
