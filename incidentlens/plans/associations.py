"""Association rules between the attributes of incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.config import materialize
from incidentlens.functions.parsing import is_header, key
from incidentlens.schema import TEXT_FIELDS


def _values(value_of) -> Column:
    """One text per field; attributes are never blank, so blank stands for none."""
    return F.array(*[F.coalesce(value_of(name), F.lit("")) for name in TEXT_FIELDS])


def frequent_combinations(rows: DataFrame, min_percent: int) -> tuple[DataFrame, int]:
    """Values of one or more fields that at least ``min_percent`` of all
    incidents hold together, null standing for fields left out, and the
    number of incidents.

    Incidents are counted per distinct set of attributes first, so only those
    counts are grouped by every choice of fields.
    """
    attributes = rows.where(~is_header("country")).select(*[key(name).alias(name) for name in TEXT_FIELDS])
    held = attributes.where(F.coalesce(*TEXT_FIELDS).isNotNull()).groupBy(*TEXT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    held = materialize(held)
    total = held.agg(F.sum("n")).first()[0] or 0
    combined = held.cube(*TEXT_FIELDS).agg(F.sum("n").alias("incidents"), *[F.grouping(name).alias(f"without_{name}") for name in TEXT_FIELDS])
    for name in TEXT_FIELDS:
        # A missing value is no attribute to combine with.
        combined = combined.where((F.col(f"without_{name}") == 1) | F.col(name).isNotNull())
    frequent = combined.where((F.col("incidents") * 100 >= F.lit(total) * min_percent) & F.coalesce(*TEXT_FIELDS).isNotNull())
    return materialize(frequent.select(*TEXT_FIELDS, "incidents")), total


def incident_association_rules(rows: DataFrame, min_percent: int = 1, min_confidence_percent: int = 50) -> DataFrame:
    """Which attributes of an incident predict a further one.

    A rule's condition is one to five attributes (null: the field is not part
    of it), its outcome one attribute of another field.  It is returned when
    ``min_percent`` of all incidents hold condition and outcome, and
    ``min_confidence_percent`` of those meeting the condition hold the outcome.
    """
    frequent, total = frequent_combinations(rows, min_percent)
    outcomes = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in TEXT_FIELDS])
    rules = frequent.withColumn("outcome", F.explode(outcomes)).where("outcome.value IS NOT NULL")
    rules = rules.select(
        "incidents",
        F.col("outcome.field").alias("outcome_field"),
        F.col("outcome.value").alias("outcome_value"),
        *[F.when(F.col("outcome.field") != name, F.col(name)).alias(name) for name in TEXT_FIELDS],
    )
    rules = rules.withColumn("condition", _values(F.col)).withColumn(
        "alone", _values(lambda name: F.when(F.col("outcome_field") == name, F.col("outcome_value")))
    )
    # Whatever holds a frequent combination's part is at least as frequent, so both counts are at hand.
    counts = frequent.select(_values(F.col).alias("condition"), F.col("incidents").alias("meeting"))
    shares = counts.toDF("alone", "holding")
    confidence = F.col("incidents") / F.col("meeting")
    return (
        rules.join(counts, "condition")
        .join(shares, "alone")
        .where(F.col("incidents") * 100 >= F.col("meeting") * min_confidence_percent)
        .select(
            *TEXT_FIELDS, "outcome_field", "outcome_value", "incidents",
            confidence.alias("confidence"), (confidence / (F.col("holding") / F.lit(total))).alias("lift"),
        )
    )
