"""The twelve core incident analyses.

Each takes the feed rows (``incident_rows`` as read by
:func:`incidentlens.sources.tables.read_incident_rows`, or the same rows
already passed through :func:`incidentlens.operators.cleaning.typed_incidents`)
and returns a typed DataFrame.  Every analysis types and validates only the fields it reads, so
a bad loss value does not remove a row from a count by country.

Shared rules: repeated header rows (trimmed country ``Country``) are
ignored; a row counts only when every field the analysis reads was
delivered and every number it reads is valid; keys are trimmed and a blank
key is null, forming its own group; repeated records each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.parsing import exact_ratio, has_delimiter_or_space, mean
from incidentlens.operators.cleaning import count_matching_cells, raw_field, usable
from incidentlens.operators.ranking import top_k_per_group
from incidentlens.operators.trends import trend_summary
from incidentlens.schema import FIELDS


def _n():
    """Row count of the group."""
    return F.count(F.lit(1))


def incidents_by_country(rows: DataFrame) -> DataFrame:
    """Incident count per country (rows with a delivered country)."""
    df = usable(rows, text=["country"]).filter(~F.col("is_empty"))
    return df.groupBy("country").agg(_n().alias("incidents"))


def incidents_by_attack_type(rows: DataFrame) -> DataFrame:
    """Incident count per attack type; short rows without one are left out."""
    df = usable(rows, text=["attack_type"])
    return df.groupBy("attack_type").agg(_n().alias("incidents"))


# Column of a typed table holding, per row, the cells equal to the searched value.
VALUE_CELLS = "_value_cells"


def value_occurrences(rows: DataFrame, value: str = "Brazil") -> DataFrame:
    """How many cells anywhere in the feed equal ``value`` exactly.

    Cells are the ten fields and every extra field of every row, header
    rows included; no trimming or case folding.  One row when the count is
    positive, none otherwise.
    """
    if VALUE_CELLS in rows.columns:
        cells = F.col(VALUE_CELLS)
    else:
        extra = "extra_fields" if "extra_fields" in rows.columns else None
        cells = count_matching_cells(FIELDS, value, extra)
    counted = rows.agg(F.sum(cells).cast("bigint").alias("occurrences"))
    return counted.select(F.lit(value).alias("value"), "occurrences").filter(F.col("occurrences") > 0)


def max_affected_users_by_year(rows: DataFrame) -> DataFrame:
    """Largest affected-user count in a single incident per year, never below 0."""
    df = usable(rows, numbers=["year", "affected_users"])
    return df.groupBy("year").agg(F.greatest(F.max("affected_users"), F.lit(0)).alias("max_affected_users"))


def resolution_by_vulnerability(rows: DataFrame) -> DataFrame:
    """Mean resolution hours and incident count per vulnerability."""
    df = usable(rows, text=["vulnerability"], numbers=["resolution_hours"])
    return df.groupBy("vulnerability").agg(
        mean(F.sum("resolution_hours"), _n()).alias("avg_resolution_hours"),
        _n().alias("incidents"),
    )


def impact_by_industry(rows: DataFrame) -> DataFrame:
    """Mean affected users and mean financial loss per target industry."""
    df = usable(rows, text=["target_industry"], numbers=["financial_loss", "affected_users"])
    return df.groupBy("target_industry").agg(
        mean(F.sum(F.col("affected_users").cast("bigint")), _n()).alias("avg_affected_users"),
        mean(F.sum("financial_loss"), _n()).alias("avg_loss"),
    )


def resolution_and_loss_by_country_attack(rows: DataFrame) -> DataFrame:
    """Per country and attack type: mean resolution hours, total loss, count.

    A row with either number invalid is left out entirely.
    """
    df = usable(rows, text=["country", "attack_type"], numbers=["financial_loss", "resolution_hours"])
    return df.groupBy("country", "attack_type").agg(
        mean(F.sum("resolution_hours"), _n()).alias("avg_resolution_hours"),
        F.sum("financial_loss").cast("double").alias("total_loss"),
        _n().alias("incidents"),
    )


def resolution_by_defense_source(rows: DataFrame) -> DataFrame:
    """Mean resolution hours and incident count per defense and attack source."""
    df = usable(rows, text=["defense", "attack_source"], numbers=["resolution_hours"])
    return df.groupBy("defense", "attack_source").agg(
        mean(F.sum("resolution_hours"), _n()).alias("avg_resolution_hours"),
        _n().alias("incidents"),
    )


def loss_means_by_attack_country(rows: DataFrame) -> DataFrame:
    """Mean loss per (attack type, country), with the exact quotient for ranking."""
    df = usable(rows, text=["attack_type", "country"], numbers=["financial_loss"])
    return df.groupBy("attack_type", "country").agg(
        F.sum("financial_loss").alias("_sum"), _n().alias("_n")
    ).select(
        "attack_type",
        "country",
        "_sum",
        mean(F.col("_sum"), F.col("_n")).alias("avg_loss"),
        exact_ratio(F.col("_sum"), F.col("_n")).alias("_exact"),
    )


def top_loss_country_by_attack_type(rows: DataFrame) -> DataFrame:
    """Per attack type, the country with the highest mean loss.

    Only means strictly above zero qualify; ties on the unrounded mean go to
    the smaller country (code-point order, null first).
    """
    means = loss_means_by_attack_country(rows).filter(F.col("_sum") > 0)
    best = top_k_per_group(means, ["attack_type"], [F.col("_exact").desc(), F.col("country").asc_nulls_first()], 1)
    return best.select("attack_type", "country", "avg_loss")


def defense_means_by_country(rows: DataFrame) -> DataFrame:
    """Mean resolution hours per (country, defense), with count and exact quotient."""
    df = usable(rows, text=["country", "defense"], numbers=["resolution_hours"])
    return df.groupBy("country", "defense").agg(
        F.sum("resolution_hours").alias("_sum"), _n().alias("incidents")
    ).select(
        "country",
        "defense",
        "incidents",
        mean(F.col("_sum"), F.col("incidents")).alias("avg_resolution_hours"),
        exact_ratio(F.col("_sum"), F.col("incidents")).alias("_exact"),
    )


def best_defense_by_country(rows: DataFrame) -> DataFrame:
    """Per country, the defense with the lowest mean resolution time.

    Ties on the unrounded mean go to the smaller defense (null first).
    """
    means = defense_means_by_country(rows)
    best = top_k_per_group(means, ["country"], [F.col("_exact").asc(), F.col("defense").asc_nulls_first()], 1)
    return best.select("country", "defense", "avg_resolution_hours")


def _pattern_counts(rows: DataFrame, legacy: bool = False) -> DataFrame:
    if legacy:
        rows = rows.filter(
            ~has_delimiter_or_space(raw_field(rows, "year"), ":")
            & ~has_delimiter_or_space(raw_field(rows, "attack_type"), ":")
            & ~has_delimiter_or_space(raw_field(rows, "vulnerability"), ":")
        )
    df = usable(rows, text=["attack_type", "vulnerability"], numbers=["year", "resolution_hours_decimal"])
    return df.groupBy("year", "attack_type", "vulnerability").agg(
        _n().alias("incidents"),
        mean(F.sum("resolution_hours_decimal"), _n()).alias("avg_resolution_hours"),
    )


_PATTERN_COLUMNS = ["year", "rank", "attack_type", "vulnerability", "incidents", "avg_resolution_hours"]


def top_attack_patterns_by_year(rows: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the ``k`` most frequent (attack type, vulnerability) pairs.

    Resolution hours are read as decimals here, so ``1.5`` counts.  Ties in
    frequency go to the smaller attack type, then vulnerability.
    """
    counts = _pattern_counts(rows)
    order = [F.col("incidents").desc(), F.col("attack_type").asc_nulls_first(), F.col("vulnerability").asc_nulls_first()]
    return top_k_per_group(counts, ["year"], order, k).select(*_PATTERN_COLUMNS)


def top_attack_patterns_legacy(rows: DataFrame, k: int = 3) -> DataFrame:
    """Top patterns per year with legacy key handling, for continuity with
    earlier yearly pattern reports.

    Rows whose raw year, attack type or vulnerability is empty or holds a
    colon or ASCII white space are left out (legacy keys could not hold them).
    Patterns sharing a count collapse into one: per distinct count the pair
    greatest in code-point order survives, and the ``k`` highest distinct
    counts are kept.
    """
    counts = _pattern_counts(rows, legacy=True)
    survivor = top_k_per_group(
        counts,
        ["year", "incidents"],
        [F.col("attack_type").desc_nulls_last(), F.col("vulnerability").desc_nulls_last()],
        1,
        "_pick",
    ).drop("_pick")
    return top_k_per_group(survivor, ["year"], [F.col("incidents").desc()], k).select(*_PATTERN_COLUMNS)


def _trend_counts(rows: DataFrame) -> DataFrame:
    df = usable(rows, text=["country", "attack_type"], numbers=["year"])
    return df.groupBy("country", "attack_type", "year").agg(_n().alias("incidents"))


def attack_trends(rows: DataFrame) -> DataFrame:
    """Per country and attack type seen in two or more years: the period,
    total, first and last yearly counts, growth, direction and yearly series."""
    return trend_summary(_trend_counts(rows), ["country", "attack_type"])


def attack_trends_legacy(rows: DataFrame) -> DataFrame:
    """Attack trends with legacy key handling, for continuity with earlier
    trend reports.

    Rows whose raw country or attack type is empty or holds ``|`` or ASCII
    white space are left out before counting (legacy keys could not hold them).
    """
    kept = rows.filter(
        ~has_delimiter_or_space(raw_field(rows, "country"), "|") & ~has_delimiter_or_space(raw_field(rows, "attack_type"), "|")
    )
    return trend_summary(_trend_counts(kept), ["country", "attack_type"])


# Name, analysis and the key columns that order its report.
CORE_ANALYSES = {
    "incidents_by_country": (incidents_by_country, ["country"]),
    "incidents_by_attack_type": (incidents_by_attack_type, ["attack_type"]),
    "value_occurrences": (value_occurrences, ["value"]),
    "max_affected_users_by_year": (max_affected_users_by_year, ["year"]),
    "resolution_by_vulnerability": (resolution_by_vulnerability, ["vulnerability"]),
    "impact_by_industry": (impact_by_industry, ["target_industry"]),
    "resolution_and_loss_by_country_attack": (resolution_and_loss_by_country_attack, ["country", "attack_type"]),
    "resolution_by_defense_source": (resolution_by_defense_source, ["defense", "attack_source"]),
    "top_loss_country_by_attack_type": (top_loss_country_by_attack_type, ["attack_type"]),
    "best_defense_by_country": (best_defense_by_country, ["country"]),
    "top_attack_patterns_by_year": (top_attack_patterns_by_year, ["year", "rank"]),
    "attack_trends": (attack_trends, ["country", "attack_type"]),
}
