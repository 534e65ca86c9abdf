"""Report layouts: typed analysis rows rendered as ``key<TAB>value`` text.

Numbers are formatted from the unrounded double with ``format_string``,
which rounds the shortest decimal form of the double half up.  A null key
renders as an empty string.  ``decimal_sep`` swaps the decimal point of
formatted numbers for locales that write a comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text(c: str | Column) -> Column:
    """A key part as text; null renders as ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def fixed(c: str | Column, places: int = 2, decimal_sep: str = ".") -> Column:
    """A number with ``places`` decimals, rounded half up."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.format_string(f"%.{places}f", col.cast("double"))
    if decimal_sep != ".":
        out = F.replace(out, F.lit("."), F.lit(decimal_sep))
    return out


def integer(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("bigint").cast("string")


def key_label(*parts: str | Column, sep: str = " - ") -> Column:
    """Key parts joined into one display label."""
    out = text(parts[0])
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), text(p))
    return out


def report_columns(name: str, decimal_sep: str = ".") -> tuple[Column, Column]:
    """(key, value) expressions of a single-line analysis in its report layout."""
    d = decimal_sep
    if name == "incidents_by_country":
        return text("country"), integer("incidents")
    if name == "incidents_by_attack_type":
        return text("attack_type"), integer("incidents")
    if name == "value_occurrences":
        return text("value"), integer("occurrences")
    if name == "max_affected_users_by_year":
        return text("year"), integer("max_affected_users")
    if name == "resolution_by_vulnerability":
        value = F.concat(F.lit("Avg Resolution Time: "), fixed("avg_resolution_hours", 2, d), F.lit(" hours, Total Attacks: "), integer("incidents"))
        return text("vulnerability"), value
    if name == "impact_by_industry":
        value = F.concat(F.lit("Avg Users: "), fixed("avg_affected_users", 2, d), F.lit(", Avg Loss: "), fixed("avg_loss", 2, d), F.lit("M"))
        return text("target_industry"), value
    if name == "resolution_and_loss_by_country_attack":
        value = F.concat(
            F.lit("Avg Resolution Time: "), fixed("avg_resolution_hours", 2, d),
            F.lit(" hours, Total Loss: $"), fixed("total_loss", 2, d),
            F.lit("M, Total Incidents: "), integer("incidents"),
        )
        return key_label("country", "attack_type"), value
    if name == "resolution_by_defense_source":
        value = F.concat(F.lit("Avg Time: "), fixed("avg_resolution_hours", 2, d), F.lit(" h | Incidents: "), integer("incidents"))
        return key_label("defense", "attack_source"), value
    if name == "top_loss_country_by_attack_type":
        value = F.concat(F.lit("Top Country: "), text("country"), F.lit(" (Avg Loss: $"), fixed("avg_loss", 2, d), F.lit("M)"))
        return text("attack_type"), value
    if name == "best_defense_by_country":
        value = F.concat(F.lit("Best Defense: "), text("defense"), F.lit(" (Avg Time: "), fixed("avg_resolution_hours", 2, d), F.lit(" hours)"))
        return text("country"), value
    raise ValueError(f"{name} has no single-line report layout")


SINGLE_LINE_REPORTS = (
    "incidents_by_country",
    "incidents_by_attack_type",
    "value_occurrences",
    "max_affected_users_by_year",
    "resolution_by_vulnerability",
    "impact_by_industry",
    "resolution_and_loss_by_country_attack",
    "resolution_by_defense_source",
    "top_loss_country_by_attack_type",
    "best_defense_by_country",
)


def pattern_blocks(patterns: DataFrame, decimal_sep: str = ".") -> DataFrame:
    """One row per year: ``year`` and its block of ranked pattern lines.

    The block is, per rank ascending, a newline and
    ``<rank>. <attack> with <vulnerability> (Avg Resolution: %.2f hours)``.
    A year holds at most k ranked rows, so collecting them is small.
    """
    line = F.concat(
        F.lit("\n"), F.col("rank").cast("string"), F.lit(". "), text("attack_type"), F.lit(" with "),
        text("vulnerability"), F.lit(" (Avg Resolution: "), fixed("avg_resolution_hours", 2, decimal_sep), F.lit(" hours)"),
    )
    grouped = patterns.groupBy("year").agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_lines"))
    return grouped.select("year", F.array_join(F.transform("_lines", lambda s: s["line"]), "").alias("block"))


def trend_block(decimal_sep: str = ".") -> Column:
    """The multi-line block of one attack-trend row."""
    yearly = F.array_join(
        F.transform(
            "yearly",
            lambda y: F.concat(F.lit("  "), y["year"].cast("string"), F.lit(": "), y["incidents"].cast("string"), F.lit(" attacks\n")),
        ),
        "",
    )
    return F.concat(
        F.lit("\nPeriod: "), F.col("first_year").cast("string"), F.lit("-"), F.col("last_year").cast("string"),
        F.lit("\nTotal Occurrences: "), F.col("incidents").cast("string"),
        F.lit("\nYearly Breakdown:\n"), yearly,
        F.lit("Trend: "), F.col("direction"), F.lit(" "), fixed(F.abs(F.col("growth_pct")), 1, decimal_sep),
        F.lit("% ("), F.col("first_count").cast("string"), F.lit(" → "), F.col("last_count").cast("string"), F.lit(")\n"),
    )


def trend_blocks(trends: DataFrame, decimal_sep: str = ".") -> DataFrame:
    """One row per trend group: key ``<country>|<attack_type>`` and its block."""
    return trends.select(key_label("country", "attack_type", sep="|").alias("key"), trend_block(decimal_sep).alias("block"))
