"""Further incident analytics: rankings, distributions, rollups and trends.

Every function takes the raw feed rows and follows the same cleaning rules
as the core analyses (see :mod:`incidentlens.plans.core`).  Row-level work
ends in a decomposable aggregate before any shuffle; windows run only over
aggregated tables (one row per group and year, value or defense), except
the per-country top-k, which Spark limits per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.config import materialize
from incidentlens.functions.parsing import mean
from incidentlens.operators.cleaning import usable
from incidentlens.operators.distribution import nearest_rank_percentiles, top_count_sum, value_histogram
from incidentlens.operators.joins import lookup_join, null_safe_join
from incidentlens.operators.ranking import competition_rank, top_k_per_group
from incidentlens.plans import core
from incidentlens.schema import STORED_LOSS_TYPE
from incidentlens.sources.reports import summary_table_roundtrip


def _n():
    return F.count(F.lit(1))


def costliest_incidents_by_country(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest incidents per country, by loss then row id.

    Attack type and year are returned exactly as stored.
    """
    df = usable(rows, text=["country"], numbers=["financial_loss"])
    top = top_k_per_group(df, ["country"], [F.col("financial_loss").desc(), F.col("row_id").asc()], k)
    return top.select(
        "country", F.col("rank").cast("int").alias("rank"), "row_id", F.col("financial_loss").try_cast(STORED_LOSS_TYPE).alias("financial_loss"),
        F.col("raw_attack_type").alias("attack_type"), F.col("raw_year").alias("year"),
    )


def resolution_quantiles_by_vulnerability(rows: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of hours per vulnerability."""
    df = usable(rows, text=["vulnerability"], numbers=["resolution_hours"])
    q = nearest_rank_percentiles(df, ["vulnerability"], "resolution_hours", {"p50": 50, "p90": 90, "p99": 99})
    return q.select("vulnerability", "n", "p50", "p90", "p99")


def resolution_hours_histogram_by_defense(rows: DataFrame, width: int = 12) -> DataFrame:
    """Incident counts per defense in ``width``-hour buckets (floor division)."""
    df = usable(rows, text=["defense"], numbers=["resolution_hours"])
    bucket = (F.floor(F.col("resolution_hours") / width) * width).try_cast("int")
    return df.groupBy("defense", bucket.alias("bucket_start")).agg(_n().alias("incidents"))


def defense_ranking_by_country(rows: DataFrame) -> DataFrame:
    """Every defense of each country ranked by mean resolution time, fastest first.

    Equal unrounded means share a rank.
    """
    means = core.defense_means_by_country(rows)
    ranked = competition_rank(means, ["country"], [F.col("_exact").asc()])
    return ranked.select("country", "defense", "incidents", "avg_resolution_hours", F.col("rank").cast("int").alias("rank"))


# The five standard defenses and their column names in the defense matrix.
STANDARD_DEFENSES = {
    "ai_based_detection": "AI-based Detection",
    "antivirus": "Antivirus",
    "encryption": "Encryption",
    "firewall": "Firewall",
    "vpn": "VPN",
}


def defense_matrix_by_country(rows: DataFrame) -> DataFrame:
    """Mean resolution hours under each standard defense, one column each."""
    df = usable(rows, text=["country", "defense"], numbers=["resolution_hours"]).filter(
        F.col("defense").isin(list(STANDARD_DEFENSES.values()))
    )
    aggs = []
    for column, label in STANDARD_DEFENSES.items():
        hours = F.when(F.col("defense") == label, F.col("resolution_hours"))
        aggs.append(mean(F.sum(hours), F.count(hours)).alias(column))
    return df.groupBy("country").agg(*aggs)


def incident_rollup_country_attack(rows: DataFrame) -> DataFrame:
    """Counts and total loss per (country, attack type), per country, and overall."""
    df = usable(rows, text=["country", "attack_type"])
    rolled = df.rollup("country", "attack_type").agg(
        F.grouping_id().alias("_gid"),
        _n().alias("incidents"),
        F.sum("financial_loss").cast("double").alias("total_loss"),
    )
    level = F.when(F.col("_gid") == 0, "country_attack").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "attack_type", "incidents", "total_loss")


def loss_per_user_by_industry(rows: DataFrame) -> DataFrame:
    """Dollars of loss per affected user, per target industry."""
    df = usable(rows, text=["target_industry"], numbers=["financial_loss", "affected_users"])
    agg = df.groupBy("target_industry").agg(
        _n().alias("incidents"),
        F.sum("financial_loss").cast("double").alias("total_loss"),
        F.sum(F.col("affected_users").cast("bigint")).alias("total_affected_users"),
    )
    per_user = F.when(F.col("total_affected_users") > 0, F.col("total_loss") * 1000000 / F.col("total_affected_users"))
    return agg.withColumn("loss_per_user", per_user)


def _loss_stats_by_type(df: DataFrame) -> DataFrame:
    return df.groupBy("attack_type").agg(
        mean(F.sum("financial_loss"), _n()).alias("_mean"),
        F.stddev_pop(F.col("financial_loss").cast("double")).alias("_sd"),
    )


def loss_outliers_by_attack_type(rows: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Incidents whose loss lies more than ``sigmas`` population standard
    deviations from their attack type's mean.

    The per-type statistics are one row per attack type; they are measured
    and broadcast back to the rows when small.
    """
    df = usable(rows, text=["attack_type"], numbers=["financial_loss"]).select("row_id", "attack_type", "financial_loss")
    joined = lookup_join(df, _loss_stats_by_type(df), ["attack_type"])
    loss = F.col("financial_loss").cast("double")
    out = joined.filter((F.col("_sd") > 0) & (F.abs(loss - F.col("_mean")) > sigmas * F.col("_sd")))
    return out.select("row_id", "attack_type", loss.alias("financial_loss"), ((loss - F.col("_mean")) / F.col("_sd")).alias("z_score"))


def loss_concentration_by_country(rows: DataFrame) -> DataFrame:
    """Share of each country's loss held by its costliest tenth of incidents."""
    df = usable(rows, text=["country"], numbers=["financial_loss"])
    top = top_count_sum(df, ["country"], "financial_loss", lambda n: F.ceil(n / F.lit(10)))
    total = F.col("_total").cast("double")
    return top.select(
        "country",
        F.col("_n").alias("incidents"),
        total.alias("total_loss"),
        F.col("_top").cast("double").alias("top_decile_loss"),
        F.when(F.col("_total") != 0, F.col("_top").cast("double") / total).alias("top_decile_share"),
    )


def trend_direction_summary(rows: DataFrame) -> DataFrame:
    """Per attack type, how many countries rise, stay flat or fall from their
    first to their last observed year."""
    trends = core.attack_trends(rows)
    return trends.groupBy("attack_type").agg(
        F.count(F.when(F.col("last_count") > F.col("first_count"), 1)).alias("rising"),
        F.count(F.when(F.col("last_count") == F.col("first_count"), 1)).alias("flat"),
        F.count(F.when(F.col("last_count") < F.col("first_count"), 1)).alias("falling"),
        _n().alias("groups"),
    )


def incident_overview_by_year(rows: DataFrame) -> DataFrame:
    """Per year: incidents, total and mean loss, affected users and mean hours.

    Each measure uses only the rows where its own field is valid.
    """
    df = usable(rows, numbers=["year"])
    return df.groupBy("year").agg(
        _n().alias("incidents"),
        F.sum("financial_loss").cast("double").alias("total_loss"),
        mean(F.sum("financial_loss"), F.count("financial_loss")).alias("avg_loss"),
        F.sum(F.col("affected_users").cast("bigint")).alias("total_affected_users"),
        mean(F.sum("resolution_hours"), F.count("resolution_hours")).alias("avg_resolution_hours"),
    )


def _loss_by_country_year(rows: DataFrame) -> DataFrame:
    df = usable(rows, text=["country"], numbers=["year", "financial_loss"])
    return df.groupBy("country", "year").agg(_n().alias("incidents"), F.sum("financial_loss").alias("_loss"))


def loss_by_country_year(rows: DataFrame) -> DataFrame:
    """Total and mean financial loss per country and year."""
    agg = _loss_by_country_year(rows)
    return agg.select(
        "country", "year", "incidents",
        F.col("_loss").cast("double").alias("total_loss"),
        mean(F.col("_loss"), F.col("incidents")).alias("avg_loss"),
    )


def attack_type_share_by_country(rows: DataFrame) -> DataFrame:
    """Share of each attack type in each country's incidents, in percent."""
    df = usable(rows, text=["country", "attack_type"])
    counts = df.groupBy("country", "attack_type").agg(_n().alias("incidents"))
    with_total = counts.withColumn("country_incidents", F.sum("incidents").over(Window.partitionBy("country")))
    return with_total.withColumn("share_pct", F.col("incidents") / F.col("country_incidents") * 100)


def incidents_year_over_year_by_country(rows: DataFrame) -> DataFrame:
    """Per country and year: incidents, the previous calendar year's count
    and the percent change."""
    df = usable(rows, text=["country"], numbers=["year"])
    counts = df.groupBy("country", "year").agg(_n().alias("incidents"))
    prev = counts.select("country", (F.col("year").cast("long") + 1).alias("year"), F.col("incidents").alias("prev_incidents"))
    joined = null_safe_join(counts, prev, ["country", "year"], "left")
    prev_col = F.coalesce(F.col("prev_incidents"), F.lit(0)).cast("bigint")
    return joined.select(
        "country", "year", "incidents", prev_col.alias("prev_incidents"),
        F.when(prev_col != 0, (F.col("incidents") - prev_col) / prev_col * 100).alias("change_pct"),
    )


def cumulative_loss_by_country(rows: DataFrame) -> DataFrame:
    """Per country and year, that year's loss and the running total to date."""
    agg = _loss_by_country_year(rows)
    running = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select(
        "country", "year",
        F.col("_loss").cast("double").alias("total_loss"),
        F.sum("_loss").over(running).cast("double").alias("cumulative_loss"),
    )


def attack_pattern_rank_changes(rows: DataFrame) -> DataFrame:
    """Each pattern's yearly frequency rank and its move against the previous year."""
    df = usable(rows, text=["attack_type", "vulnerability"], numbers=["year"])
    counts = df.groupBy("year", "attack_type", "vulnerability").agg(_n().alias("incidents"))
    ranked = competition_rank(counts, ["year"], [F.col("incidents").desc()]).withColumn("rank", F.col("rank").cast("int"))
    prev = ranked.select((F.col("year").cast("long") + 1).alias("year"), "attack_type", "vulnerability", F.col("rank").alias("prev_rank"))
    joined = null_safe_join(ranked, prev, ["year", "attack_type", "vulnerability"], "left")
    return joined.select(
        "year", "attack_type", "vulnerability", "incidents", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


def linear_trend_by_country_attack(rows: DataFrame, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Least-squares slope of yearly incident counts over a fixed year span,
    absent years counting zero, with the forecast for the following year.

    With the x values fixed, the slope needs only the total count and the
    sum of (year - mean year) over rows, so one aggregation pass suffices.
    """
    years = last_year - first_year + 1
    x_mean = (first_year + last_year) / 2.0
    sxx = sum((y - x_mean) ** 2 for y in range(first_year, last_year + 1))
    df = usable(rows, text=["country", "attack_type"], numbers=["year"]).filter(F.col("year").between(first_year, last_year))
    agg = df.groupBy("country", "attack_type").agg(
        _n().alias("incidents"),
        F.sum(F.col("year").cast("double") - F.lit(x_mean)).alias("_sxy"),
    )
    slope = F.col("_sxy") / F.lit(sxx)
    intercept = F.col("incidents") / F.lit(float(years)) - slope * F.lit(x_mean)
    return agg.select(
        "country", "attack_type", "incidents",
        slope.alias("slope"), intercept.alias("intercept"),
        (intercept + slope * F.lit(float(last_year + 1))).alias(f"forecast_{last_year + 1}"),
    )


def source_vulnerability_crosstab(rows: DataFrame) -> DataFrame:
    """Incidents per attack source and vulnerability, with each cell's share of its source."""
    df = usable(rows, text=["attack_source", "vulnerability"])
    counts = df.groupBy("attack_source", "vulnerability").agg(_n().alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("attack_source"))
    return counts.withColumn("source_share_pct", F.col("incidents") / total * 100)


def worst_loss_year_by_country(rows: DataFrame) -> DataFrame:
    """Per country, the year with the greatest total loss (ties to the earlier year)."""
    agg = _loss_by_country_year(rows).withColumn("_country_total", F.sum("_loss").over(Window.partitionBy("country")))
    best = top_k_per_group(agg, ["country"], [F.col("_loss").desc(), F.col("year").asc()], 1)
    return best.select(
        "country", "year", F.col("_loss").cast("double").alias("total_loss"), "incidents",
        F.col("_country_total").cast("double").alias("country_total_loss"),
    )


def resolution_trend_by_defense(rows: DataFrame) -> DataFrame:
    """Mean resolution hours per defense and year, with the change from the
    previous calendar year, to see whether a defense gets faster.

    Reads defense, year and resolution hours (valid integers); the previous
    year's mean is null when that defense has no rows in that year.
    """
    df = usable(rows, text=["defense"], numbers=["year", "resolution_hours"])
    per_year = df.groupBy("defense", "year").agg(
        _n().alias("incidents"), mean(F.sum("resolution_hours"), _n()).alias("avg_resolution_hours")
    )
    prev = per_year.select("defense", (F.col("year").cast("long") + 1).alias("year"), F.col("avg_resolution_hours").alias("prev_avg_resolution_hours"))
    joined = null_safe_join(per_year, prev, ["defense", "year"], "left")
    return joined.withColumn("change_hours", F.col("avg_resolution_hours") - F.col("prev_avg_resolution_hours"))


def loss_share_by_source_and_industry(rows: DataFrame) -> DataFrame:
    """Each attack source's share of every industry's total loss, to see
    which sources cause the costly incidents of an industry.

    Reads target industry, attack source and loss (valid decimal); sums are
    exact.  The share is null when the industry's total loss is zero.
    """
    df = usable(rows, text=["target_industry", "attack_source"], numbers=["financial_loss"])
    per_source = df.groupBy("target_industry", "attack_source").agg(_n().alias("incidents"), F.sum("financial_loss").alias("_loss"))
    industry = F.sum("_loss").over(Window.partitionBy("target_industry"))
    return per_source.select(
        "target_industry", "attack_source", "incidents",
        F.col("_loss").cast("double").alias("total_loss"),
        F.when(industry != 0, F.col("_loss").cast("double") / industry.cast("double") * 100).alias("loss_share_pct"),
    )


def first_seen_patterns_by_country(rows: DataFrame) -> DataFrame:
    """First and last year, and number of years, of each pattern in each country."""
    df = usable(rows, text=["country", "attack_type", "vulnerability"], numbers=["year"])
    return df.groupBy("country", "attack_type", "vulnerability").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("years_seen"),
        _n().alias("incidents"),
    )


def incident_summary(rows: DataFrame) -> DataFrame:
    """First-level summary per (country, attack type, year) for later rankings."""
    df = usable(rows, text=["country", "attack_type"], numbers=["year"])
    return df.groupBy("country", "attack_type", "year").agg(
        _n().alias("incidents"),
        F.count("financial_loss").alias("loss_rows"),
        F.sum("financial_loss").cast("double").alias("loss_sum"),
        F.count("resolution_hours").alias("hours_rows"),
        F.sum("resolution_hours").alias("hours_sum"),
    )


def incident_summary_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Writes the first-level summary as Parquet at ``path`` and returns it as read back."""
    return summary_table_roundtrip(spark, incident_summary(rows), path)


def robust_mean_loss_by_attack_type(rows: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean loss per attack type after repeatedly trimming values more than
    ``sigmas`` population standard deviations from the mean, until a round
    trims nothing.

    The rounds work on the (attack type, loss) histogram, which is small
    and checkpointed each round so lineage does not grow.  Each round costs
    one small job; the loop ends after a round that drops no row.
    """
    df = usable(rows, text=["attack_type"], numbers=["financial_loss"])
    hist = materialize(value_histogram(df, ["attack_type"], "financial_loss"))
    totals = hist.groupBy("attack_type").agg(F.sum("_c").alias("rows_total"))
    kept = hist
    rounds = totals.select("attack_type", F.lit(0).alias("rounds"))

    def stats(h: DataFrame) -> DataFrame:
        m = h.groupBy("attack_type").agg(
            F.sum("_c").alias("_kn"),
            mean(F.sum(F.col("financial_loss") * F.col("_c")), F.sum("_c")).alias("_mean"),
        )
        dev = null_safe_join(h, m, ["attack_type"]).withColumn(
            "_sq", F.col("_c") * F.pow(F.col("financial_loss").cast("double") - F.col("_mean"), 2)
        )
        return dev.groupBy("attack_type", "_kn", "_mean").agg(F.sqrt(F.sum("_sq") / F.col("_kn")).alias("_sd"))

    while True:
        s = materialize(stats(kept))
        marked = null_safe_join(kept, s, ["attack_type"]).withColumn(
            "_keep", F.abs(F.col("financial_loss").cast("double") - F.col("_mean")) <= sigmas * F.col("_sd")
        )
        dropped = materialize(marked.filter(~F.col("_keep")).groupBy("attack_type").agg(F.lit(1).alias("_dropped")))
        if dropped.isEmpty():
            final = s
            break
        rounds = materialize(null_safe_join(rounds, dropped, ["attack_type"], "left").select(
            "attack_type", (F.col("rounds") + F.coalesce(F.col("_dropped"), F.lit(0))).alias("rounds")
        ))
        kept = materialize(marked.filter(F.col("_keep")).select("attack_type", "financial_loss", "_c"))

    out = null_safe_join(null_safe_join(totals, rounds, ["attack_type"]), final, ["attack_type"])
    return out.select(
        "attack_type", "rows_total", F.col("_kn").alias("rows_kept"), F.col("rounds").cast("int").alias("rounds"),
        F.col("_mean").alias("robust_mean"), F.col("_sd").alias("robust_stddev"),
    )
