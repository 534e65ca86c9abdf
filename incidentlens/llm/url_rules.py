"""Allow and block rules for web addresses, looked up by a sorted sweep.

A rule covers a host with its subdomains and a path prefix.  Written as a
key of reversed host labels and path, every rule is an interval of keys, and
intervals either nest or lie apart.  Sorting rules and addresses together,
the last rule that began before an address, with the rules it is nested in,
is the stack of rules that can still be open there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.llm.storage import save

# Ends the host part of a key; neither a host nor a path can hold it.
_END = "?"
# Verdict of an address that no rule covers.
DEFAULT_VERDICT = "allow"

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, depth: int) -> Column:
    """A key for each domain of up to ``depth`` labels that the host is or lies in."""
    labels = F.reverse(F.split(F.substring_index(host, ".", -depth), r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(_END), path))


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules that its interval is nested in, itself
    included; there are at most as many as its key has characters."""
    named = rules.select(
        F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(_END), "path").alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("rule"),
    ).groupBy("key").agg(F.max("rule").alias("rule"))
    prefixes = named.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("prefix"))
    outer = named.select(F.col("key").alias("prefix"), "rule")
    return prefixes.join(outer, "prefix").groupBy("key").agg(F.collect_list(F.struct("prefix", "rule")).alias("stack"))


def covering_rules(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, rule`` for every distinct ``key`` that a rule covers, with the
    longest such rule.

    Keys and rules are cut into ranges of the sort order, each swept on its
    own; a range starts with the last rule of the ranges before it.
    """
    spark = keys.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    stacks = _stacks(rules)
    both = keys.select("key").distinct().withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(stacks)
    # Saved before use: the ranges must be the same in both steps below.
    ranged = save(both.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "url_keys")
    last = ranged.where("stack IS NOT NULL").groupBy("part").agg(F.max_by("stack", "key").alias("carried"))
    # One row per range is sorted here.
    marks = ranged.select("part").distinct().join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.select("part", F.last("carried", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranged.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("stack IS NULL").join(carried, "part")
    fits = F.filter(F.coalesce("open", "carried"), lambda r: F.col("key").startswith(r["prefix"]))
    return swept.select("key", F.array_max(F.transform(fits, lambda r: r["rule"])).alias("rule")).where("rule IS NOT NULL")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains when the path starts with the rule's; the longest wins.  A page
    without a fitting rule, or without a host, gets a null rule and the
    default verdict.  Rows that repeat an id are judged one by one, and other
    columns are ignored.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    places = parsed.select("host", "path").where("host != ''").distinct()
    # No rule fits a domain with more labels than the deepest rule has.
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    keyed = save(places.select("host", "path", F.explode(_keys(F.col("host"), F.col("path"), depth)).alias("key")), "url_places")
    found = keyed.join(covering_rules(keyed, rules), "key").groupBy("host", "path").agg(F.max("rule").alias("rule"))
    return parsed.join(found, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
