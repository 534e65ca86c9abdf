"""Balanced shards that keep linked documents together.

Documents with equal texts are linked.  Labels (shards) spread along these
links under quotas, and a last pass evens the shards out to the row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.numbering import position_in_group
from incidentlens.llm.storage import save

# Classes that movers are admitted by; each moves as a whole or not at all.
CLASSES = 256


def _by_shard(values: list[int], shard: Column) -> Column:
    """Looks up a shard's number; one value per shard, whatever the data size."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)


def _counts(df: DataFrame, shards: int) -> list[int]:
    rows = {r["shard"]: r["n"] for r in df.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [rows.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """``linked`` (``id, link, shard``) with shards moved towards neighbours'.

    In each round every group of linked rows votes: the shard that holds most
    of it, among those with room for more than a few, calls the others.  Movers are admitted
    by class until the shard's quota is full.  A group that fits moves as one
    class; a larger one is cut by row, so it fills several shards.  Rounds go
    on while they move rows; each keeps more neighbours together, so they end.
    """
    shards = len(quotas)
    together = None
    while True:
        loads = _counts(linked, shards)
        room = [max(0, q - n) for q, n in zip(quotas, loads)]
        votes = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        kept = votes.agg(F.sum(F.col("n").cast("decimal(38,0)") * F.col("n"))).first()[0]
        if kept is None or (together is not None and kept <= together):
            return linked
        together = kept
        vote = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        calls = votes.groupBy("link").agg(
            F.max(F.when(_by_shard(room, F.col("shard")) > min(quotas) // 32, vote)).alias("call"), F.sum("n").alias("size")
        )
        moves = votes.join(calls, "link").where(F.col("call") > vote).select("link", "shard", F.col("call.shard").alias("target"), "size")
        large = F.col("size") > min(quotas) // 8
        marked = save(
            linked.join(moves, ["link", "shard"], "left").withColumn(
                "class", F.pmod(F.when(large, F.xxhash64("id")).otherwise(F.xxhash64("link")), F.lit(CLASSES))
            ),
            "movers",
        )
        # At most one row per shard and class: bounded by the number of shards.
        rows = marked.where("target IS NOT NULL").groupBy("target", "class").agg(F.count(F.lit(1)).alias("n")).collect()
        asked = {(r["target"], r["class"]): r["n"] for r in rows}
        admitted = [
            sum(n <= room[s] for n in accumulate(asked.get((s, c), 0) for c in range(CLASSES))) for s in range(shards)
        ]
        goes = F.col("target").isNotNull() & (F.col("class") < _by_shard(admitted, F.coalesce("target", F.lit(0))))
        linked = save(marked.select("id", "link", F.when(goes, F.col("target")).otherwise(F.col("shard")).alias("shard")), "labels")


def level(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """``rows`` (saved, with ``id, linked, shard``) with exactly ``quotas[s]``
    rows in each shard ``s``, numbered by ``slot`` from 0.

    Rows beyond a quota, those without links first, take the free slots of
    the shards that have any.
    """
    shards = len(quotas)
    tally = {(r["shard"], r["linked"]): r["n"] for r in rows.groupBy("shard", "linked").agg(F.count(F.lit(1)).alias("n")).collect()}
    linked = [tally.get((s, True), 0) for s in range(shards)]
    loads = [linked[s] + tally.get((s, False), 0) for s in range(shards)]
    spare = [0, *accumulate(max(0, n - q) for n, q in zip(loads, quotas))]
    free = [0, *accumulate(max(0, q - n) for n, q in zip(loads, quotas))]
    placed = position_in_group(rows, ["shard", "linked"], "id", "slot")
    placed = placed.withColumn("slot", F.col("slot") + F.when(F.col("linked"), 0).otherwise(_by_shard(linked, F.col("shard"))))
    quota = _by_shard(quotas, F.col("shard"))
    extra = F.when(F.col("slot") >= quota, _by_shard(spare[:-1], F.col("shard")) + F.col("slot") - quota)
    holes = F.array(*[F.lit(v).cast("long") for v in free[1:]])
    to = F.when(extra.isNotNull(), F.size(F.filter(holes, lambda h: h <= F.col("extra")))).otherwise(F.col("shard"))
    start = _by_shard([n - f for n, f in zip(loads, free)], F.col("to"))
    return (
        placed.withColumn("extra", extra)
        .withColumn("to", to.cast("int"))
        .withColumn("slot", F.when(F.col("extra").isNotNull(), start + F.col("extra")).otherwise(F.col("slot")))
        .withColumn("shard", F.col("to"))
        .drop("extra", "to")
    )


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Puts every row into one of ``shards`` shards whose row counts differ by
    one at most, keeping equal texts together as far as the quotas allow.

    Returns ``id_col, size, text_crc32, law, shard, slot, grown_shard``.  Size is
    the text's UTF-8 bytes plus 8.  A null text counts as an empty one, and
    rows that repeat an id are placed one by one.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("link"),
    )
    rows = save(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), "documents")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    repeated = save(rows.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("link"), "repeated")
    marked = save(rows.join(repeated.withColumn("linked", F.lit(True)), "link", "left").withColumn("linked", F.coalesce("linked", F.lit(False))), "marked")
    moved = propagate(marked.where("linked").select(F.struct("id", "size", "text_crc32").alias("id"), "link", "shard"), quotas)
    together = moved.select("id.*", "shard", F.lit(True).alias("linked"))
    alone = marked.where("NOT linked").select("id", "size", "text_crc32", "shard", "linked")
    placed = level(save(together.unionByName(alone), "shards"), quotas)
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies kept together."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 24)
