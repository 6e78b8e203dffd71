"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots for good.  A small map
says which shard holds each slot.  Rebalancing, also after a change of the
number of shards, edits that map by moving whole slots and adds it as a new
version; all other records stay where they are.  All steps are DataFrame
functions; only the map and the sums of each slot are ever in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.config import run_folder, table_path
from kassa.llm.frames import saved

SLOTS = 4096


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of a slot map (``version, virtual_slot, shard``): slots dealt in turn."""
    return spark.range(slots).select(
        F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def stored_map(spark: SparkSession, path: str) -> DataFrame | None:
    """All versions of the slot map kept in the folder ``path``; none if nothing is there yet."""
    try:
        return spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(slot_map: DataFrame) -> DataFrame:
    """The newest ``shard`` of each ``virtual_slot``, with its ``version``."""
    newest = F.max_by(F.struct("version", "shard"), "version").alias("m")
    return slot_map.groupBy("virtual_slot").agg(newest).select("virtual_slot", "m.version", "m.shard")


def rebalanced(slot_map: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, in which the shards hold nearly equal bytes.

    ``weights`` has the ``bytes`` of each ``virtual_slot``; missing slots weigh
    nothing.  Slots are taken from the heaviest to the lightest.  A slot stays
    on its shard while that has room for it below an equal share, and else moves
    to the shard that is emptiest by then.
    """
    slots = latest(slot_map).join(weights, "virtual_slot", "left").select(
        (-F.coalesce("bytes", F.lit(0))).alias("less"), "virtual_slot", "shard", "version"
    )
    one = slots.agg(F.array_sort(F.collect_list(F.struct("less", "virtual_slot", "shard"))).alias("slots"), (-F.sum("less") / shards).alias("share"), F.max("version").alias("version"))

    def place(state: Column, slot: Column) -> Column:
        own = F.when(slot["shard"] < shards, F.get(state["loads"], slot["shard"]) - slot["less"])
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        to = F.when(own <= F.col("share"), slot["shard"]).otherwise(emptiest)
        return F.struct(
            F.transform(state["loads"], lambda load, i: load - F.when(i == to, slot["less"]).otherwise(0)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("placed"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"),
    )
    placed = one.select((F.col("version") + 1).alias("version"), F.explode(F.aggregate("slots", start, place, lambda s: s["placed"])).alias("p"))
    return placed.select("version", "p.virtual_slot", "p.shard")


def shard_records(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """A shard and a place in it for every row of ``docs`` (``doc_id``, ``text``), with shards nearly equal in bytes.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1 for its end; a null
    text has none), ``text_crc32``, ``law`` (what the shards have in common:
    ``bytes``), ``shard``, ``slot`` (the row's place in its shard, gapless from
    0), ``grown_shard`` (null, as shards follow the sizes and not the key alone),
    ``virtual_slot`` and ``map_version``.  Rows hash by id and text, so rows
    without an id spread too, and repeated rows share a slot.

    The slot map is kept in the folder ``map_path``.  A later run with the same
    folder edits the newest version of the map and adds the result as the next
    one, so records move only where shards have grown unequal or their number
    has changed.  That map also sets the number of slots; ``slots`` counts for a
    new one.  Without a folder each run starts a map of its own.
    """
    spark, path = docs.sparkSession, map_path or run_folder(docs.sparkSession, "slot-map")
    known = stored_map(spark, path)
    if known is None:
        first_map(spark, shards, slots).write.parquet(path)
        known = stored_map(spark, path)
    slots = known.agg(F.max("virtual_slot")).first()[0] + 1
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = saved(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slots)).cast("int")), "sized")
    weights = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    rebalanced(known, weights, shards).write.mode("append").parquet(path)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = latest(stored_map(spark, path)).join(weights, "virtual_slot").withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("within", within).join(F.broadcast(placed), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("within") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table in eight shards."""
    return shard_records(spark.read.parquet(table_path(tables, "documents")), 8)
