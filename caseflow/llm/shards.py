"""Sharding through fixed virtual slots.

Records hash into thousands of slots. A small versioned table maps slots to shards so
that the shards hold nearly equal bytes; rebalancing edits that table and moves only the
slots it must, never rehashing a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.columns import packed, unpacked, utf8_size
from caseflow.session import cut_lineage

N_SLOTS = 4096
#: Bytes that a record takes beside its text.
RECORD_OVERHEAD = 8


def virtual_slot(key: Column, text: Column, n_slots: int = N_SLOTS) -> Column:
    """The slot of a record, decided by its key; records without a key spread by their text."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text)), F.lit(n_slots)).cast("int")


def place_slots(slots: DataFrame, n_shards: int, previous: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """The next version of the slot map: virtual_slot, shard, version.

    `slots` has one row per slot in use (virtual_slot, bytes). Without `previous`, all slots
    are dealt, largest first, each to the lightest shard. With it, a slot stays where it is
    while its shard holds at most `slack` above the mean; only the others, and slots of
    shards that are gone, are dealt again. Both tables have at most as many rows as there
    are slots, whatever the number of records."""
    if previous is None:
        previous = slots.select("virtual_slot", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    version = previous.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    mean = slots.agg((F.sum("bytes") / n_shards).alias("mean"))
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
                               .rowsBetween(Window.unboundedPreceding, 0))
    known = (slots.join(previous.drop("version"), "virtual_slot", "left").join(F.broadcast(mean))
             .withColumn("stays", F.coalesce((F.col("shard") < n_shards) & (held <= F.col("mean") * (1 + slack)),
                                             F.lit(False))))
    empty = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                        lambda shard: F.struct(F.lit(0).cast("long").alias("bytes"), shard.alias("shard")))
    stayed = F.collect_list(F.when(F.col("stays"), F.struct("bytes", "shard", "virtual_slot")))
    moving = F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False)
    both = known.agg(stayed.alias("stayed"), moving.alias("moving"))
    loads = F.transform(empty, lambda shard: F.struct(
        F.aggregate("stayed", F.lit(0).cast("long"), lambda total, slot: total + F.when(
            slot["shard"] == shard["shard"], slot["bytes"]).otherwise(F.lit(0).cast("long"))).alias("bytes"),
        shard["shard"].alias("shard")))
    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def deal(state: Column, slot: Column) -> Column:
        lightest = F.get(state["loads"], F.lit(0))
        heavier = F.struct((lightest["bytes"] + slot["bytes"]).alias("bytes"), lightest["shard"].alias("shard"))
        return F.struct(
            F.sort_array(F.concat(F.slice(state["loads"], 2, n_shards), F.array(heavier))).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(
                slot["virtual_slot"].alias("virtual_slot"), lightest["shard"].alias("shard")))).alias("dealt"))

    dealt = F.aggregate("moving", F.struct(F.sort_array("loads").alias("loads"), nothing.alias("dealt")), deal,
                        lambda state: state["dealt"])
    stays = F.transform("stayed", lambda slot: F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                        slot["shard"].alias("shard")))
    placed = both.select("stayed", "moving", loads.alias("loads")).select(F.inline(F.concat(stays, dealt)))
    return placed.join(F.broadcast(version))


def shard_documents(docs: DataFrame, n_shards: int, slot_map: DataFrame | None = None, key: str = "doc_id",
                    text: str = "text", n_slots: int = N_SLOTS) -> DataFrame:
    """`docs` with size, text_crc32, virtual_slot, shard and slot.

    `slot` is the record's place in its shard, without gaps from 0, so (shard, slot) is its
    address. `slot_map` is a map to keep using, which needn't name every slot; by default
    a first version is made and written to the shared work folder. A NULL text has size 8 and a NULL checksum. Equal rows
    get places of their own; an empty table gives an empty result; input columns with the
    names of added ones are replaced."""
    row = F.col("row")
    rows = packed(docs, key, text).select(
        "row",
        (utf8_size(row[text]) + RECORD_OVERHEAD).alias("size"),
        F.crc32(row[text]).alias("text_crc32"),
        virtual_slot(row[key], row[text], n_slots).alias("virtual_slot"),
    )
    slots = cut_lineage(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")),
                        "slot-sizes")
    if slot_map is None:
        slot_map = cut_lineage(place_slots(slots, n_shards), "slot-map")
    else:
        # Slots that were empty when the map was made go to shards by their number.
        own = F.coalesce("shard", F.col("virtual_slot") % n_shards)
        slot_map = slots.join(slot_map, "virtual_slot", "left").select("virtual_slot", own.cast("int").alias("shard"), "version")
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    starts = cut_lineage(slots.join(slot_map.drop("version"), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("start")), "slot-starts")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(row[key], "text_crc32", "size"))
    rows = rows.withColumn("place", place).join(starts, "virtual_slot")
    rows = rows.withColumn("slot", F.col("start") + F.col("place") - 1)
    return unpacked(rows, docs, "size", "text_crc32", "virtual_slot", "shard", "slot")
