"""Shards of near-equal bytes that keep equal texts together, by best-fit-decreasing packing."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import materialized

#: Bytes each row takes in a shard file besides its text.
ROW_OVERHEAD = 16
#: Small groups are packed in bundles: at each of these levels a shard's share of them is cut into
#: `BUNDLES` parts, and a quarter of the rest goes to the next, finer level.
LEVELS, BUNDLES = 4, 48
#: Rows numbered in one task when slots are given out.
SLOT_ROWS = 250_000


class CapacityTree:
    """Open bins in a treap ordered by (room left, bin): finds the tightest bin that still fits."""

    def __init__(self) -> None:
        self._root = None
        self._draw = random.Random(7).random

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        node = [(room, number), self._draw(), None, None]
        self._root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the (room, bin) with the least room of at least `size`."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._merge(low, rest)
        return first[0]

    def _split(self, node, key):
        """The subtrees with keys below `key` and from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, taken in the given (decreasing) order.

    A size larger than the capacity gets a bin of its own.
    """
    tree, bins, placed = CapacityTree(), 0, []
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, bins = (max(capacity, size), bins), bins + 1
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def pack_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size under the least capacity, to one part in 16,384, that needs no more.

    Sizes come in decreasing order. Shards that the packing leaves unopened stay empty.
    """
    if not sizes:
        return []
    low, high = max(-(-sum(sizes) // shards), 1), max(sum(sizes), 1)
    step = max(1, low >> 14)
    width = step
    while low + width < high and max(best_fit(sizes, low + width)) >= shards:
        width *= 4
    low, high = low - 1, min(high, low + width)
    while high - low > step:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle)) < shards:
            high = middle
        else:
            low = middle
    return best_fit(sizes, high)


def assign_shards(
    documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", kept: dict[str, Column] | None = None
) -> DataFrame:
    """Every document with its shard (0 to `shards` - 1) and its slot, gapless from 0 in the shard.

    Sizes are the text's UTF-8 bytes plus `ROW_OVERHEAD`. Documents with equal texts form a group
    that stays whole, unless it is larger than a shard's equal share and fits in none: then it is
    cut by key into parts of about a quarter share. Groups enter the tightest shard that fits, the largest
    first. Groups below 1/64 of a share are too many to pack one by one, so hashing gathers them in
    bundles of four graded sizes; the number of packed items is bounded by `shards` alone.

    Returns `key`, `text`, size, shard and slot; other columns are not carried. `kept` names columns to
    compute and carry in place of the text, which then stays out of the shuffle. A null text counts
    as empty and keeps its null, null and repeated keys are ordinary rows, and no rows give no rows.
    """
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    size = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long") + ROW_OVERHEAD
    carried = {text: F.col(text)} if kept is None else kept
    rows = documents.select(F.col(key), *[c.alias(name) for name, c in carried.items()], size.alias("size"), group.alias("_group"))
    groups = materialized(rows.groupBy("_group").agg(F.sum("size").alias("_bytes")))
    total = groups.agg(F.sum("_bytes")).first()[0] or 0
    share = max(1, total // shards)

    # At most 64 * shards groups reach 1/64 of a share, so this table is small at any scale.
    large = groups.where(F.col("_bytes") * 64 > share).select(
        "_group", F.when(F.col("_bytes") > share, F.ceil(F.col("_bytes") * 4 / share)).otherwise(1).alias("_parts")
    )
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.col("_parts"))
    rows = rows.join(F.broadcast(large), "_group", "left").withColumn(
        "_unit",
        F.when(F.col("_parts").isNotNull(), F.struct(F.col("_group").alias("a"), part.alias("b"))).otherwise(
            F.struct(_bundle(F.col("_group"), shards).alias("a"), F.lit(-1).cast("long").alias("b"))
        ),
    )
    units = rows.groupBy("_unit").agg(F.sum("size").alias("_bytes")).orderBy(F.desc("_bytes"), "_unit").collect()
    placed = pack_shards([u["_bytes"] for u in units], shards)
    spark = documents.sparkSession
    shard_of = spark.createDataFrame(
        [((u["_unit"]["a"], u["_unit"]["b"]), s) for u, s in zip(units, placed, strict=True)],
        "_unit struct<a: bigint, b: bigint>, shard int",
    )
    return _with_slots(rows.join(F.broadcast(shard_of), "_unit"), key).select(key, *carried, "size", "shard", "slot")


def _bundle(group, shards: int):
    """The bundle of a small group: a number below LEVELS * BUNDLES * shards."""
    spread = F.shiftrightunsigned(F.xxhash64(group, F.lit("level")), 1)
    level = sum((F.pmod(spread, F.lit(4**k)) == 0).cast("int") for k in range(1, LEVELS))
    within = F.pmod(F.xxhash64(group, F.lit("bundle")), F.lit(BUNDLES * shards))
    return level * BUNDLES * shards + within


def _with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Numbers each shard's rows in blocks of about SLOT_ROWS and shifts each block by those before it."""
    counts = rows.groupBy("shard").count()
    blocks = max(1, -(-(counts.agg(F.max("count")).first()[0] or 0) // SLOT_ROWS))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.col("_group")), F.lit(blocks)))
    sizes = rows.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    order = Window.partitionBy("shard", "_block").orderBy(F.col(key), "_group")
    return rows.join(shifts, ["shard", "_block"]).withColumn(
        "slot", F.col("_shift") + F.row_number().over(order) - 1
    )
