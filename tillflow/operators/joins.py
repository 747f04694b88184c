"""Joins whose small side is broadcast only after its size has been measured."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillflow.session import shared_dir

# Ceilings on a broadcast side. In memory it takes a few times its bytes, on every machine.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later uses read the written copy instead of recomputing the plan, and the lineage is cut, so a
    lost executor never recomputes it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: the length of its texts, and 8 for each fixed-size value."""
    parts = []
    for field in df.schema:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(value), F.lit(0)))
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            parts.append(F.octet_length(F.to_json(F.struct(value))))
        else:
            parts.append(F.lit(8))
    return reduce(Column.__add__, parts).cast("long")


def _fits(side: DataFrame, max_rows: int) -> bool:
    """Whether a written side is small enough to broadcast, by its rows and bytes."""
    rows, size = side.agg(F.count(F.lit(1)), F.sum(_row_bytes(side))).first()
    return rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES


def bounded(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows and few enough bytes, else ``small`` unchanged.

    The side is first written once as a table in the shared folder (its lineage cut, so a lost
    executor never recomputes it), then counted from that copy. Beyond the bound the planner uses
    a shuffle join, where adaptive execution still splits skewed partitions.
    """
    small = materialized(small)
    if _fits(small, max_rows):
        return F.broadcast(small)
    return small


HOT_SHARE = 0.01


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """``big.join(small, on, how)`` broadcasting ``small`` only behind a measured size bound.

    When ``small`` is too large to broadcast, the join is split by key heat instead of relying on
    one shuffle join: keys holding at least ``hot_share`` of ``big`` (found with a map-side
    combined count; there are at most 1 / hot_share of them) join a broadcast of just their
    ``small`` rows, and the other rows take the shuffle join. A key with a third of all rows then
    never lands in one shuffle partition. ``big`` is written once first, so its own joins run once.
    ``small`` must hold each key at most a bounded number of
    times (a dimension keyed on ``on``).
    """
    side = materialized(small)
    if _fits(side, max_rows):
        return big.join(F.broadcast(side), on, how)
    big = materialized(big)
    total = big.count()
    heat = big.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    hot_keys = [r[on] for r in heat.where(F.col("_n") >= F.lit(total * hot_share)).select(on).collect()]
    if not hot_keys:
        return big.join(side, on, how)
    is_hot = F.col(on).isin(hot_keys)
    hot_side = bounded(side.where(is_hot), max(max_rows, len(hot_keys) * 16))
    cold = big.where(~is_hot | F.col(on).isNull()).join(side.where(~is_hot), on, how)
    hot = big.where(is_hot).join(hot_side, on, how)
    return cold.unionByName(hot)
