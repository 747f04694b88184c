"""Running values over rows in one global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded, materialized

_EARLIER = (Window.unboundedPreceding, -1)


def with_greatest_before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the greatest ``value`` of all rows before each one in ``order``, NULL for none.

    Rows are dealt into sorted ranges and scanned there; what lies before a range is one row for each
    range. ``order`` should tell rows apart: equal ones come in any order.
    """
    dealt = materialized(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    ranges = dealt.groupBy("_range").agg(F.max(value).alias("_greatest"))
    before = F.max("_greatest").over(Window.orderBy("_range").rowsBetween(*_EARLIER))
    within = F.max(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*_EARLIER))
    placed = dealt.withColumn("_within", within).join(bounded(ranges.select("_range", before.alias("_before"))), "_range")
    return placed.withColumn(name, F.greatest("_before", "_within")).select(*rows.columns, name)


def uncovered_ranges(covers: DataFrame, points: DataFrame, low: int, high: int) -> DataFrame:
    """The longest ranges of whole numbers from ``low`` to ``high`` that no interval covers.

    ``covers`` has columns first_id and last_id; ``points`` has ``at`` and numeric columns, which are
    summed over the points in each range. No number is listed, so the work follows the rows, not the ids.
    """
    sums = [c for c in points.columns if c != "at"]
    nothing = [F.lit(0).alias(c) for c in sums]
    starts = covers.select(F.col("first_id").alias("at"), F.lit(0).alias("_kind"), F.col("last_id").alias("_to"), *nothing)
    end = covers.sparkSession.range(1).select(
        F.lit(high + 1).cast("long").alias("at"), F.lit(0).alias("_kind"), F.lit(high + 1).cast("long").alias("_to"), *nothing
    )
    inside = points.where(F.col("at").between(low, high))
    rows = starts.unionByName(end).unionByName(inside.select("at", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_to"), *sums))
    rows = with_greatest_before(rows, ["at", "_kind", "_to"], "_to", "_reached")
    first = F.greatest(F.lit(low), F.col("_reached") + 1)
    open_ = rows.withColumn("first_id", first).where(F.col("first_id") <= F.col("at") - F.when(F.col("_kind") == 0, 1).otherwise(0))
    last = F.max(F.when(F.col("_kind") == 0, F.least(F.col("at") - 1, F.lit(high)))).alias("last_id")
    return open_.groupBy("first_id").agg(last, *[F.sum(c).alias(c) for c in sums])
