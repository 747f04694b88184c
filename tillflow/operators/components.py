"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import materialized


def _closest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each record, or the record itself if it is smaller."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(record, component) for every record in `links` (a, b); a component's name is its smallest record.

    Alternates two steps until nothing changes: every record hands its larger neighbours, then its
    smaller ones, to the smallest of them. Both keep records connected, and stars of growing size
    form around the smallest records in a few rounds. All steps are joins and aggregations.
    """
    links = materialized(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_closest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialized(larger.distinct())
        low = _closest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = materialized(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        if not after.exceptAll(links).take(1) and not links.exceptAll(after).take(1):
            break
        links = after
    roots = links.select("b").distinct().select(F.col("b").alias("record"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("record"), F.col("b").alias("component")).unionByName(roots)
