"""Slowly changing histories (one row per period of unchanged values) from accepted batches.

Each key's deliveries are ordered by load order; a delivery starts a new period when its tracked
values differ (NULL-safe) from the previous delivery. The windows partition by key, so a key's
window holds one row per accepted batch that delivered it, never the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.batches import LOAD_ORDER


def periods(accepted: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """key, tracked values, valid_from, valid_to, is_current per period of unchanged values."""
    ordered = Window.partitionBy(key).orderBy(*LOAD_ORDER)
    same = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in tracked]
    )
    starts = accepted.select(key, *tracked, "_ingestion_ts", *LOAD_ORDER).withColumn(
        "_start", F.lag(F.lit(1)).over(ordered).isNull() | ~same
    )
    starts = starts.where("_start")
    following = Window.partitionBy(key).orderBy(*LOAD_ORDER)
    return starts.select(
        key,
        *tracked,
        F.col("_ingestion_ts").alias("valid_from"),
        F.lead("_ingestion_ts").over(following).alias("valid_to"),
        F.lead(F.lit(1)).over(following).isNull().alias("is_current"),
    )


def product_price_history(accepted_products: DataFrame) -> DataFrame:
    return periods(accepted_products, "product_sku", ["unit_amount"])


def customer_contact_history(accepted_customers: DataFrame) -> DataFrame:
    return periods(accepted_customers, "customer_id", ["emails", "phone_numbers"])
