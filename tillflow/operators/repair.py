"""Cleaning rejected batches: which of their rows can be applied, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.batches import LOAD_ORDER, any_null
from tillflow.operators.joins import bounded


def clean_batches(batches: DataFrame, checks: DataFrame, keys: list[str], bad_value: Column | None = None) -> DataFrame:
    """The rows of rejected batches, identical ones once, with ``_copies`` and ``_reason``.

    ``_reason`` is NULL for a row that can be applied, else the first that holds: ``null_key``,
    ``bad_value`` or ``repeated_key`` (different rows of the batch share the key, so none is right).
    """
    rejected = bounded(checks.where(~F.col("accepted")).select(*LOAD_ORDER))
    rows = batches.join(rejected, list(LOAD_ORDER), "left_semi").groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_copies"))
    unusable = F.when(any_null(keys), "null_key")
    if bad_value is not None:
        unusable = unusable.when(bad_value, "bad_value")
    rows = rows.withColumn("_unusable", unusable)
    group = [*LOAD_ORDER, *keys]
    repeated = rows.where("_unusable is null").groupBy(*group).count().where("count > 1").drop("count")
    marked = rows.join(repeated.withColumn("_repeated", F.lit("repeated_key")), group, "left")
    return marked.select(*batches.columns, "_copies", F.coalesce("_unusable", "_repeated").alias("_reason"))
