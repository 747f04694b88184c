"""What changed between two versions of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.batches import from_batches
from tillflow.operators.joins import bounded


def differing_rows(before: DataFrame, after: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The keys whose rows differ in any of ``values``, with structs ``before`` and ``after`` of them.

    The struct of a side without the key is NULL. Values compare exactly and NULL equals NULL, in keys
    too. Each version must hold a key at most once.
    """
    old = before.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*values).alias("before"))
    new = after.select(*[F.col(k).alias(f"_new_{k}") for k in keys], F.struct(*values).alias("after"))
    same_key = reduce(Column.__and__, [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    joined = old.join(new, same_key, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    return joined.select(*[F.coalesce(f"_old_{k}", f"_new_{k}").alias(k) for k in keys], "before", "after")


def differing_rows_of(before: DataFrame, after: DataFrame, keys: list[str], values: list[str], ids: DataFrame) -> DataFrame:
    """:func:`differing_rows` when only the batches ``ids`` have come, grown or gone between the versions.

    A key can then only differ if one of its rows is from such a batch. The other rows are not compared.
    """
    given = from_batches(before, ids).select(*keys).unionByName(from_batches(after, ids).select(*keys))
    touched = bounded(given.distinct())
    return differing_rows(before.join(touched, keys, "left_semi"), after.join(touched, keys, "left_semi"), keys, values)
