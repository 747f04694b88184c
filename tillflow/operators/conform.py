"""Staging a batch in a target table's shape: match columns by name and cast to the target types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The batch carries columns the target does not declare."""


def conform_to_schema(batch: DataFrame, target: StructType, allow_extra: bool = False) -> DataFrame:
    """``batch`` with exactly the target's columns, in its order and types.

    Columns match by name. A target column missing from the batch becomes NULL; a batch column
    the target lacks raises :class:`SchemaMismatch` unless ``allow_extra``. Values are cast with
    ``cast``, which under ANSI mode fails the job on a value that does not convert, so a bad
    batch never reaches the table.
    """
    present = set(batch.columns)
    extra = sorted(present - set(target.fieldNames()))
    if extra and not allow_extra:
        raise SchemaMismatch(f"columns not in the target: {', '.join(extra)}")
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ]
    return batch.select(*cols)


def unconvertible(batch: DataFrame, target: StructType) -> DataFrame:
    """Rows holding a value that would not convert to the target type, with the failing columns.

    The non-failing counterpart of :func:`conform_to_schema`: ``try_cast`` yields NULL where
    ``cast`` would fail, so a non-NULL value that becomes NULL is the culprit.
    """
    present = [f for f in target.fields if f.name in batch.columns]
    failing = F.array(
        *[
            F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
            for f in present
        ]
    )
    flagged = batch.withColumn("_failing", F.filter(failing, lambda c: c.isNotNull()))
    return flagged.where(F.size("_failing") > 0).withColumnRenamed("_failing", "failing_columns")
