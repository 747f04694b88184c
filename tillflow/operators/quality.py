"""Data-quality checks on key columns: not_null and unique, and a report of failure counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check_name", "model", "column_name", "failures", "should_warn", "should_error"]


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`raise_on_failure` when any check reports failures."""


def check_not_null(table: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, unchanged (an empty or blank string is not NULL)."""
    return table.where(F.col(column).isNull())


def check_unique(table: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` on two or more rows, with its row count."""
    return (
        table.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def key_check_counts(table: DataFrame, model: str, column: str) -> DataFrame:
    """The not_null and unique failure counts of one key column.

    Nearly all keys are different, so they are dealt out and sorted, and each repeated one has one second
    row: counts per key would hold every key of a task in memory. NULLs are counted where they are read.
    """
    keys = table.select(F.col(column).alias("_v"))
    same_key = Window.partitionBy("_v").orderBy("_v")
    seen = keys.where("_v is not null").repartition("_v").withColumn("_n", F.row_number().over(same_key))
    failures = {
        "not_null": keys.agg(F.count(F.when(F.col("_v").isNull(), 1)).alias("failures")),
        "unique": seen.where("_n = 2").agg(F.count(F.lit(1)).alias("failures")),
    }
    counts = [
        found.select(
            F.lit(f"{test}_{model}_{column}").alias("check_name"),
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            "failures",
            (F.col("failures") > 0).alias("should_warn"),
            (F.col("failures") > 0).alias("should_error"),
        )
        for test, found in failures.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def quality_report(checked: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """One row per check over (table, model name, key column) triples."""
    parts = [key_check_counts(t, m, c) for t, m, c in checked]
    return reduce(DataFrame.unionByName, parts).orderBy("check_name")


def raise_on_failure(report: DataFrame) -> None:
    """Fail the run when any check has failures (one scalar per failing check reaches the driver)."""
    failing = [r["check_name"] for r in report.where(F.col("failures") > 0).select("check_name").collect()]
    if failing:
        raise QualityCheckFailed(f"quality checks failed: {', '.join(sorted(failing))}")
