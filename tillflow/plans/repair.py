"""Repair jobs: good rows of rejected batches, batches that land late, and batches taken back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators.batches import accepted_rows
from tillflow.operators.differences import differing_rows_of
from tillflow.operators.joins import bounded, materialized
from tillflow.operators.repair import clean_batches
from tillflow.operators.silver import CHECKERS, LOADERS, header_time_unparseable
from tillflow.plans.refresh import build_gold, landed_batches, load_pending, store_silver, unload_batches
from tillflow.plans.storage import publish, read_current
from tillflow.session import configure, new_run_dir
from tillflow.sources import tables


def repair_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply what is usable of the rejected batches, each at its own place in load order.

    Writes the four repaired silver tables and, for each, its quarantined rows with their reason.
    Returns one row per rejected batch with the fate of its rows; ``in_silver`` counts the rows of the
    repaired table that still hold its values.
    """
    configure(spark)
    run, reports = new_run_dir(spark, "repair"), []
    for name, spec in zip(schemas.SILVER, schemas.BATCHES.values(), strict=True):
        batches = tables.read_table(spark, root, spec.name).select(*spec.columns)
        checks = materialized(CHECKERS[name](batches))
        bad_time = header_time_unparseable(F.col("datetime")) if name == "sales_customer" else None
        cleaned = materialized(clean_batches(batches, checks, list(spec.keys), bad_time))
        publish(cleaned.where("_reason is not null"), run, f"{name}_quarantine")
        usable = accepted_rows(batches, checks).unionByName(cleaned.where("_reason is null").select(*spec.columns))
        table, _ = LOADERS[name](usable, checks=checks.withColumn("accepted", F.lit(True)))
        silver = spark.read.parquet(publish(table, run, name))

        fates = cleaned.groupBy("_batch_id").agg(
            F.sum(F.col("_copies") - 1).alias("repeats_removed"),
            F.count("_reason").alias("quarantined"),
            F.count(F.when(F.col("_reason").isNull(), 1)).alias("applied"),
        )
        standing = silver.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("in_silver"))
        found = checks.where("not accepted").join(fates, "_batch_id").join(standing, "_batch_id", "left")
        counts = ["n_rows", "repeats_removed", "quarantined", "applied"]
        reports.append(
            found.select("table_name", "_batch_id", "batch_label", *counts, F.coalesce("in_silver", F.lit(0)).alias("in_silver"))
        )
    return materialized(reduce(DataFrame.unionByName, reports))


SALES = {"sales_customer": ("id", None, "total_amount"), "sales_product": ("sale_id", "line_no", "amount")}


def _amounts(changes: DataFrame, name: str, *extra) -> DataFrame:
    """Changed header or line rows in one layout: table, sale, line, ``extra`` and both amounts."""
    sale, line, amount = SALES[name]
    return changes.select(
        F.lit(name).alias("table_name"),
        F.col(sale).alias("sale_id"),
        (F.col(line) if line else F.lit(None)).cast("int").alias("line_no"),
        *extra,
        F.col(f"before.{amount}").alias("amount_before"),
        F.col(f"after.{amount}").alias("amount_after"),
    )


def load_late_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load sale batches in two runs, the first without two of them in whole or part; returns what the second changed.

    The batches with the second smallest label land only for the second run. Of those with the third, the
    sales above their mean id do: a batch that has grown is judged again whole.
    """
    configure(spark)
    warehouse = new_run_dir(spark, "late")
    silver, meta = f"{warehouse}/silver", f"{warehouse}/meta"
    landed = {"sales_customer": tables.sale_header_batches(spark, root), "sales_product": tables.sale_line_batches(spark, root)}
    labels = landed["sales_customer"].select("batch_label").distinct().orderBy("batch_label").limit(3).collect()
    second, third = ([r[0] for r in labels] + ["", "", ""])[1:3]
    middle = landed["sales_customer"].where(F.col("batch_label") == third).agg(F.avg("id")).first()[0]

    changes = []
    for name, batches in landed.items():
        above = F.coalesce(F.col(SALES[name][0]) > F.lit(middle), F.lit(False))
        in_time = batches.where((F.col("batch_label") != second) & ~((F.col("batch_label") == third) & above))
        before = load_pending(spark, name, in_time, silver, meta)
        after = load_pending(spark, name, batches, silver, meta)
        spec, late = schemas.SILVER[name], batches.where(F.col("batch_label").isin(second, third))
        ids = bounded(late.select("_batch_id").distinct())
        changed = differing_rows_of(before, after, list(spec.keys), spec.values, ids)
        change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("replaced")
        changes.append(_amounts(changed, name, change.alias("change")))
    return materialized(changes[0].unionByName(changes[1]))


def withdraw_batches(spark: SparkSession, root: str, warehouse: str, labels: list[str]) -> DataFrame:
    """Rebuild silver sales, fact and mart without the sale batches labelled ``labels``; returns the rows they had given.

    An earlier accepted delivery takes a row's place (``restored``), or the row goes (``removed``). The
    warehouse remembers the labels, so later withdrawals leave these batches out as well.
    """
    configure(spark)
    silver, gold, meta = f"{warehouse}/silver", f"{warehouse}/gold", f"{warehouse}/meta"
    gone = read_current(spark, meta, "withdrawn_labels", "batch_label string")
    gone = gone.unionByName(spark.createDataFrame([(label,) for label in labels], "batch_label string")).distinct()
    landed = landed_batches(spark, root, warehouse)
    publish(gone, meta, "withdrawn_labels")
    kept, loaded, changes = landed_batches(spark, root, warehouse), {}, []
    for name in SALES:
        spec, before, rows = schemas.SILVER[name], read_current(spark, silver, name), landed[name]
        withdrawn = bounded(rows.where(F.col("batch_label").isin(labels)).select("_batch_id").distinct())
        loaded[name] = unload_batches(spark, name, kept[name], gone, withdrawn, silver, meta)
        changed = differing_rows_of(before, loaded[name], list(spec.keys), spec.values, withdrawn)
        given = changed.withColumn("_batch_id", F.col("before._batch_id")).join(withdrawn, "_batch_id", "left_semi")
        action = F.when(F.col("after").isNull(), "removed").otherwise("restored")
        changes.append(_amounts(given, name, action.alias("action")))
    loaded["products"] = read_current(spark, silver, "products")
    loaded["customers"] = read_current(spark, silver, "customers")
    build_gold(loaded, gold, meta)
    return materialized(changes[0].unionByName(changes[1]))


def withdraw_sale_batch(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Take the sale batches labelled ``label`` (default: the fourth smallest) out of a warehouse that holds all."""
    warehouse = new_run_dir(spark, "withdraw")
    store_silver(spark, root, warehouse)
    if label is None:
        labels = tables.sale_header_batches(spark, root).select("batch_label").distinct().orderBy("batch_label")
        label = labels.limit(4).agg(F.max("batch_label")).first()[0]
    return withdraw_batches(spark, root, warehouse, [label])
