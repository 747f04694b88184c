"""Audits of landed and silver data: what the fact and marts silently leave out or get wrong.

All of them are joins and aggregations on keys. Anti and semi joins against key sets avoid carrying
payload columns through the shuffle; per-key summaries aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.exact import MONEY_SUM
from tillflow.operators.batches import latest_per_key
from tillflow.operators.joins import bounded


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Silver lines whose sale has no silver header."""
    ids = headers.select(F.col("id").alias("sale_id"))
    return lines.join(ids, "sale_id", "left_anti").select(
        "sale_id", "line_no", "product_sku", "quantity", "amount", "_batch_id"
    )


def sales_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Silver headers with no silver line at all."""
    sold = lines.select(F.col("sale_id").alias("id")).distinct()
    return headers.join(sold, "id", "left_anti").select("id", "datetime", "total_amount", "customer_id", "_batch_id")


def unknown_sku_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per unmatched SKU text (NULL included): line count, distinct sales, summed amount.

    Lines are summed per SKU and sale before the join, and per SKU after it, so no task gets all
    lines of a common SKU.
    """
    per_sale = lines.groupBy("product_sku", "sale_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    per_sku = per_sale.groupBy("product_sku").agg(
        F.sum("_n").alias("n_lines"), F.count("sale_id").alias("n_sales"), F.sum("_amount").cast(MONEY_SUM).alias("total_amount")
    )
    return per_sku.join(products.select("product_sku"), "product_sku", "left_anti")


def unknown_customer_sales(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per unmatched customer id (NULL included): sale count and summed header totals."""
    per_customer = headers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount")
    )
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")


def header_line_total_mismatch(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose total is NULL or differs from the sum of their lines' amounts (0 without lines)."""
    sums = lines.groupBy(F.col("sale_id").alias("id")).agg(F.sum("amount").cast(MONEY_SUM).alias("_s"))
    joined = headers.select("id", "total_amount").join(sums, "id", "left")
    lines_amount = F.coalesce(F.col("_s"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    out = joined.select("id", "total_amount", lines_amount.alias("lines_amount"))
    return out.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_amount"))).select(
        "id",
        "total_amount",
        "lines_amount",
        (F.col("total_amount") - F.col("lines_amount")).cast("decimal(29,4)").alias("difference"),
    )


def late_sales(headers: DataFrame, lag_days: int = 7) -> DataFrame:
    """Headers landed more than ``lag_days`` after their sale time, with the lag in whole seconds."""
    lag_micros = F.unix_micros("_ingestion_ts") - F.unix_micros("datetime")
    return headers.where(F.col("datetime").isNotNull() & (lag_micros > F.lit(lag_days * 86400 * 1_000_000))).select(
        "id", "datetime", "_ingestion_ts", F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )


def amended_sales(header_batches: DataFrame) -> DataFrame:
    """Ids delivered in two or more batches, with the number of distinct versions and label range."""
    rows = header_batches.where(F.col("id").isNotNull())
    version = F.struct("datetime", "total_amount", "customer_id")
    per_id = rows.groupBy("id").agg(
        F.countDistinct("_batch_id").alias("n_batches"),
        F.count_distinct(version).alias("n_versions"),
        F.min("batch_label").alias("first_label"),
        F.max("batch_label").alias("last_label"),
    )
    return per_id.where(F.col("n_batches") >= 2).select(
        "id", F.col("n_batches").cast("long"), F.col("n_versions").cast("long"), "first_label", "last_label"
    )


def stale_lines_after_resend(accepted_lines: DataFrame, turns: DataFrame) -> DataFrame:
    """Silver lines absent from their sale's latest accepted delivery (a resend with fewer lines).

    Such a line was last delivered in an earlier batch than its sale. ``accepted_lines`` carry the
    ``_turn`` of their batch in ``turns``.
    """
    dealt = accepted_lines.select("sale_id", "line_no", "_turn").repartition("sale_id")
    silver_lines = latest_per_key(dealt, ["sale_id", "line_no"], ["_turn"])
    last = F.max("_turn").over(Window.partitionBy("sale_id"))
    stale = silver_lines.withColumn("_last", last).where("_turn < _last")
    latest = turns.select(F.col("_turn").alias("_last"), F.col("_batch_id").alias("latest_batch_id"))
    found = stale.join(turns, "_turn").join(latest, "_last")
    return found.select("sale_id", "line_no", "_batch_id", "latest_batch_id")


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times (all columns equal, NULL equal to NULL), with copies.

    Most rows occur once. Their hashes show which may not, and only those are compared in full.
    """
    cols = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    same_hash = Window.partitionBy("_hash").orderBy("_hash")
    seen = hashed.select("_hash").repartition("_hash").withColumn("_n", F.row_number().over(same_hash))
    repeated = hashed.join(bounded(seen.where("_n = 2").select("_hash")), "_hash", "left_semi")
    return (
        repeated.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*cols, F.col("copies").cast("long"))
    )


def resent_conflicts(decoded: DataFrame) -> DataFrame:
    """Sale ids in two or more pages whose decoded content differs between deliveries."""
    rows = decoded.where(F.col("id").isNotNull())
    content = F.struct("id", "datetime", "total_amount", "customer_id", "items")
    per_id = rows.groupBy("id").agg(
        F.countDistinct("response_id").alias("n_pages"), F.count_distinct(content).alias("n_versions")
    )
    return per_id.where((F.col("n_pages") >= 2) & (F.col("n_versions") >= 2)).select(
        "id", F.col("n_pages").cast("long"), F.col("n_versions").cast("long")
    )
