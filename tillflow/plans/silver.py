"""Silver jobs: apply landed batches to the keyed current-state tables, and audits of the batches.

Jobs named ``load_*`` write their table and check report to a fresh folder below the session's
shared folder and return the table read back. The ``silver_*`` helpers return the same tables as
plain DataFrames for jobs that only read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.times import offset_minutes, parse_iso_utc
from tillflow.operators import audits, cursor, history
from tillflow.operators.batches import accepted_in_turn, accepted_rows, insert_update_counts, load_turns
from tillflow.operators.joins import materialized
from tillflow.operators.quality import check_not_null as not_null_rows
from tillflow.operators.quality import check_unique as unique_failures
from tillflow.operators.silver import (
    CHECKERS,
    LOADERS,
    check_customer_batches,
    check_line_batches,
    check_product_batches,
    load_customers,
    load_headers,
    load_lines,
    load_products,
)
from tillflow.operators.validate import publish_split, validate_customers, validate_products
from tillflow.plans.storage import publish
from tillflow.session import configure, new_run_dir
from tillflow.sources import tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- silver tables as DataFrames ---------------------------------------------------------------


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return load_products(tables.product_batches(spark, root))[0]


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return load_customers(tables.customer_batches(spark, root))[0]


def silver_headers(spark: SparkSession, root: str) -> DataFrame:
    return load_headers(tables.sale_header_batches(spark, root))[0]


def silver_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(tables.sale_line_batches(spark, root))[0]


# --- load jobs ---------------------------------------------------------------------------------


def _load_job(spark: SparkSession, name: str, batches: DataFrame, run: str | None = None) -> tuple[DataFrame, str]:
    """Write the check report, then the table (accepting batches by the written report)."""
    run = run or new_run_dir(spark, f"load-{name}")
    checks = spark.read.parquet(publish(CHECKERS[name](batches), run, f"{name}_batch_checks"))
    table, _ = LOADERS[name](batches, checks=checks)
    return spark.read.parquet(publish(table, run, name)), run


def load_products_silver(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed product batch in load order to an empty silver product table."""
    configure(spark)
    return _load_job(spark, "products", tables.product_batches(spark, root))[0]


def load_customers_silver(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed customer batch; contact lists are replaced whole, never merged."""
    configure(spark)
    return _load_job(spark, "customers", tables.customer_batches(spark, root))[0]


def load_sale_lines_silver(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed sale-line batch by upsert on (sale_id, line_no); nothing is deleted."""
    configure(spark)
    return _load_job(spark, "sales_product", tables.sale_line_batches(spark, root))[0]


def load_sale_headers_silver(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply every landed sale-header batch, then advance the sales cursor (table first, cursor last)."""
    configure(spark)
    loaded, run = _load_job(spark, "sales_customer", tables.sale_header_batches(spark, root))
    state = tables.ingestion_state(spark, root)
    publish(cursor.advance_after_headers(state, loaded, run_ts or _now()), run, "ingestion_state")
    return loaded


# --- batch audits ------------------------------------------------------------------------------


def _all_checks(spark: SparkSession, root: str, written: bool = False):
    """(batches, per-batch checks, keys) of the four batch tables; ``written`` materializes the checks."""
    found = []
    for name, batches in (
        ("products", tables.product_batches(spark, root)),
        ("customers", tables.customer_batches(spark, root)),
        ("sales_customer", tables.sale_header_batches(spark, root)),
        ("sales_product", tables.sale_line_batches(spark, root)),
    ):
        checks = CHECKERS[name](batches)
        found.append((batches, materialized(checks) if written else checks, schemas.SILVER[name].keys))
    return found


def batch_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch of the four batch tables: NULL keys, repeated keys, bad values, acceptance."""
    configure(spark)
    parts = [checks for _, checks, _ in _all_checks(spark, root)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch in load order: keys an upsert inserts and keys it updates."""
    configure(spark)
    parts = []
    for batches, checks, keys in _all_checks(spark, root, written=True):
        parts.append(insert_update_counts(batches, checks, keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "batch_label", "_batch_id")


def latest_product_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the most recent product batch (greatest label, then batch id)."""
    configure(spark)
    pb = tables.product_batches(spark, root)
    last = pb.agg(F.max(F.struct("batch_label", "_batch_id")).alias("_m")).first()["_m"]
    if last is None:
        raise ValueError("no landed product batch")
    return pb.where((F.col("batch_label") == last["batch_label"]) & (F.col("_batch_id") == last["_batch_id"]))


def products_as_of_batch(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Silver products as they stood after batch label ``label`` (default: the sixth smallest label)."""
    configure(spark)
    pb = tables.product_batches(spark, root)
    if label is None:
        labels = pb.select("batch_label").distinct().orderBy("batch_label").limit(6).agg(F.max("batch_label"))
        label = labels.first()[0]
    return load_products(pb.where(F.col("batch_label") <= F.lit(label)))[0]


def _page_with_total(table: DataFrame, key: str, values: list[str], limit: int) -> DataFrame:
    """The first ``limit`` rows in key order, each with the row count of the whole table."""
    if not 1 <= limit <= 250:
        raise ValueError("limit must be between 1 and 250")
    table = materialized(table.select(key, *values))
    return table.orderBy(key).limit(limit).withColumn("total_items", F.lit(table.count()).cast("long"))


def catalogue_page_with_total(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The first ``limit`` products in SKU order with the full product count on every row."""
    products = silver_products(configure(spark), root)
    return _page_with_total(products, "product_sku", ["description", "unit_amount", "supplier"], limit)


def customer_page_with_total(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The first ``limit`` customers in id order with the full customer count on every row."""
    customers = silver_customers(configure(spark), root)
    return _page_with_total(customers, "customer_id", ["emails", "phone_numbers"], limit)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed product rows whose SKU is NULL."""
    configure(spark)
    return not_null_rows(tables.product_batches(spark, root), "product_sku")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale header ids on two or more rows, over all batches."""
    configure(spark)
    return unique_failures(tables.sale_header_batches(spark, root), "id")


def duplicate_rows_in_batches(spark: SparkSession, root: str) -> DataFrame:
    """Sale line rows delivered more than once with every column identical."""
    configure(spark)
    return audits.duplicate_rows(tables.sale_line_batches(spark, root))


def parse_sale_times(spark: SparkSession, root: str) -> DataFrame:
    """Every landed header's ISO time text as a UTC instant and its written offset in minutes."""
    configure(spark)
    hb = tables.sale_header_batches(spark, root)
    ts = parse_iso_utc(F.col("datetime"))
    return hb.select(
        "id", "_batch_id", "datetime", ts.alias("sale_ts"), F.when(ts.isNotNull(), offset_minutes(F.col("datetime"))).alias("offset_minutes")
    )


def validate_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed product row with the product rules it breaks."""
    configure(spark)
    checked = validate_products(tables.product_batches(spark, root))
    return publish_split(checked, new_run_dir(spark, "validate-products"), "product_records", publish)


def validate_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed customer row with lists defaulted to [] and the customer rules it breaks."""
    configure(spark)
    checked = validate_customers(tables.customer_batches(spark, root))
    return publish_split(checked, new_run_dir(spark, "validate-customers"), "customer_records", publish)


def amended_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose header was delivered in more than one batch, and how many versions differ."""
    configure(spark)
    return audits.amended_sales(tables.sale_header_batches(spark, root))


def stale_lines_after_resend(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines left over from an earlier delivery of a sale resent with fewer lines."""
    configure(spark)
    lb = tables.sale_line_batches(spark, root)
    turns = load_turns(check_line_batches(lb))
    return audits.stale_lines_after_resend(accepted_in_turn(lb, turns), turns)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's list-price periods from accepted catalogue batches."""
    configure(spark)
    pb = tables.product_batches(spark, root)
    return history.product_price_history(accepted_rows(pb, check_product_batches(pb)))


def customer_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's contact-list periods from accepted customer batches."""
    configure(spark)
    cb = tables.customer_batches(spark, root)
    return history.customer_contact_history(accepted_rows(cb, check_customer_batches(cb)))

