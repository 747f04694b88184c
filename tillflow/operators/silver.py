"""Silver tables from landed batches: products, customers, sale headers and sale lines.

Each loader returns ``(table, checks)``: the current-state table after applying every accepted
batch in load order to an empty table, and the per-batch check report (rejected batches included).
A job that writes the report first can pass the written copy as ``checks`` so the checks are not
computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.times import parse_iso_utc
from tillflow.operators.batches import batch_checks, load_batches
from tillflow.operators.joins import DEFAULT_MAX_BROADCAST_ROWS


def header_time_unparseable(datetime_text: Column) -> Column:
    """A sale time that is present but is not ISO-8601 text."""
    return datetime_text.isNotNull() & parse_iso_utc(datetime_text).isNull()


def check_product_batches(batches: DataFrame) -> DataFrame:
    return batch_checks(batches, "product_batches", schemas.PRODUCTS.keys)


def check_customer_batches(batches: DataFrame) -> DataFrame:
    return batch_checks(batches, "customer_batches", schemas.CUSTOMERS.keys)


def check_header_batches(batches: DataFrame) -> DataFrame:
    return batch_checks(
        batches, "sale_header_batches", schemas.SALE_HEADERS.keys, header_time_unparseable(F.col("datetime"))
    )


def check_line_batches(batches: DataFrame) -> DataFrame:
    return batch_checks(batches, "sale_line_batches", schemas.SALE_LINES.keys)


def load_products(
    batches: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, checks: DataFrame | None = None
):
    checks = check_product_batches(batches) if checks is None else checks
    spec = schemas.PRODUCTS
    return load_batches(batches, checks, spec.keys, spec.columns, max_broadcast_rows), checks


def load_customers(
    batches: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, checks: DataFrame | None = None
):
    checks = check_customer_batches(batches) if checks is None else checks
    spec = schemas.CUSTOMERS
    return load_batches(batches, checks, spec.keys, spec.columns, max_broadcast_rows), checks


def load_headers(
    batches: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, checks: DataFrame | None = None
):
    """Sale headers; the ISO time text becomes a UTC timestamp once per surviving key."""
    checks = check_header_batches(batches) if checks is None else checks
    spec = schemas.SALE_HEADERS
    table = load_batches(batches, checks, spec.keys, spec.columns, max_broadcast_rows)
    return table.withColumn("datetime", parse_iso_utc(F.col("datetime"))), checks


def load_lines(
    batches: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, checks: DataFrame | None = None
):
    """Sale lines, clustered by sale: a sale has few lines, and joins with its header need no new shuffle."""
    checks = check_line_batches(batches) if checks is None else checks
    spec = schemas.SALE_LINES
    return load_batches(batches, checks, spec.keys, spec.columns, max_broadcast_rows, cluster=("sale_id",)), checks


CHECKERS = {
    "products": check_product_batches,
    "customers": check_customer_batches,
    "sales_customer": check_header_batches,
    "sales_product": check_line_batches,
}
LOADERS = {"products": load_products, "customers": load_customers, "sales_customer": load_headers, "sales_product": load_lines}


def rejected(checks: DataFrame) -> DataFrame:
    """The rejected batches of a check report."""
    return checks.where(~F.col("accepted"))
