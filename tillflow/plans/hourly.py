"""The hourly run over a stored warehouse, from new API pages to the daily mart, and what it restated.

A run lands the records of new pages in bronze, loads them into silver, moves the sales cursor, and
replaces the gold models. Each step commits on its own and is skipped or repeated without harm, so a run
that stopped anywhere is finished by the next one:

* The records of all new pages and the list of pages read land together, as one delivery.
* Silver tables commit with the list of batches they hold, so a batch is never applied twice.
* The cursor moves last, past the accepted sales of all landed pages at or above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import cursor, models
from tillflow.operators.batches import accepted_rows
from tillflow.operators.differences import differing_rows
from tillflow.operators.joins import bounded, materialized
from tillflow.plans.ingest import HEADER_COLUMNS, sale_lines_of
from tillflow.plans.refresh import build_gold, landed_batches, load_pending, store_silver, stored_state
from tillflow.plans.storage import current_entry, land, materialize, publish, read_current, read_landed
from tillflow.session import configure, new_run_dir
from tillflow.sources import api_pages, tables

PAGES = "response_id bigint, entity string, outcome string"


def land_new_pages(spark: SparkSession, responses: DataFrame, bronze: str, start: int) -> None:
    """Land the records of the pages not read before, every page as a batch of its own.

    Of sales pages, records with an id at or above ``start`` count. Failed pages are listed as read
    with the reason, and give no rows.
    """
    read = read_landed(spark, bronze, "pages", "pages", PAGES).select("response_id")
    new = materialized(responses.join(bounded(read), "response_id", "left_anti").select(*responses.columns))
    if new.isEmpty():
        return
    sales = materialized(api_pages.decode_sales(new, keep_received_at=True).where(F.col("id") >= start))
    rows = {
        schemas.PRODUCT_BATCHES: api_pages.decode_products(new, keep_received_at=True),
        schemas.CUSTOMER_BATCHES: api_pages.decode_customers(new, keep_received_at=True),
        schemas.SALE_HEADER_BATCHES: sales.select("response_id", "received_at", *HEADER_COLUMNS),
        schemas.SALE_LINE_BATCHES: sale_lines_of(sales).join(
            bounded(new.select("response_id", "received_at")), "response_id"
        ),
    }
    parts = {spec.name: api_pages.with_page_batch(part).select(*spec.columns) for spec, part in rows.items()}
    land(spark, bronze, "pages", {**parts, "pages": api_pages.page_health(new).select("response_id", "entity", "outcome")})


def hourly_refresh(
    spark: SparkSession, root: str, warehouse: str, fail_on_check: bool = False, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Take the new API pages under ``root`` into the warehouse; returns the daily mart.

    Pages load in order of receipt and count like landed batches: one with a NULL or repeated key or an
    unreadable sale time is rejected whole, a sale page's headers and lines each on their own. The
    reports ``failed_pages`` and ``rejected_batches`` are replaced in every run.
    """
    configure(spark)
    bronze, silver, gold, meta = (f"{warehouse}/{part}" for part in ("bronze", "silver", "gold", "meta"))
    state = stored_state(spark, root, meta)
    start = cursor.read_cursor(state)
    land_new_pages(spark, tables.api_responses(spark, root), bronze, start)
    failed = read_landed(spark, bronze, "pages", "pages", PAGES).where("outcome not in ('ok', 'empty', 'no_items')")
    publish(failed, meta, "failed_pages")

    batches = landed_batches(spark, root, warehouse)
    loaded = {name: load_pending(spark, name, rows, silver, meta) for name, rows in batches.items()}
    checks = {name: spark.read.parquet(current_entry(spark, silver, name)["note"]) for name in loaded}
    rejected = [seen.where("not accepted") for seen in checks.values()]
    publish(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]).unionByName(rejected[3]), meta, "rejected_batches")

    spec = schemas.SALE_HEADER_BATCHES
    taken = read_landed(spark, bronze, "pages", spec.name, spec.ddl).where(F.col("id") >= start)
    now = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    moved = cursor.advance_after_headers(state, accepted_rows(taken, checks["sales_customer"]), now)
    publish(moved, meta, "ingestion_state")
    return build_gold(loaded, gold, meta, fail_on_check)


def run_hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One hourly run over a warehouse that holds all landed batches; returns the daily mart."""
    warehouse = new_run_dir(spark, "hourly")
    store_silver(spark, root, warehouse)
    return hourly_refresh(spark, root, warehouse)


CALENDAR = "mart_calendar_day_kpis"


def restate_calendar_days(spark: SparkSession, warehouse: str, fact: DataFrame) -> DataFrame:
    """Replace the calendar-day mart from ``fact``; returns the days that differ from the mart before.

    Amended and late sales and changed prices restate days published long ago.
    """
    gold, values = f"{warehouse}/gold", ["total_units", "total_revenue", "avg_discount"]
    mart = models.mart_calendar_day_kpis(fact)
    before = read_current(spark, gold, CALENDAR, mart.schema)
    days = differing_rows(before, materialize(mart, gold, CALENDAR), ["day"], values)
    names = {"units": "total_units", "revenue": "total_revenue", "avg_discount": "avg_discount"}
    sides = [F.col(f"{side}.{of}").alias(f"{name}_{side}") for name, of in names.items() for side in ("before", "after")]
    return materialize(days.select("day", *sides), gold, "restated_days")


def restated_days(spark: SparkSession, root: str) -> DataFrame:
    """The calendar days whose published figures an hourly run changed, with both versions of them."""
    warehouse = new_run_dir(spark, "restated")
    stored = store_silver(spark, root, warehouse)
    fact = models.sales_item(stored["sales_product"], stored["sales_customer"], stored["products"])
    restate_calendar_days(spark, warehouse, fact)
    hourly_refresh(spark, root, warehouse)
    return restate_calendar_days(spark, warehouse, read_current(spark, f"{warehouse}/gold", "sales_item"))
