"""Ingestion jobs over landed API responses: decode, split, stamp, cursor handling and landing.

Every page of the requested range is read (the source's ``total_items`` is never trusted as a row
count). When a sale arrives in several pages, the latest fetch wins: the greatest (received_at,
response_id), then the last position in that page: a ``row_number`` window per id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import parse_iso_utc, whole_seconds
from tillflow.operators import audits, cursor
from tillflow.operators.batches import latest_per_key
from tillflow.operators.differences import differing_rows
from tillflow.operators.joins import bounded, materialized
from tillflow.operators.ordered import uncovered_ranges, with_greatest_before
from tillflow.operators.validate import publish_split, validate_sales
from tillflow.plans.silver import silver_customers, silver_headers, silver_products
from tillflow.plans.storage import publish, read_json_lines, write_json_lines
from tillflow.session import configure, new_run_dir
from tillflow.sources import api_pages, tables

HEADER_COLUMNS = ["id", "datetime", "total_amount", "customer_id"]
LINE_FIELDS = ["product_sku", "quantity", "amount"]
BATCH_NAMESPACE = uuid.UUID("6f1c1b5e-2f4a-4c7e-9a53-7f0f3a7c2d10")


# --- decoding ------------------------------------------------------------------------------------


def decode_sale_pages(spark: SparkSession, root: str) -> DataFrame:
    """One typed nested record per sale element of every usable sales page."""
    configure(spark)
    return api_pages.decode_sales(tables.api_responses(spark, root))


def api_page_health(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response classified as usable, empty or failed, with its record count."""
    configure(spark)
    return api_pages.page_health(tables.api_responses(spark, root))


def unknown_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying keys outside their entity's declared fields."""
    configure(spark)
    return api_pages.unknown_keys(tables.api_responses(spark, root))


def sale_headers_of(decoded: DataFrame) -> DataFrame:
    return decoded.select("response_id", "record_pos", *HEADER_COLUMNS)


def sale_lines_of(decoded: DataFrame) -> DataFrame:
    """One row per element of ``items``, numbered from 1 in array order; no row for NULL or []."""
    exploded = decoded.select(
        "response_id", "record_pos", F.col("id").alias("sale_id"), F.posexplode("items").alias("_pos", "_line")
    )
    return exploded.select(
        "response_id",
        "record_pos",
        "sale_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[F.col(f"_line.{c}").alias(c) for c in LINE_FIELDS],
    )


def split_sale_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header row per decoded sale record, sales without lines included."""
    configure(spark)
    return sale_headers_of(api_pages.decode_sales(tables.api_responses(spark, root)))


def split_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of each decoded sale record."""
    configure(spark)
    return sale_lines_of(api_pages.decode_sales(tables.api_responses(spark, root)))


def stamp(df: DataFrame, batch_id: str, ingestion_ts: dt.datetime) -> DataFrame:
    """Add one batch id and one whole-second ingestion time, the same literal on every row."""
    return df.withColumns(
        {"_ingestion_ts": whole_seconds(F.lit(ingestion_ts).cast("timestamp")), "_batch_id": F.lit(batch_id)}
    )


DEFAULT_STAMP_TS = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def default_batch_id(entity: str, ingestion_ts: dt.datetime) -> str:
    """A batch id derived from the entity and time, so a rerun of the same batch reuses it."""
    return str(uuid.uuid5(BATCH_NAMESPACE, f"{entity}:{ingestion_ts.isoformat()}"))


def stamp_batch(
    spark: SparkSession, root: str, batch_id: str | None = None, ingestion_ts: dt.datetime | None = None
) -> DataFrame:
    """Decoded sale headers stamped with one batch id and one whole-second UTC time."""
    configure(spark)
    ts = ingestion_ts or DEFAULT_STAMP_TS
    headers = sale_headers_of(api_pages.decode_sales(tables.api_responses(spark, root)))
    return stamp(headers, batch_id or default_batch_id("sales", ts), ts)


# --- latest fetch per sale -----------------------------------------------------------------------


def latest_fetch(decoded: DataFrame) -> DataFrame:
    """One row per non-NULL id: the record of the latest page, then the last position in it.

    A sale's group holds one row per page that delivered it, so it stays small however often
    the sale is re-fetched.
    """
    rows = decoded.where(F.col("id").isNotNull())
    return latest_per_key(
        rows,
        ["id"],
        order=("received_at", "response_id", "record_pos"),
        columns=["datetime", "total_amount", "customer_id", "items", "response_id", "record_pos"],
    )


def _sale_summary(latest: DataFrame) -> DataFrame:
    return latest.select(
        "id",
        "datetime",
        "total_amount",
        "customer_id",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_lines"),
        "response_id",
    )


def sales_in_id_range(spark: SparkSession, root: str, lo: int = 1, hi: int = 2**63 - 1) -> DataFrame:
    """Sales with lo <= id < hi from every landed page, latest fetch winning (default: all ids)."""
    if lo < 1:
        raise ValueError("lo must be at least 1")
    configure(spark)
    decoded = api_pages.decode_sales(tables.api_responses(spark, root), keep_received_at=True)
    in_range = decoded.where((F.col("id") >= lo) & (F.col("id") < hi))
    return _sale_summary(latest_fetch(in_range))


def _since_cursor(spark: SparkSession, root: str) -> DataFrame:
    decoded = api_pages.decode_sales(tables.api_responses(spark, root), keep_received_at=True)
    start = cursor.read_cursor(tables.ingestion_state(spark, root))
    return latest_fetch(decoded.where(F.col("id") >= F.lit(start)))


def sales_since_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded sale at or after the stored cursor, one row per id, latest fetch winning."""
    configure(spark)
    return _sale_summary(_since_cursor(spark, root))


def next_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The next sale id to read: one past the greatest new id, else the current cursor."""
    configure(spark)
    return cursor.next_cursor(_since_cursor(spark, root).select("id"), tables.ingestion_state(spark, root))


SET_CURSOR_RUN_TS = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def set_cursor(
    spark: SparkSession, root: str, new_id: int = 10, note: str | None = None, run_ts: dt.datetime = SET_CURSOR_RUN_TS
) -> DataFrame:
    """The state table after overwriting the sales cursor (even backwards), keeping the old note."""
    configure(spark)
    return cursor.set_cursor(tables.ingestion_state(spark, root), new_id, note, run_ts)


def advance_cursor(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The state table after advancing the cursor past every accepted header batch."""
    configure(spark)
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return cursor.advance_after_headers(tables.ingestion_state(spark, root), silver_headers(spark, root), ts)


def resent_page_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sales delivered in several pages whose decoded content differs."""
    configure(spark)
    return audits.resent_conflicts(api_pages.decode_sales(tables.api_responses(spark, root)))


def validate_sale_records(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded sale record with the sale and line rules it breaks."""
    configure(spark)
    checked = validate_sales(api_pages.decode_sales(tables.api_responses(spark, root)))
    written = publish_split(checked, new_run_dir(spark, "validate-sales"), "sale_records", publish)
    return written.select("response_id", "record_pos", "id", "errors", "valid")


def cursor_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """The ranges of sale ids from the cursor on that no usable page delivered, to fetch them again.

    A usable page covers the ids from its start to its greatest record or to the next page's start,
    whichever is further.
    """
    configure(spark)
    responses = tables.api_responses(spark, root).where("entity = 'sales' and start_id is not null")
    usable = api_pages.page_health(responses).where("outcome = 'ok'").select("response_id", F.lit(True).alias("_usable"))
    tops = api_pages.decode_sales(responses).groupBy("response_id").agg(F.max("id").alias("_top"))
    pages = responses.select("response_id", "start_id").join(usable.join(tops, "response_id", "left"), "response_id", "left")
    starts = pages.groupBy("start_id").agg(
        F.max(F.when(F.col("_usable"), F.greatest("start_id", "_top"))).alias("_reach"), F.count(F.lit(1)).alias("n_requests")
    )
    # Going down from the last start, the greatest negative start before is the next start up.
    starts = with_greatest_before(starts.withColumn("_down", -F.col("start_id")), ["_down"], "_down", "_next")
    starts = materialized(starts.withColumn("last_id", F.greatest("_reach", -F.col("_next") - 1)))

    low = cursor.read_cursor(tables.ingestion_state(spark, root))
    headers = tables.sale_header_batches(spark, root)
    ends = [starts.agg(F.max("start_id") - 1).first()[0], headers.agg(F.max("id")).first()[0]]
    high = max([e for e in ends if e is not None], default=low - 1)
    requests = starts.select(F.col("start_id").alias("at"), "n_requests", F.lit(0).alias("n_landed"))
    landed = headers.where(F.col("id") >= low).select("id").distinct()
    points = requests.unionByName(landed.select(F.col("id").alias("at"), F.lit(0).alias("n_requests"), F.lit(1).alias("n_landed")))
    covers = starts.where("_reach is not null").select(F.col("start_id").alias("first_id"), "last_id")
    return uncovered_ranges(covers, points, low, high)


CATALOGUES = {
    "products": (api_pages.decode_products, silver_products, "product_sku", ["description", "supplier", "unit_amount"]),
    "customers": (api_pages.decode_customers, silver_customers, "customer_id", ["emails", "phone_numbers"]),
}


def catalogue_drift(spark: SparkSession, root: str) -> DataFrame:
    """Products and customers on which silver and the source's current pages disagree, and in what.

    Records of a failed page look as if deleted at the source, so those pages are reported beside the result.
    """
    configure(spark)
    responses, run, found = tables.api_responses(spark, root), new_run_dir(spark, "drift"), []
    for entity, (decode, silver, key, fields) in CATALOGUES.items():
        publish(api_pages.failed_pages(responses, entity), run, f"{entity}_failed_pages")
        sent = decode(responses, keep_received_at=True).where(F.col(key).isNotNull())
        source = latest_per_key(sent, [key], ("received_at", "response_id", "record_pos"), fields)
        changed = differing_rows(silver(spark, root), source, [key], fields)
        missing = F.when(F.col("after").isNull(), "not_in_source").when(F.col("before").isNull(), "not_in_silver")
        differing = [F.when(~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}")), F.lit(f)) for f in fields]
        found.append(
            changed.select(
                F.lit(entity).alias("entity"),
                F.col(key).alias("record_key"),
                F.coalesce(missing, F.lit("different")).alias("status"),
                F.when(missing.isNull(), F.array_compact(F.array(*differing))).alias("changed_fields"),
            )
        )
    return materialized(found[0].unionByName(found[1]))


# --- staging in the silver shape ----------------------------------------------------------------


def conform_pages(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted pages cast to the silver shape, rejected pages with a failing value)."""
    parsed = headers.withColumn("_ts", parse_iso_utc(F.col("datetime")))
    bad = parsed.where(F.col("datetime").isNotNull() & F.col("_ts").isNull())
    rejected = bad.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("bad_values"), F.min("datetime").alias("failing_value")
    )
    ok = parsed.join(bounded(rejected.select("response_id")), "response_id", "left_anti")
    staged = ok.select(
        "response_id", "record_pos", "id", F.col("_ts").alias("datetime"), "total_amount", "customer_id"
    )
    return staged, rejected


def conform_sale_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded sale headers cast to the silver shape page by page; a page with a bad time is rejected."""
    configure(spark)
    staged, rejected = conform_pages(sale_headers_of(api_pages.decode_sales(tables.api_responses(spark, root))))
    publish(rejected, new_run_dir(spark, "conform-sales"), "rejected_pages")
    return staged


# --- landing bronze batches ----------------------------------------------------------------------


def _default_stamp(responses: DataFrame, entity: str) -> tuple[str, dt.datetime]:
    latest = responses.where(F.col("entity") == entity).agg(F.max("received_at")).first()[0]
    ts = (latest or dt.datetime(1970, 1, 1)).replace(microsecond=0)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return default_batch_id(entity, ts), ts


def land_batch(df: DataFrame, bronze: str, entity: str, ingestion_ts: dt.datetime, batch_id: str) -> str | None:
    """Land rows as JSON lines in ``bronze/<entity>/batch_label=<label>_<batch id>``; None if empty."""
    if df.isEmpty():
        return None
    label = ingestion_ts.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    path = f"{bronze}/{entity}/batch_label={label}_{batch_id}"
    write_json_lines(df, path)
    return path


def _ingest_catalogue(
    spark: SparkSession, root: str, entity: str, decoder, batch_id: str | None, ingestion_ts: dt.datetime | None
) -> DataFrame:
    configure(spark)
    responses = tables.api_responses(spark, root)
    if batch_id is None or ingestion_ts is None:
        default_id, default_ts = _default_stamp(responses, entity)
        batch_id, ingestion_ts = batch_id or default_id, ingestion_ts or default_ts
    run = new_run_dir(spark, f"ingest-{entity}")
    publish(api_pages.failed_pages(responses, entity), run, f"{entity}_failed_pages")
    rows = stamp(decoder(responses), batch_id, ingestion_ts)
    path = land_batch(rows, f"{run}/bronze", entity, ingestion_ts, batch_id)
    return rows if path is None else read_json_lines(spark, path, rows.schema)


def ingest_product_pages(
    spark: SparkSession, root: str, batch_id: str | None = None, ingestion_ts: dt.datetime | None = None
) -> DataFrame:
    """Decode product pages into one stamped bronze batch and land it."""
    return _ingest_catalogue(spark, root, "products", api_pages.decode_products, batch_id, ingestion_ts)


def ingest_customer_pages(
    spark: SparkSession, root: str, batch_id: str | None = None, ingestion_ts: dt.datetime | None = None
) -> DataFrame:
    """Decode customer pages into one stamped bronze batch and land it."""
    return _ingest_catalogue(spark, root, "customers", api_pages.decode_customers, batch_id, ingestion_ts)


def ingest_sale_pages(
    spark: SparkSession, root: str, batch_id: str | None = None, ingestion_ts: dt.datetime | None = None
) -> DataFrame:
    """Take sales at or after the cursor, land headers and lines as one bronze batch, then move the cursor."""
    configure(spark)
    responses = tables.api_responses(spark, root)
    state = tables.ingestion_state(spark, root)
    if batch_id is None or ingestion_ts is None:
        default_id, default_ts = _default_stamp(responses, "sales")
        batch_id, ingestion_ts = batch_id or default_id, ingestion_ts or default_ts
    run = new_run_dir(spark, "ingest-sales")
    publish(api_pages.failed_pages(responses, "sales"), run, "sales_failed_pages")
    decoded = api_pages.decode_sales(responses, keep_received_at=True)
    start = cursor.read_cursor(state)
    taken = materialized(latest_fetch(decoded.where(F.col("id") >= F.lit(start))))
    headers = stamp(taken.select(*HEADER_COLUMNS), batch_id, ingestion_ts)
    lines = stamp(sale_lines_of(taken).drop("response_id", "record_pos"), batch_id, ingestion_ts)
    bronze = f"{run}/bronze"
    header_path = land_batch(headers, bronze, "sale_headers", ingestion_ts, batch_id)
    if header_path is None:
        return headers
    land_batch(lines, bronze, "sale_lines", ingestion_ts, batch_id)
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    moved = cursor.set_cursor(state, _next_id(taken), None, run_ts)
    publish(moved, run, "ingestion_state")
    return read_json_lines(spark, header_path, headers.schema)


def _next_id(taken: DataFrame) -> int:
    return int(taken.agg(F.max("id")).first()[0]) + 1

