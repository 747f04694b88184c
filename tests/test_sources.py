"""The sales API source (with a fetcher that serves records built here) and schema conforming."""

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tillflow.operators.conform import SchemaMismatch, conform_to_schema, unconvertible
from tillflow.schemas import SALE_HEADERS
from tillflow.sources import api_pages
from tillflow.sources.sales_api import envelope_text, read_sales_range


def fake_fetch(options, start_id, limit):
    # made-up sales for the test: ids below 40 exist, every third sale has no lines
    if start_id == 21 and options.get("fail_page") == "yes":
        return 503, None
    items = []
    for sid in range(start_id, min(start_id + limit, 40)):
        lines = [] if sid % 3 == 0 else [{"product_sku": f"SKU{sid:06d}", "quantity": 2, "amount": 1.5}]
        items.append({"id": sid, "datetime": "2025-01-01T00:00:00Z", "total_amount": 3.0, "items": lines,
                      "customer_id": "CS000001"})
    return 200, envelope_text(items, 123456)


# Python workers cannot import this test module, so its fetcher travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_id_range_reads_every_page_in_parallel(spark):
    pages = read_sales_range(spark, 1, 50, page_limit=10, fetch=fake_fetch)
    assert pages.rdd.getNumPartitions() == 5
    decoded = api_pages.decode_sales(pages)
    ids = sorted(r["id"] for r in decoded.select("id").collect())
    assert ids == list(range(1, 40))
    assert api_pages.page_health(pages).where("outcome = 'empty'").count() == 1


def test_failed_page_fails_the_read_unless_allowed(spark):
    with pytest.raises(Exception):
        read_sales_range(spark, 1, 50, page_limit=10, fetch=fake_fetch, fail_page="yes").collect()
    pages = read_sales_range(spark, 1, 50, page_limit=10, fetch=fake_fetch, fail_page="yes", allow_errors="true")
    health = {r["start_id"]: r["http_status"] for r in pages.collect()}
    assert health[21] == 503


def test_page_limit_is_bounded(spark):
    with pytest.raises(Exception):
        read_sales_range(spark, 1, 50, page_limit=251, fetch=fake_fetch).collect()


def test_conform_matches_by_name_and_casts(spark):
    batch = spark.createDataFrame([("2025-01-01 00:00:00", 7, "1.25")], "datetime string, id int, total_amount string")
    staged = conform_to_schema(batch, SALE_HEADERS.schema)
    assert staged.columns == SALE_HEADERS.columns
    row = staged.first()
    assert row["id"] == 7 and str(row["total_amount"]) == "1.2500" and row["customer_id"] is None
    with pytest.raises(SchemaMismatch):
        conform_to_schema(batch.withColumn("channel", F.lit("web")), SALE_HEADERS.schema)
    bad = spark.createDataFrame([("x", 1, "abc")], "datetime string, id int, total_amount string")
    with pytest.raises(Exception):
        conform_to_schema(bad, SALE_HEADERS.schema).collect()
    assert unconvertible(bad, SALE_HEADERS.schema).first()["failing_columns"] == ["datetime", "total_amount"]
    assert json.loads(envelope_text([], 0)) == {"items": [], "total_items": 0}
