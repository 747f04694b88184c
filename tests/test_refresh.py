"""A warehouse refreshed as batches land, and values at the edges of their types."""

import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from tillflow.functions.exact import mean_from_parts, mean_parts, with_discount_ratio
from tillflow.operators.joins import bounded
from tillflow.operators.silver import load_headers
from tillflow.plans import ingest, refresh
from tillflow.plans.storage import current_path, read_current
from tillflow.sources import api_pages, tables
from tillflow.sources.sales_api import own_sales

BATCHES = ["product_batches", "customer_batches", "sale_header_batches", "sale_line_batches"]


def test_a_second_refresh_applies_only_new_batches_and_equals_a_full_one(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root, warehouse = tempfile.mkdtemp(prefix="tillflow-landed-"), tempfile.mkdtemp(prefix="tillflow-warehouse-")
    frames = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in BATCHES}
    spark.read.parquet(f"{source}/ingestion_state.parquet").write.parquet(f"{root}/ingestion_state.parquet")
    middle = frames["sale_header_batches"].agg(F.median(F.unix_micros("_ingestion_ts"))).first()[0]
    early = F.unix_micros("_ingestion_ts") <= middle
    for name, frame in frames.items():
        frame.where(early).write.parquet(f"{root}/{name}.parquet")
    refresh.refresh(spark, root, warehouse)
    first = current_path(spark, f"{warehouse}/gold", "sales_item")
    for name, frame in frames.items():
        frame.where(~early).write.mode("append").parquet(f"{root}/{name}.parquet")
    mart = refresh.refresh(spark, root, warehouse)
    assert norm_rows(spark_rows(mart)) == norm_rows(spark_rows(refresh.full_refresh(spark, source)))
    assert current_path(spark, f"{warehouse}/gold", "sales_item") != first
    judged = read_current(spark, f"{warehouse}/meta", "sales_customer_batch_checks")
    new = frames["sale_header_batches"].where(~early).select("_batch_id").distinct()
    assert judged.count() == new.count()


def test_batches_that_land_late_are_applied_in_load_order(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="tillflow-warehouse-")
    batches = tables.sale_header_batches(spark, source)
    order = sorted({(r["batch_label"], r["_batch_id"]) for r in batches.select("batch_label", "_batch_id").collect()})
    late = [batch for _, batch in order[::3]]  # the first batch and others between those loaded before
    again = batches.where(F.col("_batch_id") == order[-1][1])  # made up: the last batch once more, under the same label
    twin = again.withColumn("_batch_id", F.lit("zzz")).withColumn("total_amount", F.lit(1).cast("decimal(18,4)"))
    landed = batches.unionByName(twin)
    for part in (batches.where(~F.col("_batch_id").isin(late)), batches, landed):
        found = refresh.load_pending(spark, "sales_customer", part, f"{warehouse}/silver", f"{warehouse}/meta")
        assert norm_rows(spark_rows(found)) == norm_rows(spark_rows(load_headers(part)[0]))


def test_discounts_are_exact_up_to_the_limits_of_their_types(spark):
    rows = [("1000", "1000", -2147483648), ("5", "0.0001", 1), ("1.0001", "2", 1), ("99999999999999.9999", "0.0001", 1), ("7", "3", 3)]
    rows = [(Decimal(a), Decimal(u), q) for a, u, q in rows]
    frame = spark.createDataFrame(rows, "a decimal(18,4), u decimal(18,4), q int")
    for row in with_discount_ratio(frame, "a", "u", "q", "d").collect():
        exact = (1 - row["a"] / (row["u"] * row["q"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert row["d"] == (None if row["q"] <= 0 or abs(exact) >= 10**14 else exact)
    large = spark.range(20_000).select(F.lit("90000000000").cast("decimal(18,4)").alias("v"))
    assert large.agg(*mean_parts(F.col("v"), "m")).select(mean_from_parts("m")).first()[0] == 90_000_000_000


def test_numbers_with_a_fraction_are_no_ids(spark):
    body = '{"id": %s, "n": 2}'
    values = ["12", "12.5", "12.0", '"12"', '"12.5"', "true", "null"]
    frame = spark.createDataFrame([(i, body % v) for i, v in enumerate(values)], "i int, body string")
    ids = frame.select("i", api_pages.number_field(F.parse_json("body"), "id", "bigint").alias("id")).orderBy("i")
    assert [r["id"] for r in ids.collect()] == [12, None, 12, 12, None, None, None]
    mixed = spark.createDataFrame([('{"emails": ["a@b", 1, true, null]}',)], "body string")
    assert mixed.select(api_pages.text_list_field(F.parse_json("body"), "emails")).first()[0] == ["a@b", None, None, None]


def test_a_page_keeps_only_the_ids_of_its_own_window():
    body = '{"items": [{"id": 1}, {"id": 8}, {"id": 15}, {"note": "no id"}], "total_items": 4}'
    assert own_sales(body, 1, 11) == '{"items": [{"id": 1}, {"id": 8}, {"note": "no id"}], "total_items": 4}'
    assert own_sales(body, 1, 99) == body
    for odd in (None, "", "{", "[]", '{"items": 3}', '{"items": null}', '{"items": [3]}'):
        assert own_sales(odd, 1, 2) == odd


def test_wide_rows_are_not_broadcast(spark):
    # 70 rows of 1 MB are few, but too many bytes
    wide = spark.range(70).select("id", F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert "broadcast" not in bounded(wide)._jdf.queryExecution().logical().toString()
    assert "broadcast" in bounded(wide.select("id"))._jdf.queryExecution().logical().toString()


@pytest.mark.parametrize("job", [ingest.ingest_sale_pages, ingest.ingest_product_pages, ingest.ingest_customer_pages])
def test_ingest_jobs_land_rows_from_the_pages(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert job(spark, root).count() > 0
