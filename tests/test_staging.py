"""Staging jobs on a few rows worked out by hand. All rows here are made up for the tests."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.times import offset_minutes, parse_iso_utc
from tillflow.operators import models
from tillflow.operators.conform import SchemaMismatch, conform_to_schema
from tillflow.operators.joins import join_bounded
from tillflow.operators.validate import validate_sales
from tillflow.plans import ingest, silver
from tillflow.sources import api_pages

TIME = dt.datetime(2026, 1, 1, 12, 30, 5)


def pages(spark, root, *bodies):
    """API responses (entity, records) received one second after another."""
    rows = [(i, e, None, 9, 200, TIME + dt.timedelta(seconds=i), json.dumps({"items": r})) for i, (e, r) in enumerate(bodies)]
    spark.createDataFrame(rows, schemas.API_RESPONSES.ddl).write.parquet(f"{root}/api_responses.parquet")


def batches(spark, root, spec, *rows):
    stamps = (TIME, "a", "20250101_000000")
    spark.createDataFrame([(*r, *stamps) if len(r) < len(spec.columns) else r for r in rows], spec.ddl).write.parquet(f"{root}/{spec.name}.parquet")


def test_iso_times_may_leave_out_seconds_and_offset_minutes(spark):
    texts = {
        "2025-01-05T10:00Z": ("2025-01-05 10:00:00", 0),
        "2025-01-05 10:00": ("2025-01-05 10:00:00", None),
        "2025-01-05T10:00:07.5+05": ("2025-01-05 05:00:07.5", 300),
        "2025-01-05T10:00-0530": ("2025-01-05 15:30:00", -330),
        "2025-01-05T10:00:00-05": ("2025-01-05 15:00:00", -300),
        "2025-01-05T10:00.5Z": (None, None),
        "2025-01-05": (None, None),
        "2025-13-05T10:00Z": (None, None),
        "2025-01-05T10:00Z\n": (None, None),
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = parse_iso_utc(F.col("t"))
    for row in frame.select("t", ts.cast("string").alias("ts"), F.when(ts.isNotNull(), offset_minutes(F.col("t"))).alias("o")).collect():
        assert (row["ts"], row["o"]) == texts[row["t"]], row


def test_a_landed_batch_keeps_its_rows_and_empty_ones_leave_nothing(spark):
    bronze = tempfile.mkdtemp(prefix="tillflow-bronze-")
    rows = spark.createDataFrame([(1, "é"), (2, None)], "id long, note string")
    time = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    path = ingest.land_batch(rows, bronze, "sales", time, "b-1")
    assert path == f"{bronze}/sales/batch_label=20260102_030405_b-1"
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ['{"id":1,"note":"é"}', '{"id":2,"note":null}']
    assert ingest.land_batch(rows.limit(0), bronze, "sales", time, "b-2") is None


def test_sale_records_name_every_broken_rule(spark):
    records = [
        {"id": 1, "datetime": "x", "total_amount": 0, "customer_id": "c", "items": [{"product_sku": "s", "quantity": 1, "amount": 0}]},
        {"id": 0, "total_amount": -1, "items": [{"quantity": 0, "amount": -1}, {"product_sku": "s"}]},
        {"datetime": "x", "customer_id": "c"},
    ]
    root = tempfile.mkdtemp(prefix="tillflow-rules-")
    pages(spark, root, ("sales", records))
    checked = validate_sales(api_pages.decode_sales(spark.read.parquet(f"{root}/api_responses.parquet"))).orderBy("record_pos").collect()
    assert [r["valid"] for r in checked] == [True, False, False]
    lines = ["line_sku_missing", "line_quantity_missing", "line_quantity_below_1", "line_amount_missing", "line_amount_negative"]
    assert checked[1]["errors"] == ["id_below_1", "datetime_missing", "total_amount_negative", "customer_id_missing", *lines]
    assert checked[2]["errors"] == ["id_missing", "total_amount_missing", "items_missing"]


def test_batches_conform_by_name_or_fail(spark):
    batch = spark.createDataFrame([("7", "1.25")], "id string, total_amount string")
    staged = conform_to_schema(batch, schemas.SALE_HEADERS.schema)
    assert staged.schema.fieldNames() == schemas.SALE_HEADERS.columns
    assert staged.select("id", "total_amount", "customer_id").first() == (7, Decimal("1.2500"), None)
    with pytest.raises(SchemaMismatch, match="channel"):
        conform_to_schema(batch.withColumn("channel", F.lit(1)), schemas.SALE_HEADERS.schema)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        conform_to_schema(batch.withColumn("id", F.lit("seven")), schemas.SALE_HEADERS.schema).collect()


def test_the_latest_batch_and_the_product_dimension(spark):
    root = tempfile.mkdtemp(prefix="tillflow-latest-")
    price = Decimal("2.5000")
    rows = [("a", "A", price, "S"), ("b", None, None, None), ("a", "new", price, "S", TIME, "c", "20250102_000000"), ("z", "z", price, "S", TIME, "b", "20250102_000000")]
    batches(spark, root, schemas.PRODUCT_BATCHES, *rows)
    assert [tuple(r)[:2] for r in silver.latest_product_batch(spark, root).collect()] == [("a", "new")]
    dimension = sorted(tuple(r) for r in models.dim_product(silver.silver_products(spark, root)).collect())
    assert dimension == [("a", "new", "S", price, TIME), ("b", None, None, None, TIME), ("z", "z", "S", price, TIME)]


def test_drift_names_what_source_and_silver_disagree_on(spark):
    root = tempfile.mkdtemp(prefix="tillflow-drift-")
    price = Decimal("2.5000")
    batches(spark, root, schemas.PRODUCT_BATCHES, ("a", "A", price, "S"), ("b", None, price, "S"), ("gone", "G", price, "S"), ("same", None, None, None))
    batches(spark, root, schemas.CUSTOMER_BATCHES, ("c", [], ["1"]), ("d", ["x", "y"], None))
    old = {"product_sku": "b", "description": "first", "unit_amount": 9, "supplier": "T"}
    new = [{"product_sku": "a", "description": "A", "unit_amount": 2.5, "supplier": "S"}, {"product_sku": "b", "description": "B", "unit_amount": "2.5", "supplier": "T"}]
    more = [{"product_sku": "same"}, {"product_sku": "extra"}, {"description": "no key"}]
    people = [{"customer_id": "c", "phone_numbers": ["1"]}, {"customer_id": "d", "emails": ["y", "x"]}]
    pages(spark, root, ("products", [old]), ("products", new + more), ("customers", people))
    wanted = [
        ("customers", "c", "different", ["emails"]),
        ("customers", "d", "different", ["emails"]),
        ("products", "b", "different", ["description", "supplier"]),
        ("products", "extra", "not_in_silver", None),
        ("products", "gone", "not_in_source", None),
    ]
    assert sorted(tuple(r) for r in ingest.catalogue_drift(spark, root).collect()) == wanted


def test_a_large_catalogue_does_not_repeat_the_joins_before_it(spark):
    lines = spark.range(3000).selectExpr("id as sale_id", "if(id % 3 = 0, 'hot', cast(id as string)) as sku")
    headers = spark.range(3000).selectExpr("id as sale_id", "id * 2 as h")
    products = spark.range(3000).selectExpr("cast(id as string) as sku", "id as p").unionByName(spark.sql("select 'hot' as sku, -1L as p"))
    joined = join_bounded(lines.join(headers, "sale_id"), products, "sku", "left", max_rows=10)
    assert joined.agg(F.count("p"), F.sum("h"), F.count_if(F.col("p") == -1)).first() == (3000, 2999 * 3000, 1000)
    # The join of lines and headers was written once; what is left are the two with the catalogue.
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
