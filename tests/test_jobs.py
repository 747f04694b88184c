"""Jobs over the small landed tables: restarts, round trips, laws between results, plan shape."""

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from tillflow.operators.quality import QualityCheckFailed, quality_report, raise_on_failure
from tillflow.plans import gold, ingest, refresh, silver
from tillflow.plans.storage import read_current
from tillflow.sources import api_pages, tables


def test_resume_after_stop_equals_uninterrupted_load(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tillflow-resume-")
    run_ts = dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)
    with pytest.raises(refresh.StoppedForTest):
        refresh.load_headers_resumable(spark, sf0001, work, steps=3, stop_after_step=2, run_ts=run_ts)
    resumed = refresh.load_headers_resumable(spark, sf0001, work, steps=3, run_ts=run_ts)
    assert norm_rows(spark_rows(resumed)) == norm_rows(spark_rows(silver.silver_headers(spark, sf0001)))
    state = read_current(spark, work, "ingestion_state").where("source_name = 'sales'").first()
    initial = tables.ingestion_state(spark, sf0001).where("source_name = 'sales'").first()
    top = silver.silver_headers(spark, sf0001).agg(F.max("id")).first()[0]
    assert state["last_sales_id"] == max(initial["last_sales_id"] or 0, top + 1)
    assert state["note"] == "upsert"


def test_batch_load_summary_laws(spark, sf0001):
    summary = silver.batch_load_summary(spark, sf0001)
    checks = silver.batch_key_violations(spark, sf0001)
    joined = summary.join(checks.select("table_name", "_batch_id", "n_rows"), ["table_name", "_batch_id"])
    accepted = joined.where("accepted")
    assert accepted.where(F.col("inserted") + F.col("updated") != F.col("n_rows")).count() == 0
    assert joined.where(~F.col("accepted") & ((F.col("inserted") != 0) | (F.col("updated") != 0))).count() == 0
    inserted = {r["table_name"]: r["s"] for r in summary.groupBy("table_name").agg(F.sum("inserted").alias("s")).collect()}
    assert inserted["product_batches"] == silver.silver_products(spark, sf0001).count()
    assert inserted["sale_line_batches"] == silver.silver_lines(spark, sf0001).count()


def test_orphans_plus_fact_equal_silver_lines(spark, sf0001):
    n_lines = silver.silver_lines(spark, sf0001).count()
    assert gold.orphan_sale_lines(spark, sf0001).count() + gold.sales_fact(spark, sf0001).count() == n_lines


def test_split_lines_law(spark, sf0001):
    decoded = api_pages.decode_sales(tables.api_responses(spark, sf0001))
    expected = decoded.agg(F.sum(F.coalesce(F.size("items"), F.lit(0)))).first()[0] or 0
    lines = ingest.sale_lines_of(decoded)
    assert lines.count() == expected
    assert ingest.sale_headers_of(decoded).count() == decoded.count()


def test_stamp_is_one_literal_pair(spark, sf0001):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    stamped = ingest.stamp_batch(spark, sf0001, "b-1", ts)
    pairs = stamped.select("_batch_id", "_ingestion_ts").distinct().collect()
    assert [(r["_batch_id"], r["_ingestion_ts"]) for r in pairs] == [("b-1", dt.datetime(2026, 1, 2, 3, 4, 5))]


def test_price_history_current_rows_match_silver(spark, sf0001):
    hist = silver.product_price_history(spark, sf0001).where("is_current")
    current = silver.silver_products(spark, sf0001).select("product_sku", "unit_amount")
    assert norm_rows(spark_rows(hist.select("product_sku", "unit_amount"))) == norm_rows(spark_rows(current))


def test_products_as_of_last_label_equal_silver(spark, sf0001):
    last = tables.product_batches(spark, sf0001).agg(F.max("batch_label")).first()[0]
    as_of = silver.products_as_of_batch(spark, sf0001, last)
    assert norm_rows(spark_rows(as_of)) == norm_rows(spark_rows(silver.silver_products(spark, sf0001)))


def test_refresh_twice_gives_identical_mart(spark, sf0001):
    first = refresh.full_refresh(spark, sf0001)
    second = refresh.full_refresh(spark, sf0001)
    assert spark_rows(first) == spark_rows(second)
    assert norm_rows(spark_rows(first)) == norm_rows(spark_rows(gold.daily_kpis(spark, sf0001)))


def test_odd_tables_reject_every_dirty_batch(spark):
    # every batch of the odd tables holds NULL and repeated keys, so every batch is rejected whole
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    checks = silver.batch_key_violations(spark, odd)
    assert checks.count() >= 4 and checks.where("accepted").count() == 0
    assert silver.silver_headers(spark, odd).count() == 0
    assert gold.daily_kpis(spark, odd).count() == 0
    report = {r["check_name"]: r["failures"] for r in gold.run_quality_checks(spark, odd).collect()}
    assert len(report) == 6 and set(report.values()) == {0}
    assert silver.validate_product_records(spark, odd).where("valid").count() > 0


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_udfs_in_plans(spark, sf0001):
    for df in (
        gold.daily_kpis(spark, sf0001),
        ingest.decode_sale_pages(spark, sf0001),
        silver.validate_customer_records(spark, sf0001),
        silver.batch_key_violations(spark, sf0001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(ingest.decode_sale_pages(spark, sf0001))
    assert "PushedFilters: [IsNotNull(entity), EqualTo(entity,sales)" in plan
    assert "ReadSchema: struct<response_id:bigint,entity:string,http_status:int,body:string>" in plan


def test_hourly_revenue_sums_to_fact_revenue(spark, sf0001):
    hourly = gold.hourly_revenue(spark, sf0001).agg(F.sum("revenue"), F.sum("n_lines")).first()
    fact = gold.sales_fact(spark, sf0001).agg(F.sum("item_amount"), F.count(F.lit(1))).first()
    assert hourly[0] == fact[0] and hourly[1] == fact[1]


def test_silver_freshness_counts_rows(spark, sf0001):
    fresh = {r["table_name"]: r for r in gold.silver_freshness(spark, sf0001).collect()}
    assert fresh["sales_product"]["n_rows"] == silver.silver_lines(spark, sf0001).count()
    assert fresh["sales_customer"]["newest_sale_ts"] is not None
    assert fresh["products"]["newest_sale_ts"] is None


def test_heavy_hitters_against_exact_counts(spark, sf0001):
    lines = silver.silver_lines(spark, sf0001)
    n = lines.count()
    counts = {r["product_sku"]: r["count"] for r in lines.groupBy("product_sku").count().collect()}
    got = {r["product_sku"]: r["approx_lines"] for r in gold.approx_top_skus(spark, sf0001).collect()}
    assert None not in got
    for sku, c in counts.items():
        if sku is not None and c >= 0.01 * n:
            assert sku in got and abs(got[sku] - c) <= 0.001 * n
        if sku in got:
            assert c >= 0.005 * n


def test_catalogue_page_in_code_point_order(spark, sf0001):
    page = silver.catalogue_page_with_total(spark, sf0001, 25).collect()
    skus = sorted(r["product_sku"] for r in silver.silver_products(spark, sf0001).collect() if r["product_sku"] is not None)
    assert [r["product_sku"] for r in page] == skus[:25]
    assert {r["total_items"] for r in page} == {silver.silver_products(spark, sf0001).count()}
    with pytest.raises(ValueError):
        silver.catalogue_page_with_total(spark, sf0001, 251)


def test_quality_checks_can_fail_the_run(spark):
    # made-up keys for the test: one repeated value and one NULL
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    with pytest.raises(QualityCheckFailed):
        raise_on_failure(quality_report([(df, "m", "k")]))
