"""Hand-computed cases for the operators, on small rows built here (odd rows included)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions.times import offset_minutes, parse_iso_utc
from tillflow.operators import models, quality
from tillflow.operators.batches import batch_checks, load_batches, upsert
from tillflow.operators.silver import load_headers, load_products
from tillflow.sources import api_pages

D = Decimal
UTC = dt.timezone.utc
TS = dt.datetime(2025, 3, 1, tzinfo=UTC)

PRODUCT_DDL = (
    "product_sku string, description string, unit_amount decimal(18,4), supplier string, "
    "_ingestion_ts timestamp, _batch_id string"
)
HEADER_DDL = (
    "id bigint, datetime timestamp, total_amount decimal(18,4), customer_id string, "
    "_ingestion_ts timestamp, _batch_id string"
)
LINE_DDL = (
    "sale_id bigint, line_no int, product_sku string, quantity int, amount decimal(18,4), "
    "_ingestion_ts timestamp, _batch_id string"
)


def _ts(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [
            ("1", "one", D("10.10"), "s", TS, "b"),
            ("2", "two", D("20.00"), "s", TS, "b"),
            ("3", "zero price", D("0.00"), "s", TS, "b"),
            ("4", "no price", None, "s", TS, "b"),
            ("5", "five", D("200.00"), "s", TS, "b"),
        ],
        PRODUCT_DDL,
    )
    headers = spark.createDataFrame(
        [
            (1, _ts("2025-01-05T10:00:00Z"), D("1"), "1", TS, "b"),
            (2, _ts("2025-02-05T09:00:00Z"), D("1"), "2", TS, "b"),
            (3, _ts("2025-01-31T23:30:00-02:00"), D("1"), "1", TS, "b"),
            (4, _ts("2025-01-06T00:00:00Z"), D("1"), "2", TS, "b"),
            (5, _ts("2025-01-07T00:00:00Z"), D("1"), "1", TS, "b"),
        ],
        HEADER_DDL,
    )
    lines = spark.createDataFrame(
        [
            (1, 1, "1", 2, D("59.80"), TS, "b"),
            (1, 2, "2", 2, D("36.00"), TS, "b"),
            (2, 1, "2", 1, D("20.00"), TS, "b"),
            (2, 2, "999999", 1, D("5.00"), TS, "b"),
            (3, 1, "5", 1, D("199.99"), TS, "b"),
            (3, 2, "5", 1, D("200.01"), TS, "b"),
            (4, 1, "3", 1, D("4.00"), TS, "b"),
            (4, 2, "4", 1, D("3.00"), TS, "b"),
            (4, 3, "2", 0, D("0.00"), TS, "b"),
            (99, 1, "1", 1, D("1.00"), TS, "b"),
        ],
        LINE_DDL,
    )
    return products, headers, lines


def test_discount_ratio_cases(shop):
    fact = models.sales_item(shop[2], shop[1], shop[0])
    got = {r["sales_item_id"]: r["discount_perc"] for r in fact.collect()}
    assert got == {
        "1-1": D("-1.9604"),
        "1-2": D("0.1000"),
        "2-1": D("0.0000"),
        "2-2": None,
        "3-1": D("0.0001"),
        "3-2": D("-0.0001"),
        "4-1": None,
        "4-2": None,
        "4-3": None,
    }
    assert "99-1" not in got  # a line without a header drops out of the fact


def test_fact_time_is_utc_wall_clock(shop):
    fact = models.sales_item(shop[2], shop[1], shop[0])
    times = {r["sales_item_id"]: r["sales_datetime"] for r in fact.collect()}
    assert times["3-1"] == dt.datetime(2025, 2, 1, 1, 30)
    assert dict(fact.dtypes)["sales_datetime"] == "timestamp_ntz"


def test_day_of_month_mart(shop):
    mart = models.mart_daily_kpis(models.sales_item(shop[2], shop[1], shop[0]))
    rows = [(r["day"], r["total_units"], r["total_revenue"], r["avg_discount"]) for r in mart.collect()]
    assert rows == [
        (1, D("2.0000"), D("400.0000"), D("0E-8")),
        (5, D("6.0000"), D("120.8000"), D("-0.62013333")),
        (6, D("2.0000"), D("7.0000"), None),
    ]


def test_calendar_day_and_customer_marts(shop):
    fact = models.sales_item(shop[2], shop[1], shop[0], extra=("customer_id",))
    by_customer = {
        (r["customer_id"], r["day"].isoformat()): (r["total_units"], r["total_revenue"], r["avg_discount"])
        for r in models.mart_sales_by_customer(fact).collect()
    }
    assert by_customer == {
        ("1", "2025-02-01"): (D("2.0000"), D("400.0000"), D("0E-8")),
        ("1", "2025-01-05"): (D("4.0000"), D("95.8000"), D("-0.93020000")),
        ("2", "2025-02-05"): (D("2.0000"), D("25.0000"), D("0E-8")),
        ("2", "2025-01-06"): (D("2.0000"), D("7.0000"), None),
    }


def test_upsert_replaces_all_columns_and_replays(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    changes = spark.createDataFrame([("B", None), ("C", 3)], "k string, v int")
    once = upsert(target, changes, ["k"])
    twice = upsert(once, changes, ["k"])
    expected = {("A", 1), ("B", None), ("C", 3)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def _product_batches(spark, rows):
    return spark.createDataFrame(
        rows,
        "product_sku string, description string, unit_amount decimal(18,4), supplier string, "
        "_ingestion_ts timestamp, _batch_id string, batch_label string",
    )


def test_batches_apply_in_load_order_and_rejects_are_independent(spark):
    t1, t2, t3 = (dt.datetime(2025, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    rows = [
        ("A", "a1", D("1"), "s", t1, "b1", "20250101_000000"),
        ("B", "b1", D("2"), "s", t1, "b1", "20250101_000000"),
        # batch b2 repeats a key: rejected whole, so neither of its rows applies
        ("A", "a2", D("9"), "s", t2, "b2", "20250102_000000"),
        ("A", "a2'", D("8"), "s", t2, "b2", "20250102_000000"),
        ("C", "c2", D("3"), "s", t2, "b2", "20250102_000000"),
        # batch b3 is accepted; NULLs replace values; labels decide order, not timestamps
        ("B", None, None, None, t1, "b3", "20250103_000000"),
        # a batch with a NULL key is rejected
        (None, "x", D("1"), "s", t3, "b4", "20250104_000000"),
        ("D", "d4", D("4"), "s", t3, "b4", "20250104_000000"),
    ]
    table, checks = load_products(_product_batches(spark, rows))
    got = {r["product_sku"]: (r["description"], r["unit_amount"], r["_batch_id"]) for r in table.collect()}
    assert got == {"A": ("a1", D("1.0000"), "b1"), "B": (None, None, "b3")}
    verdicts = {r["_batch_id"]: (r["null_keys"], r["repeated_keys"], r["accepted"]) for r in checks.collect()}
    assert verdicts == {"b1": (0, 0, True), "b2": (0, 1, False), "b3": (0, 0, True), "b4": (1, 0, False)}


def test_twins_are_distinct_keys(spark):
    rows = [
        ("SKU000001", "x", D("1"), "s", TS, "b1", "1"),
        ("sku000001", "y", D("1"), "s", TS, "b1", "1"),
        ("SKU000001 ", "z", D("1"), "s", TS, "b1", "1"),
    ]
    table, checks = load_products(_product_batches(spark, rows))
    assert table.count() == 3
    assert checks.first()["accepted"]


def test_header_batch_with_bad_time_is_rejected(spark):
    rows = [
        (1, "2025-01-01T00:00:00Z", D("1"), "c", TS, "h1", "1"),
        (2, "not a date", D("1"), "c", TS, "h1", "1"),
        (3, "2025-01-01T05:30:00+05:30", D("1"), "c", TS, "h2", "2"),
        (4, None, D("1"), "c", TS, "h2", "2"),
        (5, "2025-01-01T00:00:00.123", D("1"), "c", TS, "h2", "2"),
    ]
    df = spark.createDataFrame(
        rows,
        "id bigint, datetime string, total_amount decimal(18,4), customer_id string, "
        "_ingestion_ts timestamp, _batch_id string, batch_label string",
    )
    table, checks = load_headers(df)
    got = {r["id"]: r["datetime"] for r in table.collect()}
    assert got == {
        3: dt.datetime(2025, 1, 1, 0, 0, tzinfo=UTC).astimezone(UTC).replace(tzinfo=None),
        4: None,
        5: dt.datetime(2025, 1, 1, 0, 0, 0, 123000),
    }
    bad = {r["_batch_id"]: r["bad_values"] for r in checks.collect()}
    assert bad == {"h1": 1, "h2": 0}


@pytest.mark.parametrize(
    "text,utc,offset",
    [
        ("2025-01-31T23:30:00-02:00", dt.datetime(2025, 2, 1, 1, 30), -120),
        ("2025-01-01T05:30:00+05:30", dt.datetime(2025, 1, 1, 0, 0), 330),
        ("2025-01-01T00:00:00Z", dt.datetime(2025, 1, 1), 0),
        ("2025-01-01T00:00:00+00:00", dt.datetime(2025, 1, 1), 0),
        ("2025-01-01 10:00:00", dt.datetime(2025, 1, 1, 10), None),
        ("2025-02-30T00:00:00Z", None, None),
        ("not a date", None, None),
        (None, None, None),
    ],
)
def test_iso_parsing(spark, text, utc, offset):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(parse_iso_utc(F.col("t")).alias("ts"), offset_minutes(F.col("t")).alias("off"))
        .first()
    )
    assert row["ts"] == utc
    if utc is not None:
        assert row["off"] == offset


def test_quality_checks_count_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 3)]
    assert quality.check_not_null(df, "k").count() == 2
    report = {r["check_name"]: r["failures"] for r in quality.quality_report([(df, "m", "k")]).collect()}
    assert report == {"not_null_m_k": 2, "unique_m_k": 1}


def test_dim_customer_array_order_matters(spark):
    rows = [("1", ["a", "b"], [], TS), ("1", ["a", "b"], [], TS), ("1", ["b", "a"], [], TS)]
    df = spark.createDataFrame(rows, "customer_id string, emails array<string>, phone_numbers array<string>, _ingestion_ts timestamp")
    assert models.dim_customer(df).count() == 2


STATE_DDL = "source_name string, last_sales_id bigint, last_run_ts timestamp, note string"


def _responses(spark, bodies, entity="sales", status=200):
    rows = [(i + 1, entity, None, 250, status, TS, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "response_id bigint, entity string, start_id bigint, page_limit int, http_status int, "
        "received_at timestamp, body string",
    )


def test_envelope_outcomes(spark):
    # made-up response bodies for the test, some deliberately cut off or malformed
    bodies = ["{}", '{"items": []}', '{"items": 3}', '{"items": null}', '{"items": [{"id": 1', None, '{"items":[{}],"total_items":5}']
    health = {r["response_id"]: (r["outcome"], r["n_records"], r["total_items"]) for r in api_pages.page_health(_responses(spark, bodies)).collect()}
    assert health == {
        1: ("no_items", None, None),
        2: ("empty", 0, None),
        3: ("items_not_list", None, None),
        4: ("items_null", None, None),
        5: ("bad_json", None, None),
        6: ("bad_json", None, None),
        7: ("ok", 1, 5),
    }
    failed = api_pages.page_health(_responses(spark, ["{}"], status=503)).first()
    assert failed["outcome"] == "http_error"


def test_sale_record_typing(spark):
    # made-up page body for the test: wrong types, strings holding numbers, an extra key
    body = (
        '{"items": [{"id": "12", "datetime": "2025-01-01 10:00:00", "total_amount": 1.23456, '
        '"customer_id": 7, "channel": "web", "items": [{"product_sku": "A", "quantity": "2", "amount": "5.55555"}, '
        '{"product_sku": null, "quantity": true, "amount": "abc"}]}, {"datetime": "x", "items": null}, {"id": 3, "items": []}]}'
    )
    decoded = api_pages.decode_sales(_responses(spark, [body])).orderBy("record_pos").collect()
    first, second, third = decoded
    assert (first["id"], first["datetime"], first["total_amount"], first["customer_id"]) == (
        12, "2025-01-01 10:00:00", D("1.2346"), None
    )
    assert [tuple(x) for x in first["items"]] == [("A", 2, D("5.5556")), (None, None, None)]
    assert second["id"] is None and second["items"] is None
    assert third["items"] == []
    keys = api_pages.unknown_keys(_responses(spark, [body])).collect()
    assert [(r["record_pos"], r["unknown_keys"]) for r in keys] == [(1, ["channel"])]


def test_load_batches_generic_composite_keys(spark):
    rows = [
        (1, 1, "a", "b1", "1"),
        (1, 2, "b", "b1", "1"),
        (1, 1, "c", "b2", "2"),
        (1, 1, "d", "b3", "3"),
        (1, 1, "e", "b3", "3"),
    ]
    df = spark.createDataFrame(rows, "sale_id long, line_no int, v string, _batch_id string, batch_label string")
    checks = batch_checks(df, "t", ["sale_id", "line_no"])
    got = {(r["sale_id"], r["line_no"]): r["v"] for r in load_batches(df, checks, ["sale_id", "line_no"], ["sale_id", "line_no", "v"]).collect()}
    assert got == {(1, 1): "c", (1, 2): "b"}


def test_loaded_rows_are_sorted_by_a_number_instead_of_batch_texts(spark, capsys):
    rows = [(1, "a", "b1", "1"), (1, "b", "b2", "2"), (2, "c", "b0", "2"), (1, "d", "b0", "2"), (3, "e", "b3", "3"), (3, "f", "b3", "3")]
    df = spark.createDataFrame(rows, "k long, v string, _batch_id string, batch_label string")
    table = load_batches(df, batch_checks(df, "t", ["k"]), ["k"], ["k", "v"])
    assert {r["k"]: r["v"] for r in table.collect()} == {1: "b", 2: "c"}
    capsys.readouterr()
    table.explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window" in line or "Sort " in line]
    assert windows and not any("_batch_id" in line or "batch_label" in line for line in windows)


def test_hot_key_split_join_equals_plain_join(spark):
    from tillflow.operators.joins import join_bounded

    # made-up rows: key "h" holds most of the big side, one key is NULL, one has no match
    big = spark.createDataFrame(
        [("h", i) for i in range(200)] + [("a", 1), ("b", 2), (None, 3), ("z", 4)], "k string, v int"
    )
    small = spark.createDataFrame([("h", "hot"), ("a", "A"), ("b", "B")], "k string, label string")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(join_bounded(big, small, "k", "left", max_rows=0)) == rows(big.join(small, "k", "left"))
    assert rows(join_bounded(big, small, "k", "inner", max_rows=0)) == rows(big.join(small, "k", "inner"))


def test_lines_and_headers_are_shuffled_once_for_load_and_join(spark):
    from tillflow.operators import audits
    from tillflow.operators.silver import load_headers, load_lines

    stamps = "_ingestion_ts timestamp, _batch_id string, batch_label string"
    lines = spark.createDataFrame([], f"sale_id long, line_no int, product_sku string, quantity int, amount decimal(18,4), {stamps}")
    headers = spark.createDataFrame([], f"id long, datetime string, total_amount decimal(18,4), customer_id string, {stamps}")
    orphans = audits.orphan_lines(load_lines(lines)[0], load_headers(headers)[0])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2


def test_duplicate_rows_compare_nulls_and_every_column(spark):
    from tillflow.operators.audits import duplicate_rows

    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a"), (2, "a"), (2, "a"), (None, None)], "k long, v string")
    assert sorted(map(tuple, duplicate_rows(df).collect())) == [(1, None, 2), (2, "a", 3)]


def test_kpis_of_parts_add_up_to_those_of_the_whole(spark):
    from tillflow.operators import models

    fact = spark.sql(
        "select id % 3 as day, id % 4 as part, cast(id as decimal(18,4)) as item_quantity, "
        "cast(if(id % 3 = 0, null, id / 7) as decimal(18,4)) as item_amount, "
        "cast(if(id % 5 = 0, null, id / 999) as decimal(18,4)) as discount_perc from range(200)"
    )
    added = models.added_kpis(models.kpi_sums(fact, "part", "day"), "day")
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, models.kpis(fact, "day").collect()))


def test_first_deliveries_are_found_after_keys_are_dealt_out(spark):
    """Counting keys where they are read would hold all keys of a large task in memory."""
    from tillflow.operators.batches import insert_update_counts

    rows = [(1, "b1", "1"), (2, "b1", "1"), (1, "b2", "2"), (3, "b2", "2"), (1, "b3", "3"), (4, "b4", "4"), (4, "b4", "4")]
    df = spark.createDataFrame(rows, "k long, _batch_id string, batch_label string")
    counts = insert_update_counts(df, batch_checks(df, "t", ["k"]), ["k"])
    found = {r["_batch_id"]: (r["accepted"], r["inserted"], r["updated"]) for r in counts.collect()}
    assert found == {"b1": (True, 2, 0), "b2": (True, 1, 1), "b3": (True, 0, 1), "b4": (False, 0, 0)}
    assert "Aggregate [k#" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_key_checks_deal_keys_out_before_they_compare_them(spark):
    """Counts per key where a table is read would hold all keys of a large task in memory."""
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,)], "k string")
    report = quality.quality_report([(df, "m", "k"), (df.where("k = 'c'"), "n", "k"), (df.limit(0), "o", "k")])
    failures = {r["check_name"]: (r["failures"], r["should_warn"], r["should_error"]) for r in report.collect()}
    none = (0, False, False)
    assert failures == {
        "not_null_m_k": (1, True, True),
        "unique_m_k": (2, True, True),
        **{f"{test}_{model}_k": none for test in ("not_null", "unique") for model in ("n", "o")},
    }
    assert "Aggregate [_v#" not in report._jdf.queryExecution().optimizedPlan().toString()
