"""Customer, basket and gap reports against slow versions of themselves. All rows here are made up for the tests."""

import datetime as dt
import json
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from tillflow.operators import models, shoppers
from tillflow.operators.ordered import uncovered_ranges, with_greatest_before
from tillflow.plans import gold, ingest
from tillflow.plans.storage import current_path
from tillflow.session import shared_dir


def test_customers_are_linked_over_any_number_of_steps(spark):
    draw = random.Random(4)
    people = [("A", ["X@y.z "], None), ("a", ["x@Y.z"], ["+33 612 34 56 78"]), ("b", [None, " "], ["0612345678", "123"]), ("c", [""], ["123"])]
    people += [(f"p{i}", [f"m{draw.randrange(60)}@a.b"], [f"{draw.randrange(60) + 10**9}"]) for i in range(50)]
    people += [(f"q{i}", None, ["000 000 000"]) for i in range(300)]  # a number that hundreds share
    found = shoppers.linked_customers(spark.createDataFrame(people, "customer_id string, emails array<string>, phone_numbers array<string>"))
    person = {p[0]: p[0] for p in people}
    contacts = defaultdict(set)
    for who, emails, phones in people:
        for e in emails or []:
            contacts[(e or "").strip(" ").lower() or who].add(who)
        for p in phones or []:
            digits = "".join(c for c in p if c.isdigit())
            contacts[digits[-9:] if len(digits) >= 9 else who].add(who)
    changed = True
    while changed:
        changed = False
        for group in contacts.values():
            low = min(person[w] for w in group)
            for who in group:
                changed |= person[who] != low
                person[who] = low
    sizes = defaultdict(int)
    for low in person.values():
        sizes[low] += 1
    assert sorted(tuple(r) for r in found.collect()) == sorted((w, p, sizes[p]) for w, p in person.items() if sizes[p] > 1)


def test_products_bought_together_agree_with_all_pairs(spark):
    draw = random.Random(6)
    skus = ["a", "A", " a", "b", "c", "d", "e", None, "é", "f", "g", "h", "i", "j"]
    lines = [(sale, draw.choice(skus)) for sale in range(60) for _ in range(draw.randrange(9))]
    found = shoppers.bought_together(spark.createDataFrame(lines, "sale_id long, product_sku string"), top=3)
    baskets, pairs, sold = defaultdict(set), defaultdict(int), defaultdict(int)
    for sale, sku in lines:
        if sku:
            baskets[sale].add(sku)
    for basket in baskets.values():
        for sku in basket:
            sold[sku] += 1
        for pair in permutations(basket, 2):
            pairs[pair] += 1
    wanted = []
    for sku in sold:
        others = sorted((-n, b.encode(), b) for (a, b), n in pairs.items() if a == sku)[:3]
        wanted += [(sku, i + 1, b, -n, pytest.approx(-n * len(baskets) / (sold[sku] * sold[b]))) for i, (n, _, b) in enumerate(others)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted, key=lambda r: r[:2])


def test_cohorts_follow_the_month_of_the_first_sale(spark):
    sales = [("a", "2025-01-31 23:59:59"), ("a", "2025-03-01 00:00:00"), ("a", "2025-03-05 00:00:00"), ("b", "2025-01-02 00:00:00"), ("c", "2025-03-02 00:00:00"), (None, "2025-01-01 00:00:00"), ("c", None)]
    headers = spark.createDataFrame(sales, "customer_id string, datetime string").withColumn("datetime", F.col("datetime").cast("timestamp"))
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    wanted = [(january, january, 2, 2, 1.0), (january, march, 2, 1, 0.5), (march, march, 1, 1, 1.0)]
    assert sorted(tuple(r) for r in shoppers.cohort_retention(headers).collect()) == wanted


def test_top_customers_count_each_sale_once(spark):
    lines = spark.createDataFrame([(1, "2.5"), (1, "1.5"), (2, None), (3, "4"), (4, "9"), (5, "1"), (9, "9")], "sale_id long, amount string")
    headers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "a"), (6, "d")], "id long, customer_id string")
    headers = headers.withColumn("datetime", F.lit("2025-02-03 00:00:00").cast("timestamp"))
    found = models.top_customers_by_revenue(lines.withColumn("amount", F.col("amount").cast("decimal(18,4)")), headers)
    month = dt.date(2025, 2, 1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(month, 1, "a", Decimal(5), 2), (month, 2, "c", Decimal(4), 1), (month, 3, "b", None, 1)]


def test_uncovered_ranges_agree_with_a_list_of_ids(spark):
    draw = random.Random(8)
    for case in range(4):
        covers = [(a, a + draw.randrange(12)) for a in draw.sample(range(120), 14 if case else 0)]
        points = [(draw.randrange(130), draw.randrange(3)) for _ in range(40)]
        free = [i for i in range(10, 101) if not any(a <= i <= b for a, b in covers)]
        wanted = []
        for i in free:
            if wanted and wanted[-1][1] == i - 1:
                wanted[-1][1] = i
            else:
                wanted.append([i, i])
        wanted = [(a, b, sum(n for at, n in points if a <= at <= b)) for a, b in wanted]
        covers = [c for c in covers if c[0] <= 101]
        found = uncovered_ranges(spark.createDataFrame(covers, "first_id long, last_id long"), spark.createDataFrame(points, "at long, n long").repartition(3), 10, 100)
        assert sorted(tuple(r) for r in found.collect()) == wanted


def test_greatest_before_covers_all_ranges(spark):
    rows = spark.range(0, 500).selectExpr("id", "pmod(id * 7919, 500) as v").repartition(7)
    best, wanted = None, []
    for i in range(500):
        wanted.append((i, i * 7919 % 500, best))
        best = max(best or 0, i * 7919 % 500)
    assert sorted(tuple(r) for r in with_greatest_before(rows, ["id"], "v", "g").collect()) == wanted


def test_gaps_in_the_feed_cost_no_more_than_its_pages(spark):
    root = tempfile.mkdtemp(prefix="tillflow-gaps-")

    def page(start, *ids, status=200):
        return ("sales", start, status, json.dumps({"items": [{"id": i} for i in ids], "total_items": 0}))

    far = 10**12  # a billion times more ids than rows
    pages = [page(10, 10, 14), page(20, status=500), page(30, 30, 35), page(30, status=503), page(40), page(far, far + 5), page(None, 25), page(far + 9, status=500), page(far + 20, status=500)]
    rows = [(i, e, s, 9, h, dt.datetime(2026, 1, 1), b) for i, (e, s, h, b) in enumerate(pages)]
    columns = "response_id long, entity string, start_id long, page_limit int, http_status int, received_at timestamp, body string"
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/api_responses.parquet")
    spark.createDataFrame([("sales", 12, None, None)], "source_name string, last_sales_id long, last_run_ts timestamp, note string").write.parquet(f"{root}/ingestion_state.parquet")
    spark.createDataFrame([(5,), (22,), (22,), (45,), (far + 30,), (None,)], "id long").write.parquet(f"{root}/sale_header_batches.parquet")
    # The page from 10 covers up to the next start, 20; nothing covers 20 to 29; that from 30 up to 39.
    wanted = [(20, 29, 1, 1), (40, far - 1, 1, 1), (far + 9, far + 30, 2, 1)]
    assert sorted(tuple(r) for r in ingest.cursor_gap_report(spark, root).collect()) == wanted


def test_a_zero_price_keeps_the_stored_fact(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tempfile.mkdtemp(prefix="tillflow-strict-")
    for name in ("sale_header_batches", "sale_line_batches"):
        os.symlink(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    products = spark.read.parquet(f"{source}/product_batches.parquet")
    products.where("not (unit_amount <=> 0)").write.parquet(f"{root}/product_batches.parquet")
    stored = f"{shared_dir(spark)}/gold"
    assert gold.publish_sales_item_strict(spark, root).count() == 0
    published = current_path(spark, stored, "sales_item")
    assert norm_rows(spark_rows(spark.read.parquet(published))) == norm_rows(spark_rows(gold.sales_fact(spark, root)))

    free = F.when(F.col("product_sku") == "SKU000001", F.lit(0)).otherwise(F.col("unit_amount")).cast("decimal(18,4)")
    os.rename(f"{root}/product_batches.parquet", f"{root}/earlier_batches.parquet")
    spark.read.parquet(f"{root}/earlier_batches.parquet").withColumn("unit_amount", free).write.parquet(f"{root}/product_batches.parquet")
    faults = gold.publish_sales_item_strict(spark, root)
    at_fault = gold.sales_fact(spark, root).where("product_sku = 'SKU000001' and item_quantity > 0 and item_amount is not null")
    assert faults.count() == at_fault.count() > 0 and current_path(spark, stored, "sales_item") == published
    with pytest.raises(ValueError, match="SKU000001"):
        gold.publish_sales_item_strict(spark, root, fail_on_fault=True)
