"""Runs over a stored warehouse against a plain loop over batches and pages."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from tillflow import schemas
from tillflow.operators.differences import differing_rows
from tillflow.operators.silver import header_time_unparseable
from tillflow.plans import gold, hourly, refresh, repair, storage
from tillflow.plans.storage import read_current
from tillflow.sources import api_pages, tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def mart(spark, root):
    """The daily mart after an hourly run that nothing disturbs."""
    return spark_rows(hourly.run_hourly_refresh(spark, root))


def rows_of(batches, spec):
    """Every row as a dict, with whether its sale time is unreadable."""
    bad = header_time_unparseable(F.col("datetime")) if "datetime" in spec.columns else F.lit(False)
    return [r.asDict() for r in batches.select(*spec.columns, bad.alias("_bad")).collect()]


def in_batches(rows):
    found = defaultdict(list)
    for row in rows:
        found[row["batch_label"], row["_batch_id"]].append(row)
    return sorted(found.items())


def accepted(rows, keys):
    ids = [tuple(r[k] for k in keys) for r in rows]
    return len(set(ids)) == len(ids) and not any(None in i for i in ids) and not any(r["_bad"] for r in rows)


def looped(rows, spec, into=None):
    """The table after applying batch after batch: key to row."""
    table = dict(into or {})
    for _, batch in in_batches(rows):
        if accepted(batch, spec.keys):
            table |= {tuple(r[k] for k in spec.keys): r for r in batch}
    return table


def sales_tables(spark, root):
    return {"sales_customer": tables.sale_header_batches(spark, root), "sales_product": tables.sale_line_batches(spark, root)}


def amounts_of(before, after, name, batches=None):
    """(table, sale, line, amount before, amount after) of the keys whose batch differs."""
    amount = "total_amount" if name == "sales_customer" else "amount"
    found = []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new and (batches is None or (old and old["_batch_id"] in batches)):
            found.append((name, key[0], key[1] if len(key) > 1 else None, old and old[amount], new and new[amount]))
    return found


def test_late_and_grown_batches_end_as_if_landed_in_time(spark, root):
    found = repair.load_late_batches(spark, root)
    wanted, labels = [], sorted({r["batch_label"] for r in tables.sale_header_batches(spark, root).collect()})
    middle = None
    for name, batches in sales_tables(spark, root).items():
        spec = schemas.BATCHES["sale_header_batches" if name == "sales_customer" else "sale_line_batches"]
        rows = rows_of(batches, spec)
        if middle is None:
            ids = [r["id"] for r in rows if r["batch_label"] == labels[2] and r["id"] is not None]
            middle = sum(ids) / len(ids)
        late = [r for r in rows if r["batch_label"] == labels[1] or (r["batch_label"] == labels[2] and (r[spec.keys[0]] or 0) > middle)]
        in_time = [r for r in rows if r not in late]
        wanted += amounts_of(looped(in_time, spec), looped(rows, spec), name)
    assert norm_rows(spark_rows(found.drop("change"))) == norm_rows(wanted) and wanted
    assert {r[0] for r in found.select("change").distinct().collect()} <= {"inserted", "replaced", "removed"}


def test_a_batch_that_grows_bad_takes_its_rows_back(spark):
    warehouse = tempfile.mkdtemp(prefix="tillflow-grown-")

    def batches(*rows):
        text = "id long, total_amount string, _batch_id string, batch_label string"
        made = spark.createDataFrame(list(rows), text).withColumns({"datetime": F.lit("2025-01-01T00:00:00Z"), "customer_id": F.lit("c"), "_ingestion_ts": F.lit("2025-01-01 00:00:00")})
        return made.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALE_HEADER_BATCHES.schema])

    first = [(1, "1", "a", "1"), (2, "1", "a", "1"), (1, "2", "b", "2"), (3, "2", "b", "2")]
    load = [
        (first, {1: 2, 2: 1, 3: 2}),
        ([*first, (3, "5", "b", "2")], {1: 1, 2: 1}),  # batch b now holds a key twice
        ([*first, (3, "5", "b", "2"), (2, "9", "0", "0"), (4, "9", "0", "0")], {1: 1, 2: 1, 4: 9}),  # an earlier one lands last
    ]
    for rows, wanted in load:
        table = refresh.load_pending(spark, "sales_customer", batches(*rows), f"{warehouse}/silver", f"{warehouse}/meta")
        assert {r["id"]: int(r["total_amount"]) for r in table.collect()} == wanted


def test_withdrawn_batches_leave_what_others_delivered(spark, root):
    labels = sorted({r["batch_label"] for r in tables.sale_header_batches(spark, root).collect()})
    label = labels[min(3, len(labels) - 1)]
    wanted = []
    for name, batches in sales_tables(spark, root).items():
        spec = schemas.BATCHES["sale_header_batches" if name == "sales_customer" else "sale_line_batches"]
        rows = rows_of(batches, spec)
        gone = {r["_batch_id"] for r in rows if r["batch_label"] == label}
        wanted += amounts_of(looped(rows, spec), looped([r for r in rows if r["batch_label"] != label], spec), name, gone)
    found = repair.withdraw_sale_batch(spark, root)
    assert norm_rows(spark_rows(found.drop("action"))) == norm_rows(wanted) and wanted
    assert found.where("(action = 'removed') and amount_after is not null").count() == 0


def test_rejected_batches_are_repaired_in_their_place(spark, root):
    found = {(r["table_name"], r["_batch_id"]): r for r in repair.repair_rejected_batches(spark, root).collect()}
    assert found
    rejected = 0
    for spec in schemas.BATCHES.values():
        rows = rows_of(tables.read_table(spark, root, spec.name), spec)
        table, fates = {}, {}
        for (_, batch_id), batch in in_batches(rows):
            once = [r for i, r in enumerate(batch) if r not in batch[:i]]
            usable = [r for r in once if None not in [r[k] for k in spec.keys] and not r["_bad"]]
            times = Counter(tuple(r[k] for k in spec.keys) for r in usable)
            usable = [r for r in usable if times[tuple(r[k] for k in spec.keys)] == 1]
            if not accepted(batch, spec.keys):
                fates[batch_id] = (len(batch), len(batch) - len(once), len(once) - len(usable), len(usable))
            table |= {tuple(r[k] for k in spec.keys): batch_id for r in usable}
        rejected += len(fates)
        standing = Counter(table.values())
        for batch_id, fate in fates.items():
            row = found[spec.name, batch_id]
            assert tuple(row[3:]) == (*fate, standing[batch_id])
            assert row["n_rows"] == row["repeats_removed"] + row["quarantined"] + row["applied"] and row["in_silver"] <= row["applied"]
    assert rejected == len(found)


def paged(spark, root, name, start):
    """The records of used pages as batches of their own, in order of receipt."""
    pages = tables.api_responses(spark, root)
    order = {r["response_id"]: (r["received_at"], r["response_id"]) for r in pages.collect()}
    decoded = {"products": api_pages.decode_products, "customers": api_pages.decode_customers}.get(name, api_pages.decode_sales)(pages)
    if name.startswith("sales"):
        decoded = decoded.where(F.col("id") >= start)
    if name == "sales_product":
        decoded = decoded.select("response_id", F.col("id").alias("sale_id"), F.posexplode("items").alias("line_no", "l")).select("response_id", "sale_id", (F.col("line_no") + 1).alias("line_no"), "l.*")
    bad = header_time_unparseable(F.col("datetime")) if name == "sales_customer" else F.lit(False)
    return [
        {**r.asDict(), "batch_label": order[r["response_id"]], "_batch_id": str(r["response_id"])}
        for r in decoded.withColumn("_bad", bad).collect()
    ]


def test_an_hourly_run_applies_page_after_page(spark, root, mart):
    warehouse = tempfile.mkdtemp(prefix="tillflow-hourly-")
    refresh.store_silver(spark, root, warehouse)
    assert spark_rows(hourly.hourly_refresh(spark, root, warehouse)) == mart
    state = tables.ingestion_state(spark, root).where("source_name = 'sales'").first()["last_sales_id"]
    for (name, spec), landed in zip(schemas.SILVER.items(), schemas.BATCHES.values()):
        stored = looped(rows_of(tables.read_table(spark, root, landed.name), landed), landed)
        pages = paged(spark, root, name, state)
        wanted = looped(pages, spec, stored)
        columns = [c for c in spec.columns if c not in ("_ingestion_ts", "_batch_id", "datetime")]
        found = read_current(spark, f"{warehouse}/silver", name)
        assert norm_rows(spark_rows(found.select(*columns))) == norm_rows([tuple(r[c] for c in columns) for r in wanted.values()])
        if name == "sales_customer":
            taken = [k[0] for k in looped(pages, spec)]
            moved = read_current(spark, f"{warehouse}/meta", "ingestion_state").where("source_name = 'sales'").first()
            assert taken and moved["last_sales_id"] == max(state, max(taken) + 1)
    # Nothing new has landed: a refresh keeps what the pages brought.
    assert spark_rows(refresh.refresh(spark, root, warehouse)) == mart


class Stopped(RuntimeError):
    pass


def test_an_hourly_run_stopped_between_writes_is_finished_by_the_next(spark, root, mart, monkeypatch):
    """One run after another stops before a later write, as if the machine had failed there."""
    warehouse = tempfile.mkdtemp(prefix="tillflow-stopped-")
    refresh.store_silver(spark, root, warehouse)
    log, left = storage._log, [0]

    def failing(*args):
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        log(*args)

    monkeypatch.setattr(storage, "_log", failing)
    for left[0] in (1, 5, 9):
        with pytest.raises(Stopped):
            hourly.hourly_refresh(spark, root, warehouse)
    assert spark_rows(hourly.hourly_refresh(spark, root, warehouse)) == mart


def test_restated_days_add_up_to_the_new_revenue(spark, root, mart):
    days = hourly.restated_days(spark, root).collect()
    before = gold.mart_calendar_day_kpis(spark, root).collect()
    old = {r["day"]: r for r in before}
    assert days and all((r["revenue_before"], r["units_before"]) == ((old[r["day"]]["total_revenue"], old[r["day"]]["total_units"]) if r["day"] in old else (None, None)) for r in days)
    after = sum(revenue or 0 for _, _, revenue, _ in mart)
    moved = sum((r["revenue_after"] or 0) - (r["revenue_before"] or 0) for r in days)
    assert after == sum(r["total_revenue"] or 0 for r in before) + moved


def test_differences_take_null_as_a_value(spark):
    before = spark.createDataFrame([(1, None, 1), (None, "a", 2), (2, "b", None), (3, "c", 3)], "k int, l string, v int")
    after = spark.createDataFrame([(1, None, 1), (None, "a", 3), (2, "b", 0), (4, None, None)], "k int, l string, v int")
    rows = differing_rows(before, after, ["k", "l"], ["v"]).collect()
    sides = {(r["k"], r["l"]): (r["before"] and r["before"]["v"], r["after"] and r["after"]["v"]) for r in rows}
    assert sides == {(None, "a"): (2, 3), (2, "b"): (None, 0), (3, "c"): (3, None), (4, None): (None, None)}
