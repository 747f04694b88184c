"""Whole refresh and the restartable header load.

The refresh runs silver loads, then gold models, then key checks. A refresh into a warehouse that
already holds silver tables applies only the batches landed since. Gold models read the silver
tables back from their published versions, so every model starts from written data instead of
recomputing the silver plans.

The restartable header load applies pending batches in steps. Each step publishes the silver
table with the step's progress in the same log entry, then writes the cursor. A stop between the
two writes loses nothing: the next run reads the progress committed with the table, recomputes
the cursor from that table (moving it forward only, so a repeat is harmless) and continues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import cursor, models
from tillflow.operators.batches import LOAD_ORDER, from_batches, upsert
from tillflow.operators.joins import bounded, materialized
from tillflow.operators.quality import quality_report, raise_on_failure
from tillflow.operators.silver import CHECKERS, LOADERS
from tillflow.plans.storage import current_entry, materialize, publish, read_current, read_landed
from tillflow.session import configure, new_run_dir
from tillflow.sources import tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _changed_batches(batches: DataFrame, seen: DataFrame) -> DataFrame:
    """Batches that are new or hold another number of rows than when they were judged, with `_was` and `_now`."""
    now = batches.groupBy(*LOAD_ORDER).agg(F.count(F.lit(1)).alias("_now"))
    was = seen.select(*LOAD_ORDER, F.col("n_rows").alias("_was"))
    return materialized(now.join(was, list(LOAD_ORDER), "left").where("_was is null or _was != _now"))


def _built_again(name: str, stored: DataFrame, batches: DataFrame, touched: DataFrame, checks: DataFrame) -> DataFrame:
    """``stored`` with the keys ``touched`` built again from all their deliveries in ``batches``."""
    spec = schemas.SILVER[name]
    keys, touched = list(spec.keys), bounded(touched.distinct())
    table, _ = LOADERS[name](batches.join(touched, keys, "left_semi"), checks=checks)
    return stored.join(touched, keys, "left_anti").unionByName(table).select(*spec.columns)


def load_pending(spark: SparkSession, name: str, batches: DataFrame, silver: str, meta: str) -> DataFrame:
    """Bring a stored table to what its landed batches give; returns the current version.

    Only batches that are new or have grown are judged. A batch may land after others with the same or
    a later label, or in several parts: then the keys it holds, or gave the table before, are built again
    from all their landed deliveries, so the last accepted one in load order still wins and a key whose
    only batch is now rejected disappears. The batches seen, with their checks, are a table whose version
    is committed with the data, so a stop between the two is impossible. A stored table without one gets
    all landed batches again.
    """
    spec = schemas.SILVER[name]
    keys = list(spec.keys)
    entry = current_entry(spark, silver, name)
    if entry is None or not (entry["note"] or "").startswith(f"{meta}/"):
        checks = spark.read.parquet(publish(CHECKERS[name](batches), meta, f"{name}_batch_checks"))
        if checks.isEmpty() and entry is not None:
            return read_current(spark, silver, name)
        seen_path = publish(checks, meta, f"{name}_seen_batches")
        table, _ = LOADERS[name](batches, checks=checks)
        if entry is not None:
            table = upsert(read_current(spark, silver, name), table, keys)
        return spark.read.parquet(publish(table, silver, name, note=seen_path))

    stored, seen = read_current(spark, silver, name), spark.read.parquet(entry["note"])
    changed = _changed_batches(batches, seen)
    oldest, grown = changed.agg(F.min(F.struct(*LOAD_ORDER)), F.count("_was")).first()
    if oldest is None:
        return stored
    changed_ids = bounded(changed.select(*LOAD_ORDER))
    pending = batches.join(changed_ids, list(LOAD_ORDER), "left_semi")
    checks = spark.read.parquet(publish(CHECKERS[name](pending), meta, f"{name}_batch_checks"))
    kept = seen.join(changed_ids, list(LOAD_ORDER), "left_anti").select(*seen.columns)
    seen_path = publish(kept.unionByName(checks), meta, f"{name}_seen_batches")
    newest = seen.agg(F.max(F.struct(*LOAD_ORDER))).first()[0]
    if grown or (newest is not None and oldest < newest):
        from_changed = stored.join(bounded(changed.select("_batch_id")), "_batch_id", "left_semi")
        touched = pending.select(*keys).unionByName(from_changed.select(*keys))
        table = _built_again(name, stored, batches, touched, spark.read.parquet(seen_path))
    else:
        changes, _ = LOADERS[name](pending, checks=checks)
        table = upsert(stored, materialized(changes), keys)
    return spark.read.parquet(publish(table, silver, name, note=seen_path))


def unload_batches(
    spark: SparkSession, name: str, batches: DataFrame, labels: DataFrame, ids: DataFrame, silver: str, meta: str
) -> DataFrame:
    """Bring a stored table to what ``batches`` give, once those labelled ``labels`` (with the ids ``ids``) are gone.

    Only keys whose row came from such a batch, or that another batch of the same id holds, can change;
    they are built again from the deliveries that are left. A stored table without a list of the batches
    seen is loaded anew.
    """
    keys, entry = list(schemas.SILVER[name].keys), current_entry(spark, silver, name)
    if not (entry["note"] or "").startswith(f"{meta}/"):
        seen_path = publish(CHECKERS[name](batches), meta, f"{name}_seen_batches")
        table, _ = LOADERS[name](batches, checks=spark.read.parquet(seen_path))
        return spark.read.parquet(publish(table, silver, name, note=seen_path))
    stored, seen = read_current(spark, silver, name), spark.read.parquet(entry["note"])
    seen_path = publish(seen.join(bounded(labels), "batch_label", "left_anti").select(*seen.columns), meta, f"{name}_seen_batches")
    touched = from_batches(stored, ids).select(*keys).unionByName(from_batches(batches, ids).select(*keys))
    table = _built_again(name, stored, batches, touched, spark.read.parquet(seen_path))
    publish(table, silver, name, note=seen_path)
    return load_pending(spark, name, batches, silver, meta)


def build_gold(silver: dict[str, DataFrame], gold: str, meta: str, fail_on_check: bool = False) -> DataFrame:
    """Replace dimensions, fact and daily mart from silver tables, then check their keys; returns the mart."""
    dim_product = materialize(models.dim_product(silver["products"]), gold, "dim_product")
    dim_customer = materialize(models.dim_customer(silver["customers"]), gold, "dim_customer")
    fact = materialize(
        models.sales_item(silver["sales_product"], silver["sales_customer"], silver["products"]), gold, "sales_item"
    )
    mart = materialize(models.mart_daily_kpis(fact), gold, "mart_daily_kpis")

    report = quality_report(
        [
            (dim_product, "dim_product", "product_id"),
            (dim_customer, "dim_customer", "customer_id"),
            (fact, "sales_item", "sales_item_id"),
        ]
    )
    report = materialize(report, meta, "quality_report")
    if fail_on_check:
        raise_on_failure(report)
    return mart.orderBy(F.asc_nulls_last("day"))


def landed_batches(spark: SparkSession, root: str, warehouse: str) -> dict[str, DataFrame]:
    """The batches of each silver table: those landed under ``root`` and those taken from API pages.

    Sale batches whose label was withdrawn from the warehouse are left out.
    """
    # Broadcast: a shuffle by label would send all rows of a batch to one task.
    found, withdrawn = {}, bounded(read_current(spark, f"{warehouse}/meta", "withdrawn_labels", "batch_label string"))
    for name, spec in zip(schemas.SILVER, schemas.BATCHES.values(), strict=True):
        pages = read_landed(spark, f"{warehouse}/bronze", "pages", spec.name, spec.ddl)
        found[name] = tables.read_table(spark, root, spec.name).select(*spec.columns).unionByName(pages)
        if name.startswith("sales"):
            found[name] = found[name].join(withdrawn, "batch_label", "left_anti").select(*spec.columns)
    return found


def stored_state(spark: SparkSession, root: str, meta: str) -> DataFrame:
    """The ingestion state that the warehouse keeps, or at first the landed one."""
    if current_entry(spark, meta, "ingestion_state") is not None:
        return read_current(spark, meta, "ingestion_state")
    return tables.ingestion_state(spark, root)


def store_silver(spark: SparkSession, root: str, warehouse: str) -> dict[str, DataFrame]:
    """Load all landed batches into the warehouse's silver tables and keep the landed ingestion state."""
    configure(spark)
    silver, meta = f"{warehouse}/silver", f"{warehouse}/meta"
    batches = landed_batches(spark, root, warehouse)
    loaded = {name: load_pending(spark, name, rows, silver, meta) for name, rows in batches.items()}
    publish(stored_state(spark, root, meta), meta, "ingestion_state")
    return loaded


def refresh(spark: SparkSession, root: str, warehouse: str, fail_on_check: bool = False) -> DataFrame:
    """Bring ``warehouse`` up to date with the landed batches under ``root``; returns the mart."""
    configure(spark)
    silver = f"{warehouse}/silver"
    gold = f"{warehouse}/gold"
    meta = f"{warehouse}/meta"

    loaded = {}
    for name, batches in landed_batches(spark, root, warehouse).items():
        loaded[name] = load_pending(spark, name, batches, silver, meta)
        if name == "sales_customer":
            state = stored_state(spark, root, meta)
            publish(cursor.advance_after_headers(state, loaded[name], _now()), meta, "ingestion_state")

    return build_gold(loaded, gold, meta, fail_on_check)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run one whole refresh into a fresh folder below the shared folder; return the mart."""
    return refresh(spark, root, new_run_dir(spark, "refresh"))


# --- restartable header load --------------------------------------------------------------------


class StoppedForTest(RuntimeError):
    """Raised by the header load when asked to stop between the table write and the cursor write."""


def _split_labels(batches: DataFrame, steps: int) -> list[str]:
    """Upper label bounds that split the distinct batch labels into ``steps`` load steps."""
    labels = batches.select("batch_label").distinct()
    n = labels.count()
    bounds = []
    for i in range(1, steps):
        k = max(1, (n * i) // steps)
        bounds.append(labels.orderBy("batch_label").limit(k).agg(F.max("batch_label")).first()[0])
    return [b for b in bounds if b is not None]


def load_headers_resumable(
    spark: SparkSession,
    root: str,
    work: str,
    steps: int = 2,
    stop_after_step: int | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Apply pending header batches in ``steps`` steps; table first, cursor last, progress with the table.

    ``stop_after_step`` (1-based) raises :class:`StoppedForTest` right after that step's table write.
    """
    configure(spark)
    ts = run_ts or _now()
    batches = tables.sale_header_batches(spark, root)
    silver = read_current(spark, work, "sales_customer", schemas.SALE_HEADERS.ddl)

    def advance() -> None:
        publish(cursor.advance_after_headers(stored_state(spark, root, work), silver, ts), work, "ingestion_state")

    # Repair the cursor from the committed table first: forward-only, so repeating it is harmless.
    advance()
    for step, upper in enumerate([*_split_labels(batches, steps), None], start=1):
        landed = batches if upper is None else batches.where(F.col("batch_label") <= F.lit(upper))
        before = current_entry(spark, work, "sales_customer")
        silver = load_pending(spark, "sales_customer", landed, work, work)
        if stop_after_step == step:
            raise StoppedForTest(f"stopped after the table write of step {step}")
        if before != current_entry(spark, work, "sales_customer"):
            advance()
    return silver


def resume_sales_load_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the header load after its first table write, restart it, and return the final table."""
    work = new_run_dir(spark, "headers-resume")
    try:
        load_headers_resumable(spark, root, work, steps=2, stop_after_step=1)
    except StoppedForTest:
        pass
    return load_headers_resumable(spark, root, work, steps=2)
