"""Landed batches: key checks, acceptance, load order and keyed upserts.

A batch is the set of rows sharing ``_batch_id``. Batches load in order of ``batch_label`` then
``_batch_id``. A batch with a NULL key, a key on two rows or (for headers) an unparseable time is
rejected whole; every other batch inserts its new keys and replaces all other columns of existing
ones, so the last accepted delivery of a key wins.

Loading many batches is one set operation rather than a loop: accepted batches are numbered in load
order, and each key keeps the row with the greatest number: a ``row_number`` window per key whose
group is bounded by the number of accepted batches (a batch holds a key at most once). Rows are dealt
out and sorted with that number, not with the label and id of their batch, which are longer than most keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded

LOAD_ORDER = ("batch_label", "_batch_id")

CHECK_COLUMNS = [
    "table_name",
    "_batch_id",
    "batch_label",
    "n_rows",
    "null_keys",
    "repeated_keys",
    "bad_values",
    "accepted",
]


def any_null(keys: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def batch_checks(
    batches: DataFrame,
    table_name: str,
    keys: list[str] | tuple[str, ...],
    bad_value: Column | None = None,
) -> DataFrame:
    """One row per batch: row count, rows with a NULL key, repeated keys, bad values, acceptance.

    ``repeated_keys`` counts distinct non-NULL keys on two or more rows of the batch: each has one second
    row. Nearly all keys of a batch are different, so they are dealt out and sorted: counts per key would
    hold every key of a task in memory and save nothing. A hash stands for the batch of a key meanwhile.
    """
    batch, nulls = ["_batch_id", "batch_label"], any_null(keys)
    batch_hash = F.xxhash64(*batch, *[F.col(c).isNull() for c in batch])
    bad = F.lit(False) if bad_value is None else bad_value
    rows = batches.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(nulls, 1)).alias("null_keys"),
        F.count(F.when(bad, 1)).alias("bad_values"),
    )
    keyed = batches.where(~nulls).select(batch_hash.alias("_batch"), *keys).repartition(*keys)
    same_key = Window.partitionBy(*keys, "_batch").orderBy("_batch")
    repeated = keyed.withColumn("_n", F.row_number().over(same_key)).where("_n = 2")
    repeats = repeated.groupBy("_batch").agg(F.count(F.lit(1)).alias("_repeats"))
    per_batch = rows.withColumn("_batch", batch_hash).join(repeats, "_batch", "left")
    per_batch = per_batch.withColumn("repeated_keys", F.coalesce("_repeats", F.lit(0)))
    return per_batch.select(
        F.lit(table_name).alias("table_name"),
        "_batch_id",
        "batch_label",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("null_keys").cast("long").alias("null_keys"),
        F.col("repeated_keys").cast("long").alias("repeated_keys"),
        F.col("bad_values").cast("long").alias("bad_values"),
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0) & (F.col("bad_values") == 0)).alias("accepted"),
    )


def accepted_rows(
    batches: DataFrame, checks: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """The rows of accepted batches: an anti join with the (few) rejected batch ids."""
    rejected = checks.where(~F.col("accepted")).select("_batch_id")
    return batches.join(bounded(rejected, max_broadcast_rows), "_batch_id", "left_anti")


def load_turns(checks: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The accepted batches with ``_turn``, a number that grows in load order."""
    whole = F.bool_and("accepted").over(Window.partitionBy("_batch_id"))
    accepted = checks.select(*LOAD_ORDER, (whole | F.col("_batch_id").isNull()).alias("_whole")).where("_whole")
    ordered = accepted.select(*LOAD_ORDER).orderBy(*LOAD_ORDER)
    return bounded(ordered.withColumn("_turn", F.monotonically_increasing_id()), max_broadcast_rows)


def accepted_in_turn(batches: DataFrame, turns: DataFrame) -> DataFrame:
    """The rows of accepted batches with the ``_turn`` of their batch; ``turns`` must come from checks of all batches."""
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in LOAD_ORDER]
    named = turns.withColumnsRenamed({c: f"_of_{c}" for c in LOAD_ORDER})
    return batches.join(named, same).select(*batches.columns, "_turn")


def latest_per_key(
    rows: DataFrame,
    keys: list[str] | tuple[str, ...],
    order: list[str] | tuple[str, ...] = LOAD_ORDER,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: the values of its row with the greatest ``order`` tuple.

    ``columns`` are the value columns kept (default: every non-key column). Ties on the order
    tuple must not occur; accepted batches hold each key once, so a key's group never exceeds
    the number of accepted batches, however hot the key. Unless ``rows`` are already dealt out by key,
    ``row_number() == 1`` lets Spark keep one row per key in each task before the shuffle.
    """
    values = columns if columns is not None else [c for c in rows.columns if c not in keys]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = rows.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).select(*keys, *values)


def load_batches(
    batches: DataFrame,
    checks: DataFrame,
    keys: list[str] | tuple[str, ...],
    columns: list[str],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    cluster: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Apply every accepted batch in load order to an empty table; ``columns`` is the table's layout.

    Few keys are delivered twice, so rows are dealt out before they are sorted, once. ``cluster`` names
    the key columns to deal them by (default: all); a later join on the same columns needs no new shuffle.
    ``checks`` must report every batch.
    """
    rows = accepted_in_turn(batches, load_turns(checks, max_broadcast_rows)).repartition(*(cluster or keys))
    values = [c for c in columns if c not in keys]
    return latest_per_key(rows, keys, ["_turn"], values).select(*columns)


def from_batches(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``_batch_id`` is among the (few) ``ids``; NULL is an id like any other."""
    named = ids.select(F.col("_batch_id").alias("_of_batch"))
    return rows.join(named, F.col("_batch_id").eqNullSafe(F.col("_of_batch")), "left_semi")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Insert new keys and replace every column of existing keys (NULLs included); delete nothing.

    ``changes`` must already hold one row per key. The target keeps the rows whose key is not
    among the changes; few changes are broadcast, so the target stays where it is.
    """
    kept = target.join(bounded(changes.select(*keys)), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def insert_update_counts(batches: DataFrame, checks: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Per batch: keys it inserts (first accepted delivery of the key) and keys it updates.

    A key's first delivery is that of its first batch in load order; counting keys by first delivery
    needs no join back to the rows. Few keys are delivered twice, so they are dealt out before the first
    is found: a task that read many landed rows would otherwise hold all their keys in memory.
    """
    turns = load_turns(checks)
    dealt = accepted_in_turn(batches, turns).select(*keys, "_turn").repartition(*keys)
    oldest_first = Window.partitionBy(*keys).orderBy("_turn")
    first = dealt.withColumn("_n", F.row_number().over(oldest_first)).where("_n = 1")
    per_turn = first.groupBy("_turn").agg(F.count(F.lit(1)).alias("_n"))
    inserted = per_turn.join(turns, "_turn").groupBy("_batch_id").agg(F.sum("_n").alias("inserted"))
    return (
        checks.join(inserted, "_batch_id", "left")
        .select(
            "table_name",
            "_batch_id",
            "batch_label",
            "accepted",
            F.when(F.col("accepted"), F.coalesce("inserted", F.lit(0))).otherwise(0).cast("long").alias("inserted"),
            F.when(F.col("accepted"), F.col("n_rows") - F.coalesce("inserted", F.lit(0)))
            .otherwise(0)
            .cast("long")
            .alias("updated"),
        )
    )
