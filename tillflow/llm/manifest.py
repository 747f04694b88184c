"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are the leaves. Within each group, in key order, every eight consecutive nodes become one node
of the next level until one is left, the group's root; the roots of the groups become the dataset's
root in the same way. Whoever holds a row and its proof can recompute the root, so a changed row shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded, materialized

FAN_OUT = 8
_NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: `-` for null, else UTF-8 byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def merkle_proofs(
    rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", kept: dict[str, Column] | None = None
) -> DataFrame:
    """Every row's leaf digest, its group's root, the dataset's root and the proof between them.

    The leaf is the digest of `columns`. `kept` names further columns to compute from each row and
    return with it. Returns `key`, leaf, subroot, root, proof (steps from the leaf up: the digests
    before and after the node in its run) and `kept`; other columns are not carried, whatever their names.

    Groups come in byte order, a null group first. Null and repeated keys are ordinary rows; those with
    one key are ordered by digest, so the root does not depend on how rows are stored. A null value
    differs from an empty one. Texts of any length are read once, where they lie. No rows give no rows.
    """
    kept = kept or {}
    leaves = materialized(
        rows.select(
            F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("_tree"),
            F.col(key).alias("_key"),
            row_digest(*[F.col(c) for c in columns]).alias("_digest"),
            F.struct(F.lit(0).alias("_"), *[value.alias(name) for name, value in kept.items()]).alias("_kept"),
        )
    )
    # Leaves stay in the row of their run, so proofs are built once for every eight of them.
    runs = materialized(_runs(_numbered(leaves, ["_key", "_digest", "_kept"]), 0, "_key", "_kept"))
    links, tops, height = _climb(runs.drop("_children"), 0)
    tops = materialized(tops)
    upper = _numbered(tops.select(F.lit("").alias("_tree"), F.col("_tree").alias("_of"), "_node", "_digest"), ["_of"])
    further, top, height = _climb(upper, height)
    root = top.select("_digest").first()

    paths = _jumped(links + further, height, rows.sparkSession)
    proven = (
        runs.join(paths.select("_node", "_path"), "_node", "left")
        .join(bounded(tops.select("_tree", F.col("_digest").alias("subroot"))), "_tree")
        .select("*", F.posexplode("_children").alias("_i", "_leaf"))
    )
    own = F.when(F.col("_lone"), F.expr(_NO_STEPS)).otherwise(F.array(_step(F.col("_children"), F.col("_i"))))
    return proven.select(
        F.col("_leaf._key").alias(key),
        F.col("_leaf._digest").alias("leaf"),
        "subroot",
        F.lit(root[0] if root else None).cast("string").alias("root"),
        F.concat(own, F.coalesce("_path", F.expr(_NO_STEPS))).alias("proof"),
        *[F.col(f"_leaf._kept.{name}").alias(name) for name in kept],
    )


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with `_at`, their place in their tree from 0, and `_size`, the tree's number of nodes.

    Sorted ranges are numbered where they lie and shifted by the rows before them, so a tree that
    holds most rows is still spread over all tasks.
    """
    nodes = nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    nodes = materialized(nodes.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    ranges = nodes.groupBy("_tree", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select(
        "_tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("_size")
    )
    placed = nodes.join(bounded(shifts), ["_tree", "_part"])
    return placed.withColumn("_at", F.col("_id") + F.col("_shift")).drop("_part", "_id", "_shift")


def _runs(nodes: DataFrame, height: int, *carried: str) -> DataFrame:
    """The parents of numbered nodes: one node for every run of FAN_OUT. A lone node is its own parent."""
    children = F.array_sort(F.collect_list(F.struct("_at", "_digest", *carried)))
    place = F.floor(F.col("_at") / FAN_OUT).alias("_at")
    runs = nodes.groupBy("_tree", place).agg(F.max("_size").alias("_size"), children.alias("_children"))
    lone = F.col("_size") == 1
    whole = F.sha2(F.array_join("_children._digest", ""), 256)
    return runs.select(
        "_tree",
        "_at",
        F.ceil(F.col("_size") / FAN_OUT).alias("_size"),
        lone.alias("_lone"),
        F.when(lone, F.col("_children")[0]["_digest"]).otherwise(whole).alias("_digest"),
        F.concat_ws("/", F.lit(height), "_at", "_tree").alias("_node"),
        "_children",
    )


def _step(children: Column, place: Column) -> Column:
    """The digests before and after a node among the children of its run."""
    digests = F.transform(children, lambda c: c["_digest"])
    before = F.array_join(F.slice(digests, F.lit(1), place), "")
    after = F.array_join(F.slice(digests, place + 2, F.lit(FAN_OUT)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame, int]:
    """(links from each node to its parent, the last node of every tree, height reached)."""
    links, tops = [], nodes.where("_size = 1").select("_tree", "_node", "_digest")
    nodes = nodes.where("_size > 1")
    while not nodes.isEmpty():
        parents = materialized(_runs(nodes, height + 1, "_node"))
        links.append(
            parents.select("_node", "_children", F.posexplode("_children").alias("_i", "_child")).select(
                F.col("_child._node").alias("_node"),
                F.col("_node").alias("_up"),
                F.array(_step(F.col("_children"), F.col("_i"))).alias("_path"),
                F.lit(height).alias("_height"),
            )
        )
        tops = tops.unionByName(parents.where("_size = 1").select("_tree", "_node", "_digest"))
        nodes, height = parents.where("_size > 1").drop("_children"), height + 1
    return links, tops, height


def _jumped(links: list[DataFrame], height: int, spark) -> DataFrame:
    """Every node's steps to the root.

    Each round joins the links with themselves: a node takes over the steps of the ancestor it points
    to and points where that one pointed, so distances double. Ancestors that many nodes share are few
    and are broadcast.
    """
    if not links:
        return spark.createDataFrame([], "_node string, _path array<struct<before: string, after: string>>")
    nodes = links[0]
    for further in links[1:]:
        nodes = nodes.unionByName(further)
    nodes, distance = materialized(nodes), 1
    while distance < height:
        ancestors = nodes.where(F.col("_height") >= distance).select(
            F.col("_node").alias("_up"), F.col("_up").alias("_next"), F.col("_path").alias("_further")
        )
        joined = nodes.join(bounded(ancestors), "_up", "left")
        nodes = materialized(
            joined.select(
                "_node",
                F.col("_next").alias("_up"),
                F.concat("_path", F.coalesce("_further", F.expr(_NO_STEPS))).alias("_path"),
                "_height",
            )
        )
        distance *= 2
    return nodes
