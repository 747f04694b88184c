"""Short benchmark items found inside long documents by size-partitioned MinHash containment."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.shingles import shingle_sets
from tillflow.operators.joins import materialized

#: Item shingles held by each task at a time (8 bytes each); more items mean more passes.
BLOCK_SHINGLES = 1_000_000


class ItemIndex(NamedTuple):
    """A block of items, searchable by the smallest hashes of each."""

    ids: pa.Array
    bounds: np.ndarray  # of each item's shingles
    shingles: np.ndarray
    sketch: np.ndarray  # sorted hashes
    owners: np.ndarray  # the item of each sketch hash


def sketch_size(n_shingles: int, threshold: float) -> int:
    """How many of an item's smallest hashes a document may not all lack.

    Items are partitioned by size in powers of two, and the largest size of a partition sets the
    sketch for all of it. A document holding `threshold` of n shingles lacks at most
    n - ceil(threshold * n), so it holds one of any n - ceil(threshold * n) + 1: no item is missed.
    """
    upper = 1 << max(0, n_shingles - 1).bit_length()
    return min(n_shingles, upper - math.ceil(threshold * upper - 1e-9) + 1)


def build_index(ids: pa.Array, sets: list[np.ndarray], threshold: float) -> ItemIndex:
    sketches = [s[: sketch_size(len(s), threshold)] for s in sets]
    hashes = np.concatenate([np.zeros(0, np.uint64), *sketches])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    order = np.argsort(hashes, kind="stable")
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    return ItemIndex(ids, bounds, shingles, hashes[order], owners[order])


def contained_items(document: np.ndarray, index: ItemIndex, threshold: float) -> Iterator[tuple[int, int, int]]:
    """(item, its shingles, those in the document) of the items the document contains."""
    first = np.searchsorted(index.sketch, document, "left")
    found = np.flatnonzero(index.sketch[np.minimum(first, len(index.sketch) - 1)] == document)
    if not len(found):
        return
    last = np.searchsorted(index.sketch, document[found], "right")
    owners = [index.owners[a:b] for a, b in zip(first[found], last, strict=True)]
    for item in np.unique(np.concatenate(owners)):
        own = index.shingles[index.bounds[item] : index.bounds[item + 1]]
        at = np.minimum(np.searchsorted(document, own), len(document) - 1)
        shared = int(np.count_nonzero(document[at] == own))
        if shared >= threshold * len(own) - 1e-9:
            yield int(item), len(own), shared


def _item_blocks(items: DataFrame, item_key: str, text: str, size: int, threshold: float) -> Iterator[Broadcast]:
    """The items with at least one word, in blocks of about BLOCK_SHINGLES shingles."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), size))
            yield pa.record_batch(
                [batch.column(0), pa.array([s.tobytes() for s in found], pa.binary()), pa.array(map(len, found), pa.int64())],
                ["item", "shingles", "n"],
            )

    kind = items.schema[item_key].dataType.simpleString()
    hashed = materialized(
        items.select(item_key, text).distinct().mapInArrow(hashes, f"item {kind}, shingles binary, n long").where("n > 0")
    )
    blocks = math.ceil((hashed.agg(F.sum("n")).first()[0] or 0) / BLOCK_SHINGLES)
    for block in range(blocks):
        rows = hashed.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        if sets:
            index = build_index(rows["item"].combine_chunks(), sets, threshold)
            yield items.sparkSession.sparkContext.broadcast(index)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    threshold: float = 0.8,
    size: int = 5,
) -> DataFrame:
    """Every (document, item) where the document holds at least `threshold` of the item's shingles.

    A shingle is `size` words in a row, A-Z taken as a-z; an item with fewer words is one shingle
    and is found only in a document of the same words. Each task compares whole documents with a
    block of items: their smallest hashes name the candidates, and all their shingles decide.

    Returns `key`, `item_key`, n_shingles, n_shared and containment, one row per document row and
    distinct item row. Null and wordless texts on either side match nothing.
    """
    kind, item_kind = (df.schema[k].dataType.simpleString() for df, k in ((documents, key), (items, item_key)))
    schema = f"`{key}` {kind}, `{item_key}` {item_kind}, n_shingles long, n_shared long, containment double"

    def search(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = [], []
                for row, document in enumerate(shingle_sets(batch.column(1), size)):
                    if len(document):
                        for match in contained_items(document, block.value, threshold):
                            rows.append(row)
                            found.append(match)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        block.value.ids.take(pa.array([item for item, _, _ in found], pa.int64())),
                        pa.array([n for _, n, _ in found], pa.int64()),
                        pa.array([shared for _, _, shared in found], pa.int64()),
                        pa.array([shared / n for _, n, shared in found], pa.float64()),
                    ],
                    [key, item_key, "n_shingles", "n_shared", "containment"],
                )

        return run

    texts = documents.select(key, text)
    found = [texts.mapInArrow(search(b), schema) for b in _item_blocks(items, item_key, text, size, threshold)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_leaked(
    documents: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text", threshold: float = 0.8, size: int = 5
) -> DataFrame:
    """The documents, with all their columns, that contain no item in the sense of `find_leaks`."""

    def clean(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = shingle_sets(batch.column(text), size)
                kept = [not len(s) or next(contained_items(s, block.value, threshold), None) is None for s in sets]
                yield batch.filter(pa.array(kept, pa.bool_()))

        return run

    for block in _item_blocks(items, item_key, text, size, threshold):
        documents = documents.mapInArrow(clean(block), documents.schema)
    return documents
