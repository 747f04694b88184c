"""Token sequences of fixed length, filled from whole documents by first-fit-decreasing packing."""

from __future__ import annotations

import os
import string
import threading
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text packed together; a group stays within one task's memory at any input size.
GROUP_BYTES = 4 << 20
#: Sequence numbers set aside for each group.
GROUP_SEQUENCES = 1 << 32
#: Words whose ids a worker process remembers; the first ones seen, which are the most frequent.
REMEMBERED = 600_000
#: Words handed to the tokenizer at once.
ENCODED_AT_ONCE = 20_000
#: How long a worker process keeps them between tasks.
IDLE_SECONDS = 3
_MARKS = string.punctuation.encode()


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    For tokenizers that take upper as lower case, drop white space, and part letters from the
    punctuation after them: a text's ids are then those of its words in a row, and each word is
    encoded once, apart from the punctuation that ends it.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # The names of special tokens have a case, and start with these two characters.
        worded = [(text if b"<|" in text else text.lower()).split() for text in texts]
        known = self._known
        found = [list(map(known.get, words)) for words in worded]
        lacking = [i for i, ids in enumerate(found) if None in ids]
        missing = {word for i in lacking for word, ids in zip(worded[i], found[i], strict=True) if ids is None}
        parts = {w: (core, w[len(core) :]) for w in missing if b"<|" not in w and (core := w.rstrip(_MARKS)) != w and core.decode().lower()[-1:].isalpha()}
        ids = self._encode(list((missing - parts.keys()).union(*parts.values()) - known.keys()))
        for word, (core, mark) in parts.items():
            ids[word] = (known[core] if core in known else ids[core]) + (known[mark] if mark in known else ids[mark])
        for i in lacking:
            found[i] = [ids[word] if held is None else held for word, held in zip(worded[i], found[i], strict=True)]
        if len(known) + len(ids) <= REMEMBERED:
            known.update(ids)
        return list(map(b"".join, found))

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        found: dict[bytes, bytes] = {}
        for at in range(0, len(words), ENCODED_AT_ONCE):
            part = words[at : at + ENCODED_AT_ONCE]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)]
            ends = (4 * np.cumsum([len(i) for i in ids])).tolist()
            flat = np.array([*chain.from_iterable(ids)], "<u4").tobytes()
            found.update((w, flat[a:b]) for w, a, b in zip(part, [0, *ends], ends, strict=False))
        return found


class _SharedEncoder:
    """One encoder for the tasks that a worker process runs in turn, given up when no task has used
    it for a while, since the process may go on to other work."""

    def __init__(self) -> None:
        self._held: dict[str, WordEncoder] = {}
        self._release: threading.Timer | None = None

    def take(self, path: str) -> WordEncoder:
        if self._release:
            self._release.cancel()
        return self._held.pop(path, None) or WordEncoder(path)

    def give_back(self, path: str, encoder: WordEncoder) -> None:
        self._held = {path: encoder}
        self._release = threading.Timer(IDLE_SECONDS, self._held.clear)
        self._release.daemon = True
        self._release.start()


@lru_cache(maxsize=1)
def _shared_encoder() -> _SharedEncoder:
    """The one of this process."""
    return _SharedEncoder()


class CapacityTournament:
    """Bins in opening order under a tree of the greatest room: finds the first bin that fits."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """(bin, room it had) of the first bin with room for `size`, which it takes."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        left = room[node]
        room[node] -= size
        found = node - self._leaves
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
        return found, left


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset there."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = CapacityTournament(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable"):
        bins[i], room = tree.place(int(sizes[i]))
        offsets[i] = capacity - room
    return bins, offsets


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's tokens, each document ended by `end_id`, in sequences of at most `length`.

    A document longer than a sequence is cut every `length` tokens. Hashing deals documents into
    random groups of about GROUP_BYTES of text, and each group is packed on its own: its pieces
    enter, the longest first, the first sequence with room.

    `tokenizer` is a tokenizers file that the executors can read. Returns one row per piece: `key`,
    start (the document's tokens before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset. A null or empty text is the end token alone; repeated rows
    are packed as often as they occur.
    """
    row_bytes = F.octet_length(F.coalesce(F.col(text), F.lit("")))
    groups = max(1, -(-(documents.agg(F.sum(row_bytes)).first()[0] or 0) // GROUP_BYTES))
    content = F.xxhash64(F.col(key), F.col(text))
    grouped = (
        documents.select(F.col(key), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), F.pmod(content, F.lit(groups)), content)
        .toDF(key, "_text", "_group", "_content")
        .repartition("_group")
        .sortWithinPartitions("_group", "_content")
        .select(key, "_text", "_group")
    )
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence = _shared_encoder().take(tokenizer), {}
        for group, keys, texts in _groups(batches):
            ids = [encoded + end for encoded in encoder.encode(texts)]
            tokens = np.array([len(i) // 4 for i in ids])
            pieces = -(-tokens // length)
            of = np.repeat(np.arange(len(ids)), pieces)
            starts = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            sizes = np.minimum(tokens[of] - starts, length)
            sequence, offset = first_fit_decreasing(sizes, length)
            first = next_sequence.get(group, group * GROUP_SEQUENCES)
            next_sequence = {group: first + int(sequence.max()) + 1}
            cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(of, starts, sizes, strict=True)]
            yield pa.record_batch(
                [keys.take(pa.array(of)), pa.array(starts), pa.array(sizes), pa.array(cut, pa.binary()), pa.array(tokens[of]), pa.array(first + sequence), pa.array(offset)],
                [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
        _shared_encoder().give_back(tokenizer, encoder)

    kind = documents.schema[key].dataType.simpleString()
    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return grouped.mapInArrow(pack, f"`{key}` {kind}, {columns}")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[bytes]]]:
    """(group, keys, texts) of rows that come sorted by group.

    A group far above its usual size, as many equal rows make it, comes in several parts.
    """
    keys, texts, size, current = [], [], 0, None
    for batch in batches:
        groups = batch.column(2).to_numpy()
        for row, (group, text) in enumerate(zip(groups, batch.column(1), strict=True)):
            if texts and (group != current or size > 4 * GROUP_BYTES):
                yield int(current), pa.concat_arrays(keys), texts
                keys, texts, size = [], [], 0
            current = group
            keys.append(batch.column(0).slice(row, 1))
            texts.append(text.as_py())
            size += len(texts[-1])
    if texts:
        yield int(current), pa.concat_arrays(keys), texts
