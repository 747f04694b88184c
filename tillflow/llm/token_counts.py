"""Tokens per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How texts are split before pairs of bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OffsetEncoder:
    """Byte-level token ids of a text together with the bytes each token covers."""

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in Path(ranks).read_bytes().splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self._bytes = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            self._bytes[rank] = len(token)

    def token_ends(self, text: str) -> np.ndarray:
        """The byte after each token; tokens cover the whole text without gaps."""
        return np.cumsum(self._bytes[np.array(self._encoding.encode_ordinary(text), np.int64)])


def allocate_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section; both tile the text, given by the byte after each.

    A token across a boundary belongs to the section that holds most of its bytes, the earliest of
    equals.
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for token in np.flatnonzero(last > first):
        edges = np.clip(section_ends[first[token] : last[token] + 1], starts[token], token_ends[token])
        owner[token] += np.argmax(np.diff(edges, prepend=starts[token]))
    return np.bincount(owner, minlength=len(section_ends))


def count_line_tokens(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every line, so that the lines of a document add up to its tokens.

    Each whole text is encoded once, and its tokens are attributed by `allocate_tokens`. A line
    holds its line break. `ranks` is a byte-pair rank file that the executors can read.

    Returns one row per line: `key`, line (from 0), start and end (characters), n_tokens and
    doc_tokens. A null or empty text has no lines; repeated rows give repeated lines.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(ranks)
        for batch in batches:
            counted = [_line_tokens(encoder, value.as_py() or "") for value in batch.column(1)]
            rows = np.repeat(np.arange(len(counted)), [len(c) for c in counted])
            columns = np.concatenate([np.zeros((0, 5), np.int64), *counted]).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows)), *map(pa.array, columns)],
                [key, "line", "start", "end", "n_tokens", "doc_tokens"],
            )

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, line long, start long, end long, n_tokens long, doc_tokens long"
    return documents.select(key, text).mapInArrow(count, schema)


def _line_tokens(encoder: OffsetEncoder, text: str) -> np.ndarray:
    """A row for each line of the text: its number, first character, end, tokens and the text's tokens."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(data == ord("\n")) + 1
    if len(data) and data[-1] != ord("\n"):
        ends = np.append(ends, len(data))
    if not len(ends):
        return np.zeros((0, 5), np.int64)
    tokens = allocate_tokens(encoder.token_ends(text), ends)
    char_ends = np.cumsum((data & 0xC0) != 0x80)[ends - 1]
    char_starts = np.concatenate(([0], char_ends[:-1]))
    return np.stack([np.arange(len(ends)), char_starts, char_ends, tokens, np.full(len(ends), tokens.sum())], axis=1)
