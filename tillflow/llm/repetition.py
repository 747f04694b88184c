"""Repetition within a text, measured with a suffix array over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.shingles import mixed, shingle_hashes, text_slices, word_hashes, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _salted(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    salts = mixed(np.arange(1, len(firsts), dtype=np.uint64))
    return hashes ^ np.repeat(salts, np.diff(firsts))


def _seen_again(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    return count[place] > 1


def _suffix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of every suffix by its first 1, 2, 4, ... words, until no two are equal."""
    own = np.arange(len(words))
    ranks = [np.unique(words, return_inverse=True)[1]]
    width = 1
    while True:
        after = own + width
        second = np.where(after < ends, ranks[-1][np.minimum(after, len(words) - 1)] + 1, 0)
        distinct, rank = np.unique(ranks[-1] * (len(words) + 1) + second, return_inverse=True)
        ranks.append(rank)
        width *= 2
        if len(distinct) == len(words):
            return ranks


def longest_repeats(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also occur elsewhere in its text.

    Suffixes of a text that begin alike lie side by side in the suffix array, and an interval of
    common prefixes holds the places of one repeated passage. So the longest repeat that begins at
    a word is the longer common prefix with its two neighbours.
    """
    longest = np.zeros(len(words), np.int64)
    if len(words) < 2:
        return longest
    ends = np.repeat(firsts[1:], np.diff(firsts))
    ranks = _suffix_ranks(_salted(words, firsts), ends)
    order = np.argsort(ranks[-1])
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        last = len(words) - 1
        common += (inside & (ranks[level][np.minimum(a, last)] == ranks[level][np.minimum(b, last)])).astype(np.int64) << level
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def repeated_passages(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last) of the passages made up of repeats of at least `least`
    words, overlapping ones united, and the longest single repeat of each text.

    Only texts in which some `least` words in a row occur twice need a suffix array.
    """
    longest = np.zeros(len(firsts) - 1, np.int64)
    windows, bounds = shingle_hashes(words, firsts, least)
    again = np.concatenate(([0], np.cumsum(_seen_again(_salted(windows, bounds)))))
    texts = np.flatnonzero(again[bounds[1:]] > again[bounds[:-1]])
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), longest
    sizes = np.diff(firsts)[texts]
    own_firsts = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(own_firsts[-1]) + np.repeat(firsts[texts] - own_firsts[:-1], sizes)
    repeats = longest_repeats(words[places], own_firsts)
    longest[texts] = np.maximum.reduceat(repeats, own_firsts[:-1])
    starts = np.flatnonzero(repeats >= least)
    edges = np.zeros(len(places) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeats[starts], -1)
    covered = np.cumsum(edges[:-1]) > 0
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    opens[own_firsts[:-1]] |= covered[own_firsts[:-1]]
    closes[own_firsts[1:] - 1] |= covered[own_firsts[1:] - 1]
    return places[opens], places[closes] + 1, longest


def measure_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 20) -> DataFrame:
    """Counts of the words, lines and repeated passages of every whole text.

    Words are runs of characters other than ASCII white space, with their case.

    * n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``)
    * n_dup_lines: lines with a word that equal an earlier line
    * n_repeat_words: words in a run of three that the text holds twice or more
    * n_passage_words: words in repeated passages of at least `least` words
    * longest_repeat: words of the longest passage found twice, 0 if shorter than `least`
    * passages: the repeated parts, as (start, words) in words from the text's start

    One row per document row; null and wordless texts have zeros and no passages.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(first, len(offsets) - 1)
                counts = _text_counts(data, offsets, least)
                yield pa.record_batch([ids, *counts.values()], [key, *counts])

    kind = documents.schema[key].dataType.simpleString()
    counts = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_passage_words, longest_repeat"
    columns = ", ".join(f"{c} long" for c in counts.split(", "))
    schema = f"`{key}` {kind}, {columns}, passages array<struct<start: long, words: long>>"
    return documents.select(key, text).mapInArrow(measure, schema)


def little_repeated(max_share: float = 0.25, max_repeat: int = 50) -> Column:
    """Whether a row of `measure_repetition` has few words in repeated passages, and no long one."""
    return (F.col("n_passage_words") <= max_share * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)


def _text_counts(data: np.ndarray, offsets: np.ndarray, least: int) -> dict[str, pa.Array]:
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=False)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))

    breaks = np.flatnonzero(data == ord("\n"))
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - (data[line_ends - 1] == ord("\n"))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_bounds = np.searchsorted(line_starts, offsets)
    lines = _salted(word_hashes(data, line_starts, line_ends, lower=False), line_bounds)
    earlier = np.ones(len(lines), bool)
    earlier[np.unique(lines, return_index=True)[1]] = False

    windows, bounds = shingle_hashes(words, firsts, 3)
    again = np.flatnonzero(_seen_again(_salted(windows, bounds)))
    text_of = np.searchsorted(bounds, again, "right") - 1
    again += firsts[text_of] - bounds[text_of]
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[again + k] = True

    passage_starts, passage_ends, longest = repeated_passages(words, firsts, least)
    passage_bounds = np.searchsorted(passage_starts, firsts)
    sizes = passage_ends - passage_starts
    own = passage_starts - firsts[np.searchsorted(firsts, passage_starts, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(own, pa.int64()), pa.array(sizes, pa.int64())], ["start", "words"])
    counts = {
        "n_words": np.diff(firsts),
        "word_chars": per_text(chars[ends] - chars[starts], firsts),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": per_text(earlier, line_bounds),
        "n_repeat_words": per_text(repeated, firsts),
        "n_passage_words": per_text(sizes, passage_bounds),
        "longest_repeat": np.where(longest >= least, longest, 0),
    }
    columns = {name: pa.array(values, pa.int64()) for name, values in counts.items()}
    return columns | {"passages": pa.ListArray.from_arrays(pa.array(passage_bounds, pa.int32()), spans)}
