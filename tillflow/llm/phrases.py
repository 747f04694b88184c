"""Phrases whose words occur together far more often than by chance, mined per language.

A phrase can only be frequent if its words and its pairs of neighbouring words are, so those are found
first and only phrases made of them are counted. Tasks count in a trie with hash containers and hand over its subtrees as sorted runs, which Spark
merges by the leading words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.shingles import mixed
from tillflow.operators.joins import bounded, materialized

#: A container with more phrases bursts; a task that holds more in all hands over its largest subtrees.
BURST, HELD = 20_000, 800_000
#: Pairs of words that a task combines at once.
HELD_PAIRS = 4_000_000
#: The filters of frequent words and pairs have 2**FILTER_BITS bits at any scale. A full one only filters less.
FILTER_BITS = 27

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class PhraseTrie:
    """Phrase counts in hash containers under a shallow trie.

    A container starts with the phrases of one first word. A full one bursts into one container for
    each next letter, so that no container, and no run made of one, grows large.
    """

    def __init__(self) -> None:
        self.size = 0
        self._containers: dict[str, dict[str, int]] = {}
        self._burst: set[str] = set()

    def add(self, phrases: list[str], counts: list[int]) -> None:
        containers, burst = self._containers, self._burst
        for phrase, count in zip(phrases, counts, strict=True):
            prefix = phrase[: phrase.find(" ") + 1] or phrase[:1]
            while prefix in burst and len(prefix) < len(phrase):
                prefix = phrase[: len(prefix) + 1]
            held = containers.get(prefix)
            if held is None:
                held = containers[prefix] = {}
            if phrase in held:
                held[phrase] += count
                continue
            held[phrase] = count
            self.size += 1
            if len(held) > BURST and prefix not in burst:
                burst.add(prefix)
                del containers[prefix]
                self.size -= len(held)
                self.add(list(held), list(held.values()))

    def spill(self, left: int) -> Iterator[tuple[list[str], list[int]]]:
        """Removes whole subtrees, the largest first, until `left` phrases remain; each is a sorted run."""
        for prefix in sorted(self._containers, key=lambda p: -len(self._containers[p])):
            if self.size <= left:
                return
            run = sorted(self._containers.pop(prefix).items())
            self.size -= len(run)
            yield [phrase for phrase, _ in run], [count for _, count in run]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(word number and piece of every word in order, the distinct words)."""
    data = _LOWER[np.frombuffer(b"\n".join(t or b"" for t in texts.cast(pa.large_binary()).to_pylist()), np.uint8)]
    kind = _KIND[data]
    inside = kind == 0
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = pa.py_buffer(np.ascontiguousarray(data[inside]))
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), np.cumsum(kind == _BREAK)[starts], words.dictionary.to_pylist()


def _codes(lang: str, words: list[str]) -> np.ndarray:
    """A 32-bit code of each word of a language."""
    start = crc32(lang.encode() + b"\n")
    return np.fromiter((crc32(w.encode(), start) for w in words), np.uint64, len(words))


def _pairs(texts: pa.Array, lang: str) -> tuple:
    """(words, their texts and codes, where a word and the next lie in one piece, a hash of each such pair)."""
    words, pieces, names = _words(texts)
    codes = _codes(lang, names)
    starts = np.flatnonzero(pieces[:-1] == pieces[1:])
    left, right = codes[words[starts]], codes[words[starts + 1]]
    return words, names, codes, starts, mixed(left << np.uint64(32) | right)


def _held(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a filter holds each place."""
    places = places.astype(np.int64)
    return (bits[places >> 6] >> (places & 63)) & 1 == 1


def _word_counts(texts: pa.Array, lang: str) -> Iterator[tuple[list[str], list[int]]]:
    """The count of every word, and under an empty phrase that of all."""
    words, _, names = _words(texts)
    yield ["", *names], [len(words), *np.bincount(words, minlength=len(names)).tolist()]


def _phrase_counts(texts: pa.Array, lang: str, frequent_pairs: np.ndarray, longest: int) -> Iterator[tuple[list[str], list[int]]]:
    """The counts of phrases of two words and more whose neighbouring words are all frequent pairs."""
    words, names, _, starts, pairs = _pairs(texts, lang)
    starts = starts[_held(frequent_pairs, pairs >> np.uint64(64 - FILTER_BITS))]
    phrases, phrase = names, words
    for size in range(2, longest + 1):
        found, which, counts = np.unique(phrase[starts] << 32 | words[starts + size - 1], return_inverse=True, return_counts=True)
        if not len(found):
            return
        phrases = [f"{phrases[key >> 32]} {names[key & 0xFFFFFFFF]}" for key in found.tolist()]
        yield phrases, counts.tolist()
        phrase = np.full(len(words), -1)
        phrase[starts] = which
        # A longer phrase starts where this one does, if the next word starts one too.
        starts = starts[:-1][np.diff(starts) == 1]


def _filter_of(places: DataFrame) -> np.ndarray:
    """The column `place` (below 2**FILTER_BITS) as a table of bits."""
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    table = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bits


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Each language of a batch with its texts."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        yield lang, batch.column(1).filter(pc.equal(batch.column(0), lang))


def _frequent_pairs(texts: DataFrame, frequent_words, least: int) -> np.ndarray:
    """A filter of the pairs of frequent words that occur `least` times, counted by their hashes alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, met, size = frequent_words.value, [], 0

        def combined() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(met), return_counts=True)
            return pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])

        for batch in batches:
            for lang, part in _by_lang(batch):
                words, _, codes, starts, pairs = _pairs(part, lang)
                frequent = _held(bits, codes >> np.uint64(32 - FILTER_BITS))[words]
                met.append(pairs[frequent[starts] & frequent[starts + 1]])
                size += len(met[-1])
            if size > HELD_PAIRS:
                yield combined()
                met, size = [], 0
        if met:
            yield combined()

    counts = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return _filter_of(counts.where(F.col("n") >= least).select(F.shiftrightunsigned("pair", 64 - FILTER_BITS).alias("place")))


def _counted(texts: DataFrame, phrases_of: Callable, least: int) -> DataFrame:
    """(lang, phrase, n) of the phrases that `phrases_of` finds at least `least` times in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = defaultdict(PhraseTrie)

        def spilled(left: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                for phrases, counts in trie.spill(left):
                    langs = pa.array([lang] * len(phrases), pa.string())
                    yield pa.record_batch([langs, pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            for lang, part in _by_lang(batch):
                for phrases, counts in phrases_of(part, lang):
                    tries[lang].add(phrases, counts)
            if sum(t.size for t in tries.values()) > HELD:
                yield from spilled(HELD // 2 // len(tries))
        yield from spilled(0)

    runs = texts.mapInArrow(count, "lang string, phrase string, n long")
    leading = F.substring_index("phrase", " ", 2).alias("leading")
    merged = runs.select("lang", leading, "phrase", "n").repartition("lang", "leading")
    return materialized(merged.groupBy("lang", "leading", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("leading"))


def mine_phrases(
    documents: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The `best` phrases of 2 to `longest` words of every language, by how much their parts attract each other.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases lie within a cut. A phrase
    occurring `a` times, `least` or more, is split where its parts, occurring l and r times, make
    1000 * a * n / (l * r) smallest, with n words in the language. That is its score. A phrase that
    only ever occurs inside a longer one is left out.

    Returns lang, rank (from 1, ties by a, then by phrase), phrase, a, l, r, n and score. A null language
    is `und`, a null text is empty, repeated rows count as often as they occur, texts of any length are
    read whole and other columns are ignored. No words give no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    share = documents.sparkSession.sparkContext.broadcast
    words = _counted(texts, _word_counts, least)
    code = F.crc32(F.concat("lang", F.lit("\n"), "phrase").cast("binary"))
    frequent_words = share(_filter_of(words.select(F.shiftright(code, 32 - FILTER_BITS).alias("place"))))
    pairs = share(_frequent_pairs(texts, frequent_words, least))
    phrases = _counted(texts, lambda part, name: _phrase_counts(part, name, pairs.value, longest), least)
    frequent = words.where("phrase != ''").unionByName(phrases)
    frequent = materialized(frequent.withColumn("words", F.size(F.split("phrase", " "))))
    return _ranked(frequent, words.where("phrase = ''").select("lang", F.col("n").alias("total")), best)


def _ranked(frequent: DataFrame, totals: DataFrame, best: int) -> DataFrame:
    """Scores the frequent phrases at their weakest cut and ranks those that no longer one stands for."""
    candidates = frequent.where("words > 1").withColumnRenamed("n", "a")
    longer = candidates.where("words > 2").select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "a"
    )
    standing = candidates.join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = standing.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    counts = bounded(frequent.select("lang", "phrase", "n"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products of three counts pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(bounded(totals), "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("_cut"))
    phrases = weakest.select("lang", "phrase", "_cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
