"""Restores words that were disguised with look-alike characters, spacing and repetition.

A noisy channel: a character lattice holds what each written character may stand for, and a
Viterbi search picks the letters that a character trigram model of the corpus finds likeliest.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that digits and symbols are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}  # fmt: off
#: Costs in nats of what the channel did to a letter.
SWAPPED, REPEATED, INSERTED, SPACED, PARTED = 1.0, 0.7, 1.5, 0.3, 2.5
#: Cost of a doubled letter that stands for one: most doubled letters are meant.
DOUBLED = 4.0
#: Cost of a look-alike that stands for nothing: within a word it is rarely there by chance.
IDLE = 7.0
#: Classes of the model: 0 is a word's edge, 1 to 26 are a to z (accents dropped), 27 other letters.
CLASSES = 28
_TABLE_SIZE = 0x250
#: Texts are counted in slices of about this many characters.
SLICE_CHARS = 1 << 20

_EDGE_MARKS = ".,;:?'\"“”‘’«»()[]{}<>*#%&-_~/\\=^`…¿¡"
_END_MARKS = "!|+" + _EDGE_MARKS
_DOUBLED_END = re.compile(r"([^\w\s])\1+$")
_REPEATED = re.compile(r"(.)\1+")
_SINGLE = rf"(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])"
_SPACED_WORD = re.compile(rf"(?<!\S){_SINGLE}(?:\s{_SINGLE}){{2,}}(?!\S)")
#: A word written as two has parts of at most this many letters.
PART_LETTERS = 4


def short_neighbours(words: list[str]) -> set[tuple[str, str]]:
    """The pairs of neighbouring words that may be the parts of one."""
    return {pair for pair in pairwise(words) if len(pair[0]) <= PART_LETTERS and len(pair[1]) <= PART_LETTERS}


@lru_cache(maxsize=1 << 16)
def letter_class(char: str) -> int:
    base = unicodedata.normalize("NFD", char.lower())[:1]
    if "a" <= base <= "z":
        return ord(base) - 96
    return 27 if char.isalpha() else 0


_CLASS_OF = np.array([letter_class(chr(c)) for c in range(_TABLE_SIZE)] + [27], np.int32)


def trigram_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of three character classes occurs in all texts; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            held, size = [], 0
            for value in (*batch.column(0), None):
                if value is not None and (words := value.as_py()):
                    held.append(words)
                    size += len(words)
                if size > SLICE_CHARS or value is None and held:
                    codes = np.frombuffer(" ".join(["", *held, ""]).encode("utf-32-le", "replace"), np.uint32)
                    kinds = _CLASS_OF[np.minimum(codes, _TABLE_SIZE)]
                    runs = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
                    total += np.bincount(runs, minlength=CLASSES**3)
                    held, size = [], 0
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], ["run", "n"])

    runs = documents.select(text).where(F.col(text).isNotNull()).mapInArrow(count, "run int, n long")
    total = np.zeros(CLASSES**3, np.int64)
    for row in runs.groupBy("run").agg(F.sum("n").alias("n")).collect():  # at most CLASSES ** 3 rows
        total[row["run"]] = row["n"]
    return total


@lru_cache(maxsize=1 << 16)
def meanings(char: str, repeats: bool, alone: bool) -> list[tuple[str, int, float]]:
    """(letter or nothing, its class, cost) of each thing a written character may stand for.

    `repeats` tells whether it equals the character before it, `alone` whether those two are the whole run.
    """
    if char == " ":
        return [("", 0, SPACED), (" ", 0, PARTED)]
    if char.isalpha():
        own = (char, letter_class(char), 0.0)
        return [own, ("", 0, DOUBLED if alone else REPEATED)] if repeats else [own]
    swapped = [(letter, letter_class(letter), SWAPPED) for letter in LOOKALIKES.get(char, "")]
    dropped = REPEATED if repeats else IDLE if swapped else INSERTED
    return [*swapped, ("", 0, dropped), (" ", 0, dropped + PARTED)]


def lattice(written: str) -> list[list[tuple[str, int, float]]]:
    """The meanings of each character of `written`."""
    around = f"  {written} "  # a space never counts as repeated
    return [
        meanings(char, char == around[i + 1] != " ", not (around[i] == around[i + 1] or around[i + 3 : i + 4] == char))
        for i, char in enumerate(written)
    ]


class Restorer:
    """Restored forms of written words under the trigram counts of a corpus."""

    def __init__(self, counts: np.ndarray) -> None:
        by_pair = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
        pairs = by_pair.sum(0)
        last = (pairs + 0.5) / (pairs + 0.5).sum(1, keepdims=True)
        self.costs = -np.log((by_pair + 5 * last) / (by_pair.sum(2, keepdims=True) + 5))
        self.costs = self.costs.tolist()

    def word(self, written: str) -> str:
        """What a lower-case word stands for, perhaps several words; numbers stay.

        Only words that may stand for something else are searched. Among letters these are the
        words with a repeated one that the model would rather see once.
        """
        core = _DOUBLED_END.sub("", written.strip(_EDGE_MARKS)).strip(_EDGE_MARKS).rstrip(_END_MARKS) or written
        if core.isalpha() and not self._is_stretched(core) or not any(map(str.isalpha, core)):
            return core
        return self.decode(core)

    def spaced_words(self, text: str) -> list[str]:
        """The words hidden in runs of three or more single characters parted by white space."""
        return [w for run in _SPACED_WORD.finditer(text) for w in self.decode(" ".join(run[0].split())).split()]

    def _is_stretched(self, letters: str) -> bool:
        """Whether the cheapest reading of a word of letters leaves some out.

        A doubled letter touches three trigrams, none of which hangs on what other letters stand for.
        """
        for run in _REPEATED.finditer(letters):
            start, end = run.span()
            if end - start > 2:
                return True
            before = letter_class(letters[start - 1]) if start else 0
            own = letter_class(run[1])
            after = letter_class(letters[end]) if end < len(letters) else 0
            if self.costs[before][own][own] + self.costs[own][own][after] > self.costs[before][own][after] + DOUBLED:
                return True
        return False

    def one_word(self, first: str, second: str) -> str:
        """The word that two short ones in a row were parted from, or nothing if they are likelier two.

        Both readings differ only in the trigrams around the gap.
        """
        second = second.rstrip(_END_MARKS)
        if not (first.isalpha() and second.isalpha()):
            return ""
        a, b = [0, *map(letter_class, first[-2:])][-2:]
        c, d = [*map(letter_class, second[:2]), 0][:2]
        whole = self.costs[a][b][c] + self.costs[b][c][d] + SPACED
        return first + second if whole < self.costs[a][b][0] + self.costs[b][0][c] + self.costs[0][c][d] + PARTED else ""

    def decode(self, written: str) -> str:
        """The likeliest letters (and spaces) behind `written`."""
        best = {(0, 0): (0.0, None)}  # last two classes: cost so far and (letter, rest) of the path
        for options in lattice(written):
            step: dict = {}
            for (a, b), (cost, path) in best.items():
                row = self.costs[a][b]
                for letter, kind, extra in options:
                    if letter:
                        state, total, way = (b, kind), cost + extra + row[kind], (letter, path)
                    else:
                        state, total, way = (a, b), cost + extra, path
                    if state not in step or total < step[state][0]:
                        step[state] = (total, way)
            best = step
        path = min((cost + self.costs[a][b][0], i, path) for i, ((a, b), (cost, path)) in enumerate(best.items()))[2]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))
