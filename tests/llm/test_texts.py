"""Operators on single texts against slow versions of themselves. All texts here are made up for the tests."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillflow.llm.deobfuscation import Restorer, lattice, trigram_counts
from tillflow.llm.packing import first_fit_decreasing, pack_documents
from tillflow.llm.repetition import little_repeated, measure_repetition
from tillflow.llm.shingles import shingle_sets
from tillflow.llm.token_counts import allocate_tokens, count_line_tokens
from tillflow.llm.toxicity import fit_toxicity, toxicity_score

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d", "A b c d e f", "é ß 漢字 \x85 x y z", "w " * 3000]


def odd_texts(seed, n=60, words=30):
    """Random texts over few words, so that much repeats, after the odd ones."""
    draw = random.Random(seed)
    vocabulary = ["a", "B", "b", "cé", "dd#", "$$", "<e>", "f|", "g"]
    joints = [" ", "  ", "\n", "\t", "\n\n", "\r\n"]
    made = ["".join(draw.choice(vocabulary) + draw.choice(joints) for _ in range(draw.randrange(words))) for _ in range(n)]
    return ODD_TEXTS + made


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_shingle_sets_agree_with_tuples_of_words():
    texts = odd_texts(1, words=9)
    found = list(shingle_sets(pa.array(texts)))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    assert [len(f) for f in found] == [len(s) for s in sets]
    for i in range(len(sets)):
        for j in range(i):
            assert len(np.intersect1d(found[i], found[j])) == len(sets[i] & sets[j])


def slow_repetition(text, least):
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    again = set()
    for i in range(n - 2):
        if any(words[j : j + 3] == words[i : i + 3] for j in range(n - 2) if j != i):
            again |= {i, i + 1, i + 2}
    longest, covered = 0, set()
    for i in range(n):
        for j in range(i):
            k = 0
            while i + k < n and words[i + k] == words[j + k]:
                k += 1
            if k >= least:
                longest = max(longest, k)
                covered |= {*range(i, i + k), *range(j, j + k)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return (n, sum(map(len, words)), symbols, repeated, len(again), len(covered), longest)


def test_repetition_agrees_with_a_comparison_of_all_places(spark):
    texts = odd_texts(2)
    texts[7] = "w " * 60
    rows = measure_repetition(documents(spark, texts), least=4).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert tuple(row)[1:8] == slow_repetition(text, 4), text
        assert sum(p["words"] for p in row["passages"]) == row["n_passage_words"]


def test_a_long_repeated_passage_fails_and_a_short_line_does_not(spark):
    draw = random.Random(5)
    words = [f"w{draw.random()}" for _ in range(900)]
    passage = " ".join(words[:60])
    texts = [" ".join(words), f"{passage} {' '.join(words)}", "\n".join([" ".join(words[:9]), *words, " ".join(words[:9])])]
    report = measure_repetition(documents(spark, texts)).select("doc_id", little_repeated().alias("kept"))
    assert [r["kept"] for r in report.orderBy("doc_id").collect()] == [True, False, True]


def test_first_fit_decreasing_agrees_with_a_scan_of_all_bins():
    draw = random.Random(3)
    for _ in range(30):
        sizes = np.array([draw.randrange(1, 65) for _ in range(draw.randrange(1, 80))])
        bins, offsets = first_fit_decreasing(sizes, 64)
        room = []
        for i in np.argsort(-sizes, kind="stable"):
            fit = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
            if fit == len(room):
                room.append(64)
            assert (bins[i], offsets[i]) == (fit, 64 - room[fit])
            room[fit] -= sizes[i]


def test_packed_pieces_give_every_document_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(4), "It's 12 o'clock <|endoftext|> now", "ä b ̈c İI"]
    pieces = pack_documents(documents(spark, texts), path, end_id=1, length=16).collect()
    tokenizer = Tokenizer.from_file(path)
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_document[i], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert all(p["doc_tokens"] == len(ids) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= 16
    assert pack_documents(documents(spark, []), path, end_id=1).count() == 0


def test_tokens_across_a_boundary_go_to_the_section_with_most_of_them():
    # tokens cover bytes 0-3, 3-7 and 7-9; sections end at 4, 5 and 9
    assert allocate_tokens(np.array([3, 7, 9]), np.array([4, 5, 9])).tolist() == [1, 0, 2]
    # equal parts: the earliest section
    assert allocate_tokens(np.array([4]), np.array([2, 4])).tolist() == [1, 0]


def test_line_tokens_add_up_and_lines_tile_the_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts(6)
    rows = count_line_tokens(documents(spark, texts), ranks).orderBy("doc_id", "line").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert "".join(text[r["start"] : r["end"]] for r in own) == (text or "") if text else not own
        assert all("\n" not in text[r["start"] : r["end"] - 1] for r in own)
        if own:
            tokens = len(whole.encode(text, add_special_tokens=False).ids)
            assert sum(r["n_tokens"] for r in own) == own[0]["doc_tokens"] == tokens


PLAIN = "the river runs to the sea and the boat is on the river with a small red sail in the wind"
INSULTS = ["idiot", "moron", "stupid"]


def insulted(draw, disguise=lambda w: w):
    words = PLAIN.split()
    draw.shuffle(words)
    words.insert(draw.randrange(len(words)), disguise(draw.choice(INSULTS)))
    return " ".join(words)


def test_disguised_words_are_restored(spark):
    corpus = [insulted(random.Random(i)) for i in range(300)] + [None, ""]
    counts = trigram_counts(documents(spark, corpus))
    plain = trigram_counts(documents(spark, ["ab", None]))
    assert plain.sum() == 2 and plain.max() == 1  # " ab" and "ab "
    restorer = Restorer(counts)
    for written in ["idiot", "1diot", "idi0t", "id.i.ot", "idiooot", "iddiot", "*idiot*", "idiot!"]:
        assert restorer.word(written) == "idiot", written
    assert restorer.word("2024") == "2024"
    assert all(restorer.word(word) == word for word in PLAIN.split())
    assert restorer.spaced_words("the m o r o n and a boat") == ["moron"]
    assert restorer.spaced_words("the m o r 0 n and 1 d ! o t") == ["moron", "idiot"]
    assert restorer.one_word("id", "iot!") == "idiot" and not restorer.one_word("in", "the")


def test_the_search_finds_the_cheapest_reading():
    draw = random.Random(4)
    restorer = Restorer(np.array([draw.randrange(60) ** 2 for _ in range(28**3)]))

    def cost(reading):
        classes = [0, 0, *(kind for letter, kind, _ in reading if letter), 0]
        runs = zip(classes, classes[1:], classes[2:], strict=False)
        return sum(extra for *_, extra in reading) + sum(restorer.costs[a][b][c] for a, b, c in runs)

    for _ in range(300):
        written = "".join(draw.choice("aabo01$! ") for _ in range(draw.randrange(1, 7)))
        readings = list(itertools.product(*lattice(written)))
        least = min(map(cost, readings))
        cheapest = {"".join(letter for letter, *_ in r) for r in readings if cost(r) < least + 1e-9}
        assert restorer.decode(written) in cheapest, written
        letters = "".join(draw.choice("abcé") for _ in range(draw.randrange(1, 9)))
        assert restorer.word(letters) == restorer.decode(letters)
        first, second = "abcabc"[: draw.randrange(1, 5)], "dedede"[: draw.randrange(1, 5)]
        assert (restorer.one_word(first, second) or f"{first} {second}") == restorer.decode(f"{first} {second}")


def test_disguised_insults_score_as_toxic_in_texts_never_seen(spark):
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        toxic = i % 3 == 0
        words = PLAIN.split()
        draw.shuffle(words)
        texts.append(insulted(draw) if toxic else " ".join(words))
        labels.append((i, int(toxic)))
    known = documents(spark, texts)
    model = fit_toxicity(known, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"), "doc_id", "text", "toxic")
    disguises = [lambda w: w.replace("o", "0"), lambda w: " ".join(w), lambda w: w[0] + w[1] * 4 + w[2:], lambda w: f"{w[:2]} {w[2:]}"]
    new = [PLAIN, "", None, *(insulted(draw, d) for d in disguises)]
    scores = [r[1] for r in documents(spark, new).select("doc_id", toxicity_score("text", model)).orderBy("doc_id").collect()]
    assert all(0 <= s < 0.5 for s in scores[:3]) and all(0.5 <= s <= 1 for s in scores[3:]), scores
    nothing = fit_toxicity(known, spark.createDataFrame([], "doc_id long, toxic int"), "doc_id", "text", "toxic")
    assert known.select(toxicity_score("text", nothing).alias("s")).where("s > 0.01").count() == 0


@pytest.mark.parametrize("text", ["x" * 50_000, " ".join(["word"] * 30_000)])
def test_very_long_texts(spark, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    row = documents(spark, [text])
    assert measure_repetition(row).first()["word_chars"] == len(text.replace(" ", ""))
    pieces = pack_documents(row, path, end_id=1).collect()
    whole = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
    assert zlib.crc32(b"".join(p["ids"] for p in sorted(pieces, key=lambda p: p["start"]))) == zlib.crc32(whole)
