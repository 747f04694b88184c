"""Operators across documents against slow versions of themselves. All texts here are made up for the tests."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm.chat import format_preferences
from tillflow.llm.decontamination import drop_leaked, find_leaks
from tillflow.llm.licences import NOTICES, scan_licences
from tillflow.llm.line_dedup import dedup_lines
from tillflow.llm.sharding import assign_shards, best_fit
from tillflow.llm.similar_sets import allocate, similar_documents
from tillflow.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_lines(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 20 or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)) :] == long[i + 1 :]


def without_repeats(rows):
    """The texts after comparing every line with all earlier ones."""
    seen, kept = [], {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        lines = []
        for line in text.split("\n") if text is not None else []:
            if len(line) < 10 or not any(near_lines(line, s) for s in seen):
                lines.append(line)
            if len(line) >= 10:
                seen.append(line)
        kept[key] = None if text is None else "\n".join(lines)
    return kept


def test_line_dedup_agrees_with_a_comparison_of_all_lines(spark):
    draw = random.Random(3)
    lengths = (9, 12, 19, 20, 21, 31, 32, 33, 47, 48, 49, 64, 65, 100, 300, 2500)
    lines = ["".join(draw.choice("abcdé ") for _ in range(n)) for n in lengths]

    def edited(line):
        at, kind = draw.randrange(len(line) + 1), draw.random()
        return line[:at] + line[at + 1 :] if kind < 0.3 else line[:at] + draw.choice("xy") + line[at + (kind < 0.6) :]

    def varied(line):
        return draw.choice([line, edited(line), edited(edited(line))])

    rows = [(i, "\n".join(varied(line) for line in draw.sample(lines, 4))) for i in range(50)]
    rows += [(None, lines[5]), (100, None), (101, ""), (102, "\n\n")]
    frame = spark.createDataFrame([(k, t, "x", 7) for k, t in rows], "doc_id long, text string, line string, key int")
    found = dedup_lines(frame)
    assert found.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == without_repeats(rows)
    assert dedup_lines(frame.limit(0)).count() == 0


def components_of(texts):
    """Each text's smallest linked number, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def edited_copies(draw, n_words, copies, most):
    words = [f"w{draw.randrange(10**6)}" for _ in range(n_words)]
    for _ in range(copies):
        own = list(words)
        for _ in range(draw.randrange(most + 1)):
            own[draw.randrange(len(own))] = f"x{draw.randrange(10**6)}"
        yield " ".join(own)


def test_near_duplicates_agree_with_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    texts = [None, "", " \t", "one", "One", "one two", "a b c d e", "A B C D E", "a b c d e f"]
    for size in (5, 7, 9, 12, 20, 40, 70, 150):
        texts += edited_copies(draw, size, 12, 3)
    texts += edited_copies(draw, 146, 90, 12)  # a crowd around one text, with some too far from all
    texts += texts[-5:]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    found = {r["doc_id"]: r for r in similar_documents(frame).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert [found[i]["component_id"] for i in range(len(texts))] == components_of(texts)
    assert similar_documents(frame.limit(0)).count() == 0


def test_allocation_takes_the_steps_that_meet_the_fewest_sets():
    equal, near = np.array([90, 2, 0, 5]), np.array([1, 99, 3, 1])
    assert allocate(equal, near, 1).tolist() == [-1, 0, 0, -1]
    assert allocate(equal, near, 2).tolist() == [-1, 0, 1, -1]
    assert allocate(equal, near, 4).tolist() == [-1, 0, 1, 1]
    assert allocate(equal, near, 5) is None


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(200, 201), (201, 202), (202, 200)]
    links = [(b, a) if draw.random() < 0.5 else (a, b) for a, b in links] * 2
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in range(200, 203)}


def test_leaks_agree_with_a_comparison_of_all_items(spark):
    draw = random.Random(2)
    items = [" ".join(f"w{draw.randrange(400)}" for _ in range(n)) for n in (1, 4, 5, 6, 12, 30, 31, 33, 64)]
    texts = [None, "", items[0], items[1].upper()]
    for _ in range(60):
        words = " ".join(edited_copies(draw, 80, 1, 0)).split()
        part = draw.choice(items).split()
        for _ in range(draw.randrange(3)):
            part[draw.randrange(len(part))] = "x"
        at = draw.randrange(80)
        texts.append(" ".join(words[:at] + part + words[at:]))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    known = spark.createDataFrame([*enumerate(items), (None, None), (77, " ")], "item_id long, text string")
    expected = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            own = shingles(item)
            shared = len(own & shingles(text))
            if shared >= 0.8 * len(own):
                expected.add((i, j, len(own), shared))
    found = find_leaks(frame, known)
    assert {tuple(r)[:4] for r in found.collect()} == expected and len(expected) > 15
    clean = {r["doc_id"] for r in drop_leaked(frame, known).collect()}
    assert clean == set(range(len(texts))) - {e[0] for e in expected}
    assert find_leaks(frame, known.limit(0)).count() == find_leaks(frame.limit(0), known).count() == 0
    assert drop_leaked(frame, known.limit(0)).count() == len(texts)


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(4)
    for _ in range(30):
        sizes = sorted((draw.randrange(1, 120) for _ in range(60)), reverse=True)
        room, expected = [], []
        for size in sizes:
            fits = [(r, b) for b, r in enumerate(room) if r >= size]
            chosen = min(fits)[1] if fits else len(room)
            if not fits:
                room.append(max(100, size))
            room[chosen] -= size
            expected.append(chosen)
        assert best_fit(sizes, 100) == expected


def test_shards_are_level_and_hold_equal_texts_together(spark):
    draw = random.Random(6)
    texts = [None, "", "", None] + ["y" * draw.randrange(1, 400) for _ in range(300)] + ["é" * 90] * 200
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = assign_shards(frame, shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16 for r in rows)
    totals = Counter()
    for r in rows:
        totals[r["shard"]] += r["size"]
    assert max(totals.values()) < 1.05 * min(totals.values())
    for shard in totals:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    small = [r for r in rows if r["text"] and r["text"][0] == "y"]
    assert all(len({r["shard"] for r in small if r["text"] == t}) == 1 for t in {r["text"] for r in small})
    assert assign_shards(frame.limit(0), shards=4).count() == 0
    placed = {r["doc_id"]: (r["shard"], r["slot"]) for r in rows}
    lengths = assign_shards(frame, shards=4, kept={"n": F.length("text")})
    assert lengths.columns == ["doc_id", "n", "size", "shard", "slot"]
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in lengths.collect()} == placed


def test_equal_texts_that_fit_in_a_shard_are_never_parted(spark):
    texts = ["a" * 84] * 90 + ["b" * 84] * 60 + [f"{i:084}" for i in range(250)]  # 0.9 and 0.6 of a shard's share
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = assign_shards(frame, shards=4).collect()
    assert [len({r["shard"] for r in rows if r["text"][0] == letter}) for letter in "ab"] == [1, 1]
    assert max(Counter(r["shard"] for r in rows).values()) <= 105


TURN = "array<struct<role: string, text: string>>"


def test_preferences_share_their_first_turns(spark):
    ask, again = ("user", "hi"), ("user", "more")
    rows = [
        (0, [ask, ("assistant", "good"), again, ("assistant", "yes")], [ask, ("assistant", "good"), again, ("assistant", None)]),
        (1, [ask], [ask]),
        (2, None, [ask]),
        (3, [("system", "s"), ask], [ask]),
        (4, [ask, ("assistant", "one"), again, ("assistant", "two")], [ask]),
    ]
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, f"pair_id int, chosen {TURN}, rejected {TURN}")).collect()}
    whole = lambda turns: "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns or [])
    for pair, chosen, rejected in rows:
        row = found[pair]
        assert row["prompt"] + row["chosen"] == whole(chosen) and row["prompt"] + row["rejected"] == whole(rejected)
    assert [found[i]["prompt_turns"] for i in range(5)] == [3, 1, 0, 0, 1]
    learnt = [found[4]["chosen"][m["start"] : m["start"] + m["length"]] for m in found[4]["chosen_mask"]]
    assert learnt == ["one<|im_end|>\n", "two<|im_end|>\n"]
    assert found[3]["chosen_mask"] == []


def test_licences_come_from_notices_and_then_from_the_nearest_directory(spark):
    filler = "\n".join(f"some words of line {i} which are not about rights at all" for i in range(40))
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a.py", filler),
        ("src/own.py", f"{filler}\n# Licensed under the Apache License, Version 2.0.\n{filler}"),
        ("src/deep/x.py", None),
        ("lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/in/y.py", ""),
        ("lib/in/y.py", filler),
        ("library/z.py", "the License"),
        (None, filler),
    ]
    found = scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert Counter((r["path"], r["licence"], r["licence_dir"]) for r in found) == Counter(
        [
            ("LICENSE", "MIT", None),
            ("a.py", "MIT", ""),
            ("src/own.py", "Apache-2.0", None),
            ("src/deep/x.py", "MIT", ""),
            ("lib/COPYING", "GPL-3.0", None),
            ("lib/in/y.py", "GPL-3.0", "lib"),
            ("lib/in/y.py", "GPL-3.0", "lib"),
            ("library/z.py", "MIT", ""),
            (None, None, None),
        ]
    )


def test_licences_are_found_in_headers_wrapped_over_several_lines(spark):
    def header(text, width, mark="# "):
        return "\n".join(mark + line for line in textwrap.wrap(text, width))

    draw = random.Random(5)
    code = "\n".join(f"value_{draw.randrange(900)} = call_{draw.randrange(900)}(the, {i})" for i in range(3000))
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
        "later version."
    )
    bsd = NOTICES["BSD-3-Clause"][-1]
    rows = [
        ("gpl3.py", f"# Copyright (C) 2020 Some One\n#\n{header(gnu.format(3), 60)}\nimport os\n{code}", "GPL-3.0"),
        ("gpl2.c", f"/*\n{header(gnu.format(2), 50, ' * ')}\n */\n{code}", "GPL-2.0"),
        ("bsd/LICENSE", f"Copyright 2020 Some One\n\n{header(bsd, 70, '')}", "BSD-3-Clause"),
        ("bsd/in/x.py", code, "BSD-3-Clause"),
        ("two.py", f"{header(NOTICES['BSD-2-Clause'][0], 70)}\n{code}", "BSD-2-Clause"),
        ("mit.js", f"{header(NOTICES['MIT'][-1], 40, '// ')}\n{code}", "MIT"),
        ("none.py", code, None),
    ]
    found = scan_licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: licence for path, _, licence in rows}


@pytest.mark.parametrize("operator", [scan_licences, lambda f: format_preferences(f.select(F.lit(1).alias("pair_id"), F.lit(None).cast(TURN).alias("chosen"), F.lit(None).cast(TURN).alias("rejected")))])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], "path string, text string")).count() == 0


def test_a_text_of_a_hundred_thousand_equal_lines_keeps_one(spark):
    line = "the same line again"
    texts = spark.createDataFrame([(1, "\n".join([line] * 100_000 + ["end"])), (2, line)], "doc_id long, text string")
    assert sorted(tuple(r) for r in dedup_lines(texts).collect()) == [(1, f"{line}\nend"), (2, "")]
