"""Page text, phrases and manifests against slow versions of themselves. All pages and texts here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.llm import phrases as phrase_counts
from tillflow.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest
from tillflow.llm.page_text import extract_pages, main_text
from tillflow.llm.phrases import PhraseTrie, mine_phrases

STORY = "Rain fell all night, and wind blew. People stayed at home, as they were told."

PAGES = {
    "semantic elements": (
        f"""<header><h1>The Daily</h1><nav><a href=/>Home</a></nav></header><div class="cookie-notice">We use cookies, to serve you.</div>
        <main><article><header><h1>Storm</h1></header><p>{STORY}<p>Short.<aside>Read also: another story, here.</aside>
        <form><label>Mail</label><input></form></article><section class="comments"><article><p>{STORY} {STORY}</p></article></section></main>
        <footer>Imprint, and more.</footer>""",
        ["Storm", STORY, "Short."],
    ),
    "names of classes only": (
        f"""<body class="has-sidebar"><div id="header"><p>Our slogan, here.</p></div><div class="main-menu"><ul><li><a href=x>Home</a></ul></div>
        <div class="with-sidebar"><div class="content"><h2>Storm</h2><p>{STORY}</p><ul><li>one<li>two</ul><p>{STORY}</p></div>
        <div class="sidebar"><p>{STORY}</p></div></div><div class='ad'>{STORY}</div></body>""",
        ["Storm", STORY, "one", "two", STORY],
    ),
    "no names at all": (
        f"""<div><div><a href=1>Home</a> <a href=2>World</a></div><div><p>{STORY}</p><p>{STORY}</p><p>Short.</p></div></div>""",
        [STORY, STORY, "Short."],
    ),
    "references and white space": ("<p>caf&eacute;&nbsp;&lt;b&gt;\n\t a < b<br>c &amp;amp; &#228;</p>", ["café <b> a < b c &amp; ä"]),
    "scripts, styles and comments": ("<script>x = '<p>no</p>'</script><style>p{}</style><!-- <p>no --><p>Yes.", ["Yes."]),
    "cut off": (f"<article><h1>Storm</h1><p><b>{STORY}<br><p>{STORY}</p><p>Peop", ["Storm", STORY, STORY, "Peop"]),
    "links alone": ("<ul><li><a href=x>only</a></li></ul>", []),
    "no markup": ("plain text", ["plain text"]),
    "never closed": ("<div>" * 20_000 + STORY, [STORY]),
    "very long": ("<article>" + f"<p>{STORY}</p>" * 5_000, [STORY] * 5_000),
}


@pytest.mark.parametrize("name", PAGES)
def test_the_article_of_a_page_is_found(name):
    html, blocks = PAGES[name]
    assert main_text(html) == "\n\n".join(blocks)


def test_pages_keep_null_empty_and_repeated_rows(spark):
    rows = [(1, "a", None, "x"), (2, "b", "", "x"), (3, None, "<p>Été.</p>", None), (3, None, "<p>Été.</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(tuple(r) for r in extract_pages(pages).fillna("-").collect())
    assert found == [(1, "a", "", 0), (2, "b", "", 0), (3, "-", "Été.", 4), (3, "-", "Été.", 4)]
    assert extract_pages(pages.limit(0)).count() == 0


def slow_phrases(rows, least, longest, best):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {other} " and b >= a for other, b in frequent.items() if other != phrase):
                continue
            words = phrase.split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), phrase, *cuts[k]))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("held", [800_000, 50])
def test_phrases_agree_with_counts_of_all_phrases(spark, monkeypatch, held):
    monkeypatch.setattr(phrase_counts, "HELD", held)
    draw = random.Random(5)
    words = ["a", "A", "b", "cé", "d", "e\x85f", "g", "漢字"]
    joints = [" "] * 6 + ["  ", "\t", ", ", ".", "\n", "\r\n"]
    texts = ["".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randrange(60))) for _ in range(200)]
    rows = [(draw.choice(["en", "en", "fr", None]), t) for t in texts]
    rows += [("en", None), ("fr", ""), ("xx", "..."), ("en", "a b " * 5_000)] + [("und", "same words again")] * 8
    table = spark.createDataFrame([(*r, "n") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = mine_phrases(table, least=6, longest=4, best=40)
    assert sorted(tuple(r) for r in found.collect()) == slow_phrases(rows, 6, 4, 40)
    assert mine_phrases(table.limit(0)).count() == 0


def test_full_containers_burst_and_are_handed_over_whole(monkeypatch):
    monkeypatch.setattr(phrase_counts, "BURST", 5)
    draw, trie, counts = random.Random(2), PhraseTrie(), Counter()
    for _ in range(300):
        phrase = " ".join(draw.choice(["a", "ab", "abc", "b"]) for _ in range(draw.randrange(1, 4)))
        counts[phrase] += 2
        trie.add([phrase], [2])
    assert trie.size == len(counts)
    spilled = [*trie.spill(20), *trie.spill(0)]
    assert trie.size == 0 and all(run == sorted(run) for run, _ in spilled)
    assert dict(pair for run in spilled for pair in zip(*run)) == counts and sum(len(r) for r, _ in spilled) == len(counts)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(nodes):
    """(digest, leaves) of the last node, and the sibling digests of every leaf, of (digest, leaves) nodes."""
    proofs = defaultdict(str)
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for digest, leaves in run:
                for leaf in leaves:
                    proofs[leaf] += "".join(d for d, _ in run if d != digest)
        nodes = [(sha("".join(d for d, _ in run)), [x for _, leaves in run for x in leaves]) for run in runs]
    return nodes[0], proofs


def test_proofs_agree_with_a_tree_built_in_memory(spark):
    rows = [(i, "big", f"text {i}") for i in range(0, 700, 1)] + [(i, f"lang {i % 9}", "é" * i) for i in range(700, 760)]
    rows += [(1000, None, None), (1001, "", ""), (1002, "lone", "x" * 300_000), (None, "null key", "a"), (None, "null key", "b")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string").repartition(5)
    proofs = merkle_proofs(table, ["doc_id", "text"], kept={"other": row_digest(F.col("doc_id"), F.upper("text"))})
    leaf = {r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2]))) for r in rows}
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf[r])):
        trees[row[1]].append((leaf[row], [row]))
    tops, below = [], {}
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        top, siblings = slow_tree(trees[lang])
        tops.append(top)
        below |= {row: (top[0], siblings[row]) for row in top[1]}
    (root, _), above = slow_tree(tops)
    wanted = {leaf[r]: (below[r][0], root, sha(below[r][1] + above[r]), root) for r in rows}
    folded = folded_root(F.col("leaf"), F.col("proof"))
    found = proofs.select("leaf", "subroot", "root", proof_digest(F.col("proof")), folded).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == wanted and len(found) == len(rows)
    caught = proofs.where(folded_root(F.col("other"), F.col("proof")) != F.col("root"))
    assert caught.count() == sum(r[2] is not None and r[2] != r[2].upper() for r in rows)


def test_manifests_of_repeated_rows_and_of_none(spark):
    row = (1, "en", "again")
    table = spark.createDataFrame([row] * 3, "doc_id long, lang string, text string")
    found = merkle_proofs(table, ["doc_id", "text"]).collect()
    leaf = sha("1:15:again")
    assert [(r["leaf"], r["root"]) for r in found] == [(leaf, sha(leaf * 3))] * 3
    assert merkle_proofs(table.limit(0), ["doc_id", "text"]).count() == 0
