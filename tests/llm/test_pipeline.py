"""The corpus pipeline on a few documents made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(11)
    texts = {i: "\n".join(sentence(draw, 40) for _ in range(3)) for i in range(300)}
    labels = []
    for i in range(0, 200):
        if i % 4 == 0:
            words = texts[i].split(" ")
            words[draw.randrange(len(words))] = draw.choice(["moron", "idiot"])
            texts[i] = " ".join(words)
        labels.append((i, int(i % 4 == 0), 1))
    item = sentence(draw, 30)
    texts[300] = " ".join(texts[201].split()) + " added"  # a near copy in one line
    texts[301] = texts[202]  # an exact copy
    texts[302] = f"{sentence(draw, 60)} {item} {sentence(draw, 60)}"
    texts[303] = f"{sentence(draw, 50)}\n{texts[203].splitlines()[0]}"  # a line seen before
    texts[304], texts[305] = None, ""
    folder = tempfile.mkdtemp(prefix="tillflow-corpus-")
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[210]], COLUMNS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_drops_its_own_documents_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = set(range(306))
    gone = [set(range(0, 200, 4)), {301}, {300}, {302}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, gone, strict=False):
        after = stage(spark, docs, corpus)
        assert after.columns == docs.columns
        path = os.path.join(tempfile.mkdtemp(prefix="tillflow-stage-"), name)
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        left -= expected
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == left, name
    assert docs.count() == len(left)
    assert "\n" not in docs.where("doc_id = 303").first()["text"]
    packed = corpus_pipeline.run(spark, corpus)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left
