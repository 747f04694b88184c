"""The corpus jobs over a folder of landed tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_leaks
from tillflow.llm.line_dedup import dedup_lines
from tillflow.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest
from tillflow.llm.packing import pack_documents
from tillflow.llm.page_text import extract_pages
from tillflow.llm.phrases import mine_phrases
from tillflow.llm.repetition import little_repeated, measure_repetition
from tillflow.llm.sharding import assign_shards
from tillflow.llm.similar_sets import similar_documents
from tillflow.llm.token_counts import count_line_tokens
from tillflow.llm.toxicity import fit_toxicity, toxicity_score
from tillflow.session import configure
from tillflow.sources.tables import read_table


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in 40 shards of near-equal bytes, with equal texts together."""
    checksum = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.encode(F.lit(""), "UTF-8")))
    placed = assign_shards(read_table(configure(spark), root, "documents"), shards=40, kept={"text_crc32": checksum})
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of the item's shingles found."""
    configure(spark)
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def held_out(key: str = "doc_id"):
    """Whether a document belongs to the fifth that no label is learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; `held_out` marks those whose labels the model never saw."""
    documents = read_table(configure(spark), root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out())
    model = fit_toxicity(documents, labels, "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are long enough and repeat little, with the counts behind the verdict."""
    report = measure_repetition(read_table(configure(spark), root, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & little_repeated()).alias("kept"),
        "n_passage_words",
        "longest_repeat",
        "passages",
    )


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    `tokenizers` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    file = _tokenizer_file("word_bpe_49k.json", tokenizers)
    packed = pack_documents(read_table(configure(spark), root, "documents"), file, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every line of every document, counted on one encoding of the whole text."""
    file = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return count_line_tokens(read_table(configure(spark), root, "documents"), file)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or but for one character."""
    return dedup_lines(read_table(configure(spark), root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id that links of 80 % equal shingles connect it to."""
    return similar_documents(read_table(configure(spark), root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    return extract_pages(read_table(configure(spark), root, "pages"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases of two to five words that keep together most, among those found 100 times."""
    return mine_phrases(read_table(configure(spark), root, "documents"))


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def checked_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of the documents, tried on copies of them of which a third came lower-cased.

    `folded_root` is the root that the received copy and the original proof lead to, `verified` whether
    it is the dataset's, so exactly the copies that differ are found out.
    """
    documents = read_table(configure(spark), root, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = row_digest(
        *[F.when(damaged, lowered).otherwise(F.col(c)) if c == "text" else F.col(c) for c in MANIFEST_COLUMNS]
    )
    proofs = merkle_proofs(documents, MANIFEST_COLUMNS, kept={"received": received})
    folded = proofs.withColumn("folded_root", folded_root(F.col("received"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
