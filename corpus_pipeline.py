"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the landed tables) and returns a DataFrame. It is written
as Parquet and read again as the next stage's documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import drop_leaked
from tillflow.llm.line_dedup import dedup_lines
from tillflow.llm.packing import pack_documents
from tillflow.llm.similar_sets import similar_documents
from tillflow.llm.toxicity import fit_toxicity, toxicity_score
from tillflow.operators.joins import bounded, materialized
from tillflow.session import configure
from tillflow.sources.tables import read_table

_WORD = r"[^\x20\x09-\x0D]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5, under a model of the labelled ones."""
    model = fit_toxicity(docs, read_table(configure(spark), sf_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines seen earlier; those that held nothing else go."""
    configure(spark)
    worded = F.coalesce(F.col("text").rlike(_WORD), F.lit(False))
    cleaned = dedup_lines(docs.withColumn("_was_worded", worded)).where(~F.col("_was_worded") | worded)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and one of repeated rows."""
    configure(spark)
    groups = materialized(similar_documents(docs))
    later = bounded(groups.where("component_id != doc_id").select("doc_id").distinct())
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = bounded(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read_table(configure(spark), sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048, with the place of every piece of every document."""
    configure(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in `sf_dir`."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
