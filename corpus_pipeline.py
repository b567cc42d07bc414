"""From raw documents to packed training sequences, in five stages.

Every stage takes what its predecessor kept, as a table with the columns of
``documents``, and returns such a table; the last returns packed pieces.
Results are written as Parquet before the next stage reads them, so a stage
that fails can be run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packing, quality_classifier, quality_rules, repeated_text, simhash
from tessera.llm.queries import END_TOKEN
from tessera.session import materialize
from tessera.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current rule policy. A NULL text has no words and goes."""
    ledger = quality_rules.ledger(docs.select(F.struct("*").alias("_row"), F.col("text")))
    return ledger.where(quality_rules.passes("v1")).select("_row.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are probably good and not toxic, judged by a classifier trained on the labelled ones."""
    classifiers = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    read = ["text", *(name for name in quality_classifier.DESCRIBED_BY if name in docs.columns)]
    scored = quality_classifier.score(docs.select(F.struct("*").alias("_row"), *read), classifiers)
    return scored.where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with one id are one document, of which one row stays. A row without an
    id can't be told from others and stays.
    """
    groups = simhash.near_duplicates(docs.where("doc_id is not null"), shingle=3, distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that a document with a smaller id has too. Documents of which nothing is left stay, empty."""
    cut = F.udf(lambda text, spans: repeated_text.whole_characters(text, spans) if spans else text, "string")
    found = repeated_text.find_repeats(docs, found="_repeats").withColumn("text", cut("text", "_repeats"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks, END_TOKEN)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
