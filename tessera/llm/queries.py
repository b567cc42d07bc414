"""The corpus operators applied to a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and returns one row
per document, page, piece or vector of the whole table, or a report on all of it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_pairs, filter_audit, host_reputation, language_id, main_text, nearest_neighbours, packing,
                         quality_classifier, quality_rules, repeated_text, simhash, vector_codes)
from tessera.llm.vectors import usable
from tessera.session import materialize
from tessera.sources.tables import read_table

#: Addresses that are allowed or blocked whatever their host's reputation.
URL_RULES = {
    "com/": host_reputation.ALLOW,
    "example.com/en/": host_reputation.BLOCK,
    "www.example.com/en/": host_reputation.ALLOW,
    "net/es/": host_reputation.BLOCK,
    "net/fr/": host_reputation.BLOCK,
}
END_TOKEN = 1


def _sha256(column: Column) -> Column:
    return F.sha2(column, 256)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which quality rules each document fails, what they measured, and whether the current policy keeps it.

    ``kept_without`` names the single rule without which the policy would keep a document that it drops.
    """
    found = quality_rules.ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed",
                        quality_rules.only_obstacle("v1").alias("kept_without"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def tokenize_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the bytes that they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(read_table(spark, tables, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint, and the smallest document among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or by its host's reputation.

    A page is published under the number of its document. Where that document
    is labelled, the page was bad if it is of low quality or toxic.
    """
    pages, labels = read_table(spark, tables, "pages"), read_table(spark, tables, "labels")
    document = F.regexp_extract(host_reputation.path_of(F.col("url")), r"/(\d{1,18})\b", 1)
    published = pages.select(host_reputation.host_of(F.col("url")).alias("host"),
                             F.nullif(document, F.lit("")).cast("long").alias("doc_id"))
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    outcomes = published.join(labels, "doc_id").select("host", bad.alias("bad"))
    return host_reputation.judge(pages, outcomes, URL_RULES)


def pack_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack(read_table(spark, tables, "documents"), ranks, END_TOKEN)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def classify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is good and how likely toxic, learned from the labelled ones, and whether to keep it."""
    documents = read_table(spark, tables, "documents")
    classifiers = quality_classifier.train(documents, read_table(spark, tables, "labels"))
    return quality_classifier.score(documents, classifiers).select("doc_id", "quality_score", "toxic_score", "kept")


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known one."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = language_id.learn(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def remove_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document an earlier one has too, and the digest of what is left."""
    found = repeated_text.find_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.udf(lambda text, spans: repeated_text.without_spans((text or "").encode(), spans), "binary")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), _sha256(kept("text", "repeats")).alias("kept_sha256"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each language's documents, alone and after the others, in every order.

    A: under 100 words; B: under 80% of the words are distinct; C: over 10% of
    the characters are capitals A-Z; D: holds a symbol; E: an earlier document
    has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables, "documents").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda word: word != "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    judged = documents.withColumn("words", words).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * capitals > 10 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"))
    first = documents.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(first, ["doc_id", "digest"], "left").withColumn("E", F.col("first").isNull()).join(labels, "doc_id", "left")
    return filter_audit.audit(marked, "part", "ABCDE", ["good", "toxic"]).withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by cosine."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def encode_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector as 16 numbers of codebook entries, what that loses, and what it loses over all vectors of its label."""
    vectors = usable(read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label"))
    books = vector_codes.fit(vectors)
    coded = materialize(vector_codes.encode(vectors, books), "vector-codes")
    lost = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (coded.join(lost, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
