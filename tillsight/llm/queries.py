"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (alignment, benchmark_leaks, near_duplicates, neighbours, packing, passages, pieces, quality,
                            sim_hash, site_lines, toxicity, url_rules)
from tillsight.llm.workers import prepare_workers

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    prepare_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat across their source; ``n_chars`` is counted anew."""
    docs = site_lines.drop_boilerplate(table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules above."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    return quality.score_quality(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item, the passage and its edit distance."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these ids stand for."""
    return pieces.encode_decode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that an earlier document holds already, to be removed."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and which document of a class to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids packed into rows of 2,048, each document closed by an end token."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return packing.pack_tokens(table(spark, folder, "documents"), ranks, end_token=len(ranks.splitlines()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = docs.join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(known))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of documents within three bits of each other."""
    return sim_hash.near_duplicates_by_bits(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary overlap in every document.

    ``groups_sha256`` is the hash of the written token groups, empty for documents without tokens.
    """
    aligned = alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                     tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
