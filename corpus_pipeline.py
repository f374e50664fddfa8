"""From raw documents to token ids: five stages, each written as Parquet and read by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import benchmark_leaks, near_duplicates, pieces, quality, site_lines
from tillsight.llm.queries import table, tokenizer_file
from tillsight.llm.workers import prepare_workers
from tillsight.session import work_path

#: Words that a task of the last stage remembers, in characters: few, as earlier stages have filled much of an executor.
REMEMBERED_CHARS = 1_200_000


def drop_bad_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    prepare_workers(spark)
    return quality.drop_bad_texts(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat across their source; ``n_chars`` is counted anew."""
    return site_lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare_workers(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no item of the ``benchmark`` table."""
    prepare_workers(spark)
    return benchmark_leaks.drop_leaks(docs, table(spark, folder, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as SentencePiece ids, with the text that the ids stand for."""
    prepare_workers(spark)
    return pieces.encode_decode(docs, tokenizer_file("piece_bpe_32k.model"), remembered_chars=REMEMBERED_CHARS)


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's result stays in the shared working folder."""
    docs, place = table(spark, folder, "documents"), f"corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_path(spark, place, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
