"""From raw documents to packed training sequences.

``run`` applies the stages one after the other. Each stage's result is written to the shared
folder and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.language_id import UNDETERMINED, identify, train
from courtvalue.llm.line_dedup import repeated_lines, without_lines
from courtvalue.llm.near_dedup import near_duplicates
from courtvalue.llm.packing import pack_documents
from courtvalue.llm.passage_dedup import repeated_passages, without_passages
from courtvalue.session import new_run_dir

#: A document goes if no language reaches this mean probability.
LEAST_SCORE = 0.3

#: Documents that share at least this percentage of their word shingles are near-duplicates.
NEAR = 80


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters and those in no language that the labelled ones teach."""
    found = identify(docs, train(docs)).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; the first stays. Documents that lose all their words go."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    mark = f"{max(docs.columns, key=len)}_had_words"  # longer than any column's name
    cut = without_lines(docs.withColumn(mark, has_words), repeated_lines(docs))
    return cut.where(~F.col(mark) | has_words).drop(mark)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs, NEAR).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has too."""
    return without_passages(docs, repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language ID", keep_identified),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage deduplication", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
