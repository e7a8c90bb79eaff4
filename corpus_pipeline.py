"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. ``run`` writes every
stage's result as Parquet under the checkpoint folder and hands the stored
table to the next one, so that a failed run loses no more than one stage's work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.llm import language, lines, mixing, packing, simhash
from auditkit.session import job_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with at least half of their letters in scripts of known languages, mixed or not.

    Missing language labels are filled in. Null texts and texts without a
    letter go; without any labelled text, no language is known and all go.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language.identify(rows, language.train(docs))
    known = found.where((F.col("language.name") != language.UNKNOWN) & (F.col("language.known") >= 0.5))
    return known.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "language.name")).alias("doc")).select("doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that appear earlier in the corpus; null texts stay, and one of rows that repeat."""
    return lines.drop_repeated_lines(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints of three-word shingles, linked at three bits or fewer.

    Texts without words, null ones included, are copies of each other.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of smaller sources up to twice, so that no source dominates.

    Null sources form a source of their own, and a row that repeats counts each time.
    """
    return mixing.mix(docs, max_passes=2.0).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 1024 tokens; null and empty texts take one token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("line dedup", unrepeated_lines),
    ("near copies", one_of_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
