"""Prepare ``documents`` for model training, from quality rules to packed sequences.

Each stage reads what the one before kept and returns the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.benchmark_overlap import benchmark_words
from labelcraft.llm.line_duplicates import without_repeated_lines
from labelcraft.llm.near_duplicates import near_duplicate_components
from labelcraft.llm.packing import pack_documents
from labelcraft.llm.quality import rated_documents
from labelcraft.llm.rows import without_rejected
from labelcraft.llm.storage import stored
from labelcraft.operators.joins import broadcast_if_small
from labelcraft.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return without_rejected(docs, rated_documents(docs).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them, and documents that have no others."""
    kept = without_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    kept = kept.select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = stored(near_duplicate_components(docs).where("not kept").select("doc_id").distinct())
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold passages of ``benchmark``."""
    return without_rejected(docs, benchmark_words(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
