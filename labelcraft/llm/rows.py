"""Carrying whole input rows through joins, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelcraft.llm.storage import stored
from labelcraft.operators.joins import broadcast_if_small


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """All columns of ``df`` as one struct ``row``, beside the named ``keys``."""
    return df.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in keys.items()])


def unpacked(df: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The ``columns`` packed in ``row`` with some replaced; names that the
    input did not have are appended."""
    kept = [replaced.get(c, F.col("row").getField(c)).alias(c) for c in columns]
    return df.select(*kept, *[column.alias(name) for name, column in replaced.items() if name not in columns])


def without_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` less the rows that ``rejected(doc_id,
    digest)`` names by id and hash of the text."""
    rejected = broadcast_if_small(stored(rejected.select(F.col("doc_id").alias("id"), "digest").distinct())).alias("x")
    rows = packed(documents, id=F.col("doc_id"), digest=F.xxhash64("text")).alias("r")
    return unpacked(rows.join(rejected, F.expr("r.id <=> x.id and r.digest = x.digest"), "left_anti"), documents.columns)
