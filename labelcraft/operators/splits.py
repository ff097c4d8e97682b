"""Reproducible splits: by key hash, into folds, and by position.

Hash splits depend only on the key and a seed, never on partitioning, file
order or the run, so repeated rows always land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelcraft.functions.text import col_

SPLIT_SEED = 5043
# Salt for cross-validation folds; differs from the split seed so folds are
# independent of the train/test split.
FOLD_SEED = "folds-1729"


def key_hash(key: Column | str, seed: int | str) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') read as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_train(key: Column | str, seed: int = SPLIT_SEED, train_share: float = 0.7) -> Column:
    """True when the key's hash falls in the first ``train_share`` of 10,000
    buckets."""
    return (key_hash(key, seed) % 10000) < int(round(train_share * 10000))


def split_random(df: DataFrame, key: str, train_share: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the seeded key hash."""
    return df.withColumn(
        "split", F.when(is_train(key, seed, train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def fold_of(key: Column | str, folds: int = 5, seed: str = FOLD_SEED) -> Column:
    """Fold number in ``0 .. folds-1`` from a salted key hash."""
    return (key_hash(key, seed) % folds).cast("int")


def assign_folds(df: DataFrame, key: str, folds: int = 5, seed: str = FOLD_SEED) -> DataFrame:
    return df.withColumn("fold", fold_of(key, folds, seed))


def position_cutoff(df: DataFrame, order_by: Sequence[str], n: int):
    """The ordering key of the ``n``-th row, or None when there are fewer rows.

    A bounded top-``n`` (``TakeOrderedAndProject``) rather than a global sort;
    only one row comes back to the driver.
    """
    if n <= 0:
        return None
    key = F.struct(*[F.col(c) for c in order_by])
    top = df.select(key.alias("k")).orderBy("k").limit(n)
    row = top.agg(F.count(F.lit(1)).alias("rows"), F.max("k").alias("last")).first()
    if row["rows"] < n:
        return None
    return tuple(row["last"])


def split_by_position(df: DataFrame, order_by: Sequence[str], n_train: int) -> DataFrame:
    """Add ``split``: 'train' for the first ``n_train`` rows in ``order_by``
    order, 'validation' for the rest.  ``order_by`` must identify rows
    uniquely; with fewer rows than ``n_train`` validation is empty."""
    cutoff = position_cutoff(df, order_by, n_train)
    if cutoff is None:
        return df.withColumn("split", F.lit("train"))
    key = F.struct(*[F.col(c) for c in order_by])
    limit = F.struct(
        *[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order_by, cutoff)]
    )
    return df.withColumn("split", F.when(key <= limit, F.lit("train")).otherwise(F.lit("validation")))
