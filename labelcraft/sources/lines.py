"""Line numbers for rows read from text-like files.

Spark file scans do not report line numbers.  Each file split (block) is
read by exactly one task, in order, so the rows of a block carry consecutive
``monotonically_increasing_id`` values.  A tiny aggregation gives each block
its first id and row count; a running sum over the blocks of a file gives
the block's line offset.  The table of blocks has one row per file split,
so Spark normally broadcasts it; with very many small files it may shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add ``__path``, ``file_name``, ``__block`` and ``__seq`` to a file scan.

    Must be applied directly to ``spark.read...`` output, before any filter,
    so that every physical record gets a position.
    """
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
    )


def number_lines(positioned: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based record number inside its file) to the output of
    :func:`with_file_position`, and drop the helper columns."""
    blocks = positioned.groupBy("__path", "__block").agg(
        F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("__path").alias("__opath"),
        F.col("__block").alias("__oblock"),
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    joined = positioned.join(
        offsets,
        (F.col("__path") == F.col("__opath")) & (F.col("__block") == F.col("__oblock")),
    )
    line_no = (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("int")
    return joined.withColumn("line_no", line_no).drop(
        "__path", "__block", "__seq", "__opath", "__oblock", "__first", "__offset"
    )
