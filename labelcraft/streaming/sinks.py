"""Exactly-once micro-batch output.

Streaming jobs write each micro-batch into its own ``batch_id=<n>`` folder.
The checkpoint fixes which input rows belong to a batch id, so when a batch
is run again after a failure or restart it has the same rows.  An attempt
writes to a hidden folder of its own and takes its place in the table by one
rename: whatever an interrupted attempt left is never read, and a batch that
has its folder is complete and is skipped.  The table must lie in a store
that renames folders in one step, such as HDFS.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labelcraft.sources import files


def write_batch_once(spark: SparkSession, df: DataFrame, table: str, batch_id: int) -> bool:
    """Add one micro-batch to ``table`` unless it was already written.

    Returns True when rows were written by this call.
    """
    target = f"{table}/batch_id={batch_id}"
    if files.exists(spark, target):
        return False
    attempt = f"{table}/_attempts/{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not files.rename(spark, attempt, target):
        raise OSError(f"could not move {attempt} to {target}")
    return True


def last_batch(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest micro-batch in ``table``, or None before the first."""
    written = [int(n.split("=", 1)[1]) for n in files.list_names(spark, table) if n.startswith("batch_id=")]
    return f"{table}/batch_id={max(written)}" if written else None
