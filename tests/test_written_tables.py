"""Tables that are replaced as a whole and batches that are written once."""

from __future__ import annotations

import pytest
from labelcraft.streaming.sinks import write_batch_once


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_a_batch_cut_off_while_writing_is_read_once_after_its_replay(spark, tmp_path):
    table = str(tmp_path / "table")
    # What an interrupted attempt leaves: part files that never took their place.
    spark.range(4).write.parquet(f"{table}/_attempts/0-interrupted")
    assert write_batch_once(spark, spark.range(4), table, 0)
    assert not write_batch_once(spark, spark.range(4), table, 0)
    assert write_batch_once(spark, spark.range(4, 6), table, 1)
    assert _ids(spark.read.parquet(table)) == [0, 1, 2, 3, 4, 5]
