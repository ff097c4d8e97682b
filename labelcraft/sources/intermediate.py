"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from labelcraft.session import workspace_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back.

    Later steps then start from a plain scan with few partitions and known
    sizes, and nothing stays in memory. The folder lies under
    ``spark.checkpoint.dir`` and is never reused; it is released with that
    folder, like Spark's own checkpoints.
    """
    spark = df.sparkSession
    path = f"{workspace_root(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
