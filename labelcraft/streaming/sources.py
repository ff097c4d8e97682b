"""How much of a folder a stream reads at once.

Each micro-batch costs a second or more for planning and for its log, however
little it holds.  Batches are therefore filled by size: many small files share
one, and the number of batches follows from the bytes that arrive, not from the
number of files they come in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, files_per_batch: int | None = None) -> DataStreamReader:
    """A stream reader that takes about ``BATCH_BYTES`` of new files at once, and
    one file at least; or ``files_per_batch`` files, when that is given."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
