"""Incremental ingest of credit CSV files as they land in a folder.

Each new file is read once (the file source remembers the paths it has
seen, so a file arriving again under the same name is not re-read), its
lines are numbered and typed with the same rules as the batch ingest, and
well-formed rows are appended to the typed table; malformed lines go to a
quarantine table.  Progress lives in the checkpoint, so a stopped or failed
query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labelcraft.sources.csv import CREDIT_SCHEMA, parse_delimited
from labelcraft.sources.lines import number_lines
from labelcraft.streaming.sinks import write_batch_once
from labelcraft.streaming.sources import file_stream


# A file name is remembered this long after newer files came; Spark's own default is a week.
REMEMBERED = "36500d"


def start_credit_csv_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    schema: StructType = CREDIT_SCHEMA,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops by itself once
    every file present at start has been processed."""
    lines = (
        file_stream(spark, files_per_batch)
        .format("text")
        .option("maxFileAge", REMEMBERED)
        .load(landing)
        .select(
            "value",
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("__block"),
        )
    )

    def ingest(batch, batch_id: int) -> None:
        positioned = batch.withColumn("__seq", F.monotonically_increasing_id())
        parsed = parse_delimited(number_lines(positioned), schema).persist()
        try:
            rows = parsed.where(F.col("__kind") == "row").select("file_name", "line_no", *schema.names)
            write_batch_once(spark, rows, table, batch_id)
            bad = parsed.where(F.col("__kind") == "malformed").select(
                "file_name", "line_no", F.col("value").alias("raw_line")
            )
            write_batch_once(spark, bad, quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_ingested(spark: SparkSession, table: str, schema: StructType = CREDIT_SCHEMA):
    """The typed rows written so far, keyed by file name and line number."""
    return spark.read.parquet(table).select("file_name", "line_no", *schema.names)
