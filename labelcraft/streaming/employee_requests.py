"""Streaming append of add-employee requests.

Requests are read as a stream from Parquet files in a folder.  Each body is
validated as in the batch ingest; valid records are appended to the store
exactly once (late requests included: nothing is dropped for lateness, and
retried bodies are separate requests), bad bodies go to a quarantine table
with the reason.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelcraft.plans.employees import FIELDS, parse_requests
from labelcraft.streaming.sinks import write_batch_once
from labelcraft.streaming.sources import file_stream

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def start_employee_request_stream(
    spark: SparkSession,
    source: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    requests = file_stream(spark, files_per_batch).schema(REQUEST_SCHEMA).parquet(source)

    def append(batch, batch_id: int) -> None:
        parsed = parse_requests(batch).persist()
        try:
            valid = parsed.where(F.col("valid")).select("request_id", "received_at", *FIELDS)
            write_batch_once(spark, valid, store, batch_id)
            bad = parsed.where(~F.col("valid")).select("request_id", "received_at", "body", "reason")
            write_batch_once(spark, bad, quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = requests.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_store(spark: SparkSession, store: str):
    return spark.read.parquet(store).select("request_id", "received_at", *FIELDS)
