"""Streaming scoring of headlines with the stored sarcasm model.

Headlines are read as a stream from Parquet files.  The model, vocabulary
and padding length are loaded once, when the query starts, from the stored
model version and never refitted; each micro-batch is tokenised, encoded
and scored, and the scores are appended exactly once to the output table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelcraft.functions.text import tokenize_words
from labelcraft.plans.headlines import KEY, load_scorer, score_with
from labelcraft.streaming.sinks import write_batch_once
from labelcraft.streaming.sources import file_stream

HEADLINE_TABLE_SCHEMA = (
    "line_id bigint, file_name string, line_no int, article_link string, headline string, is_sarcastic int"
)


def start_headline_scoring_stream(
    spark: SparkSession,
    source: str,
    model_version: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    stream = file_stream(spark, files_per_batch).schema(HEADLINE_TABLE_SCHEMA).parquet(source)
    scorer = load_scorer(spark, model_version)

    def score(batch, batch_id: int) -> None:
        rows = batch.where(F.col("headline").isNotNull()).select(KEY, tokenize_words("headline").alias("tokens"))
        write_batch_once(spark, score_with(scorer, rows, []), out, batch_id)

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_scores(spark: SparkSession, out: str):
    return spark.read.parquet(out).select(KEY, "probability", "prediction")
