"""A weekly report on stored models, kept current while their scores arrive.

Scores are read as a stream from Parquet files.  Spark keeps the running
totals of each model, role and week in the query's state; there is no
watermark, so a late score still counts in its week.  The state grows with the
number of weeks and models, not with the scores.  Each micro-batch stores the
whole report, which is small, in a folder of its own, and readers take the
newest: they never see a half-written report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelcraft.plans.scores import weekly_health
from labelcraft.streaming.sinks import last_batch, write_batch_once
from labelcraft.streaming.sources import file_stream

SCORE_SCHEMA = (
    "prediction_id bigint, model_name string, role string, model_version int, dataset string, "
    "record_id bigint, label double, probability double, scored_at timestamp"
)
REPORT_SCHEMA = "model_name string, role string, week date, scores bigint, missing bigint, positive_share double, accuracy double"


def start_model_health_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    scores = file_stream(spark, files_per_batch).schema(SCORE_SCHEMA).parquet(source)

    def publish(report: DataFrame, batch_id: int) -> None:
        # Only finished rows are brought together: with coalesce, one task would hold the totals of all partitions at once.
        write_batch_once(spark, report.repartition(1), table, batch_id)

    writer = weekly_health(scores).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_model_health(spark: SparkSession, table: str) -> DataFrame:
    """The newest report; empty before the first score arrived."""
    newest = last_batch(spark, table)
    return spark.read.schema(REPORT_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], REPORT_SCHEMA)
