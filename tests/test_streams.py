"""How streams divide their input into batches and tasks."""

from __future__ import annotations

import datetime as dt

from labelcraft.sources import files
from labelcraft.streaming.model_health import SCORE_SCHEMA, read_model_health, start_model_health_stream


def _scores(spark, folder: str, rows: int, parts: int) -> None:
    # Scores made up for the test.
    when = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    made_up = [(i, f"m{i % 3}", "saved", 1, "test", i, 1.0, 0.9, when) for i in range(rows)]
    spark.createDataFrame(made_up, SCORE_SCHEMA).repartition(parts).write.parquet(folder)


def test_small_files_share_a_batch(spark, tmp_path):
    source, table = f"{tmp_path}/in", f"{tmp_path}/report"
    _scores(spark, source, 30, 6)
    assert len([n for n in files.list_names(spark, source) if n.startswith("part-")]) == 6
    start_model_health_stream(spark, source, table, f"{tmp_path}/all").awaitTermination()
    assert [n for n in files.list_names(spark, table) if n.startswith("batch_id=")] == ["batch_id=0"]
    assert sorted(r["scores"] for r in read_model_health(spark, table).collect()) == [10, 10, 10]
    start_model_health_stream(spark, source, f"{table}_2", f"{tmp_path}/two", files_per_batch=2).awaitTermination()
    assert len([n for n in files.list_names(spark, f"{table}_2") if n.startswith("batch_id=")]) == 3


def test_weekly_totals_are_not_kept_by_one_task(spark, tmp_path):
    source, table = f"{tmp_path}/in", f"{tmp_path}/report"
    _scores(spark, source, 30, 1)
    query = start_model_health_stream(spark, source, table, f"{tmp_path}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = {tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds if tracker.getStageInfo(s)}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks
    assert len([n for n in files.list_names(spark, f"{table}/batch_id=0") if n.startswith("part-")]) == 1
