"""Labelled texts judged by models that never saw them, and the weekly model report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from labelcraft.operators.metrics import exact_auc
from labelcraft.plans import headlines
from labelcraft.session import LAST_REPORTS
from labelcraft.streaming.model_health import SCORE_SCHEMA, read_model_health, start_model_health_stream


def test_site_of_a_link(spark):
    links = {"https://WWW.a.example/x//y": "www.a.example", "//b.example": "b.example", "http:///x": "", "c.example/x": None, None: None}
    got = spark.createDataFrame([(k,) for k in links], "link string").select("link", headlines.site_of("link").alias("site")).collect()
    assert {r["link"]: r["site"] for r in got} == links


def test_headlines_of_unseen_sites(spark, sf001):
    scored = headlines.sarcasm_unseen_sites(spark, sf001)
    wanted = headlines.headlines(spark, sf001).where("headline is not null and is_sarcastic is not null")
    assert scored.select("line_id").exceptAll(wanted.select("line_id")).count() == 0 and scored.count() == wanted.count()
    assert scored.groupBy("site").agg(F.countDistinct("site_group").alias("n")).where("n > 1").count() == 0
    assert scored.where("probability is null or probability not between 0 and 1 or prediction <> cast(probability > 0.5 as int)").count() == 0
    auc = exact_auc(scored, [], "label", "probability").first()["auc"]
    assert auc >= 0.6 and abs(LAST_REPORTS["sarcasm_unseen_sites"]["auc"] - auc) < 1e-9


def test_headlines_of_one_site_have_no_score(spark, tmp_path):
    # Headlines made up for the test.
    rows = [(1, "f", 1, "http://a.example/1", "cats win vote", 1), (2, "f", 2, "http://A.example/2", "rates rise", 0), (3, "f", 3, None, None, 1)]
    schema = "line_id long, file_name string, line_no int, article_link string, headline string, is_sarcastic int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/headlines.parquet")
    got = headlines.sarcasm_unseen_sites(spark, str(tmp_path)).collect()
    assert sorted((r["line_id"], r["site"], r["label"], r["probability"], r["prediction"]) for r in got) == [
        (1, "a.example", 1, None, None), (2, "a.example", 0, None, None)]


def test_weekly_report_counts_late_scores_once(spark, tmp_path):
    # Scores made up for the test; Monday is 2024-01-01.
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    row = lambda i, label, p, when: (i, "m", "saved", 1, "test", i, label, p, when)
    source, report, checkpoint = f"{tmp_path}/in", f"{tmp_path}/report", f"{tmp_path}/checkpoint"
    deliveries = [
        [row(1, 1.0, 0.9, at(8)), row(2, None, 0.5, at(14, 23))],
        [row(3, 1.0, None, at(1)), row(4, 0.0, 0.7, at(7, 23)), row(4, 0.0, 0.7, at(7, 23))],
        [row(5, None, None, at(15))],
    ]
    assert read_model_health(spark, report).count() == 0
    for rows in deliveries:
        spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_model_health_stream(spark, source, report, checkpoint).awaitTermination()
    got = sorted(tuple(r)[2:] for r in read_model_health(spark, report).collect())
    assert got == [
        (dt.date(2024, 1, 1), 3, 1, 1.0, 0.0),
        (dt.date(2024, 1, 8), 2, 0, 0.5, 1.0),
        (dt.date(2024, 1, 15), 1, 1, None, None),
    ]
