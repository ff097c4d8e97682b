"""Metrics against hand-worked values, brute force and Spark's evaluator."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import DoubleType, StructField, StructType

from labelcraft.operators.metrics import binned_auc, exact_auc, metrics_report, split_summary


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)], "y double, s double")
    assert exact_auc(df, [], "y", "s").first()["auc"] == pytest.approx(0.875)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 0.1), (1.0, 0.7)], "y double, s double")
    assert exact_auc(df, [], "y", "s").first()["auc"] is None


def test_auc_per_group_matches_brute_force_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("hot", 3000), ("a", 40), ("b", 7)]:
        for _ in range(n):
            y = float(rng.random() < 0.4)
            s = round(min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * y, 0.25))), rng.choice([2, 3, 6]))
            rows.append((g, y, s))
    df = spark.createDataFrame(rows, "g string, y double, s double")
    got = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], "y", "s").collect()}
    for g in ["hot", "a", "b"]:
        assert got[g] == pytest.approx(brute_auc([(y, s) for gg, y, s in rows if gg == g]), abs=1e-12)


def test_auc_equals_spark_evaluator(spark):
    rng = random.Random(3)
    rows = [(float(rng.random() < 0.5), round(rng.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "y double, s double")
    schema = StructType([StructField("label", DoubleType()), StructField("rawPrediction", VectorUDT())])
    vec = spark.createDataFrame([(y, Vectors.dense([1 - s, s])) for y, s in rows], schema)
    expected = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    assert exact_auc(df, [], "y", "s").first()["auc"] == pytest.approx(expected, abs=1e-12)


def test_auc_unchanged_by_monotone_transform(spark):
    rng = random.Random(11)
    rows = [(float(rng.random() < 0.3), rng.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, "y double, s double")
    a = exact_auc(df, [], "y", "s").first()["auc"]
    b = exact_auc(df.selectExpr("y", "exp(5 * s) AS s"), [], "y", "s").first()["auc"]
    assert a == pytest.approx(b, abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.random() < 0.5), rng.random()) for g in ["x", "y"] for _ in range(5000)]
    rows = [(g, y, min(1.0, s * 0.6 + 0.4 * y)) for g, y, s in rows]
    df = spark.createDataFrame(rows, "g string, y double, s double")
    exact = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], "y", "s").collect()}
    approx = {r["g"]: r["auc_approx"] for r in binned_auc(df, ["g"], "y", "s", 1000).collect()}
    for g in exact:
        assert abs(exact[g] - approx[g]) <= 0.005


def test_binned_auc_equals_exact_with_few_scores(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)], "y double, s double")
    assert binned_auc(df, [], "y", "s").first()["auc_approx"] == pytest.approx(0.875)


def test_metrics_report_values(spark):
    rows = [("m", 1.0, 0.9), ("m", 0.0, 0.5), ("m", 1.0, 0.5), ("m", 0.0, 0.0), ("m", None, 0.7), ("m", 1.0, None)]
    df = spark.createDataFrame(rows, "g string, label double, p double")
    r = metrics_report(df, ["g"], "label", "p").first()
    assert r["rows"] == 4
    assert r["accuracy"] == pytest.approx(0.75)
    assert r["auc"] == pytest.approx(brute_auc([(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.0)]))
    eps = 1e-7
    expected = -(math.log(0.9) + math.log(0.5) + math.log(0.5) + math.log(1 - eps)) / 4
    assert r["log_loss"] == pytest.approx(expected)


def test_split_summary_keeps_empty_splits(spark):
    df = spark.createDataFrame([("train", 1.0, 0.8), ("train", 0.0, 0.3)], "split string, label double, p double")
    rows = {r["split"]: r for r in split_summary(df, "split", "label", "p", ["train", "validation"]).collect()}
    assert rows["train"]["rows"] == 2 and rows["train"]["accuracy"] == 1.0
    assert rows["validation"]["rows"] == 0
    assert rows["validation"]["accuracy"] is None and rows["validation"]["log_loss"] is None
