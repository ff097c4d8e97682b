"""Model builders on small rows built here: signal, no signal, save/reload,
pipeline versus stages, and the id-sequence text classifier."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from labelcraft.operators.metrics import exact_auc
from labelcraft.operators.models import (
    BOOSTING_SPREAD,
    FOREST_SPREAD,
    TextModelSettings,
    gradient_boosting,
    partition_count,
    probability_of,
    random_forest,
    tabular_pipeline,
    text_classifier,
)
from labelcraft.operators.splits import is_train


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    rows = []
    for k in range(1500):
        a, b, c = rng.random(), rng.random(), rng.random()
        y = 1.0 if a + 0.5 * b + rng.gauss(0, 0.15) > 0.8 else 0.0
        rows.append((k, a, b, c, y, float(rng.random() < 0.5)))
    return spark.createDataFrame(rows, "k long, a double, b double, c double, y double, noise double").cache()


def _held_out_auc(model, df, label):
    scored = model.transform(df.where(~is_train("k"))).select(F.col(label).alias("l"), probability_of(model, "1.0").alias("p"))
    return exact_auc(scored, [], "l", "p").first()["auc"]


def test_forest_learns_signal_and_not_noise(spark, planted):
    train = planted.where(is_train("k"))
    model = tabular_pipeline(["a", "b", "c"], "y", random_forest(num_trees=20, max_depth=6)).fit(train)
    assert _held_out_auc(model, planted, "y") > 0.85
    noise = tabular_pipeline(["a", "b", "c"], "noise", random_forest(num_trees=20, max_depth=6)).fit(train)
    assert abs(_held_out_auc(noise, planted, "noise") - 0.5) < 0.1


def test_boosted_trees_learn_signal(spark, planted):
    train = planted.where(is_train("k"))
    model = tabular_pipeline(["a", "b", "c"], "y", gradient_boosting(spark, iterations=15)).fit(train)
    assert _held_out_auc(model, planted, "y") > 0.85


def test_more_training_rows_do_not_multiply_the_tasks_of_a_pass():
    assert partition_count(0, FOREST_SPREAD) == 1 and partition_count(6_000, FOREST_SPREAD) == 3
    assert partition_count(440_000, FOREST_SPREAD) <= 12 and partition_count(440_000, BOOSTING_SPREAD) <= 6
    assert partition_count(50_000_000, FOREST_SPREAD) == 50


def test_probability_refers_to_the_positive_value(spark, planted):
    # Make 1.0 the majority so the label stage gives it index 0.
    skewed = planted.withColumn("y", F.when(F.col("a") > 0.2, 1.0).otherwise(0.0))
    model = tabular_pipeline(["a", "b", "c"], "y", random_forest(num_trees=10, max_depth=4)).fit(skewed)
    assert model.stages[1].labelsArray[0][0] == "1.0"
    scored = model.transform(skewed).select("y", probability_of(model, "1.0").alias("p"))
    assert exact_auc(scored, [], "y", "p").first()["auc"] > 0.95


def test_reloaded_model_scores_identically(spark, planted, tmp_path):
    model = tabular_pipeline(["a", "b", "c"], "y", random_forest(num_trees=10, max_depth=8)).fit(planted)
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    first = model.transform(planted).select("k", probability_of(model, "1.0").alias("p1"), "a", "b", "c")
    both = again.transform(first).select("p1", probability_of(again, "1.0").alias("p2"))
    assert both.where(F.col("p1") != F.col("p2")).count() == 0


def test_pipeline_equals_its_stages(spark, planted):
    train = planted.where(is_train("k")).cache()
    chained = tabular_pipeline(["a", "b", "c"], "y", random_forest(num_trees=10, max_depth=8)).fit(train)
    assembled = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(train)
    indexer = StringIndexer(inputCol="y", outputCol="label", stringOrderType="frequencyDesc").fit(assembled)
    forest = random_forest(num_trees=10, max_depth=8).fit(indexer.transform(assembled))
    test = planted.where(~is_train("k")).select("k", "a", "b", "c")
    one = chained.transform(test).select("k", "a", "b", "c", vector_to_array("probability").alias("p1"))
    two = forest.transform(VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(one))
    assert two.where(F.col("p1") != vector_to_array("probability")).count() == 0


def test_text_classifier_learns_from_ids(spark):
    rng = random.Random(4)
    rows = []
    for k in range(800):
        y = float(rng.random() < 0.5)
        ids = [rng.randint(3, 40) for _ in range(rng.randint(2, 9))]
        if y == 1.0:
            ids.insert(rng.randint(0, len(ids)), 1)
            ids.insert(rng.randint(0, len(ids)), 2)
        padded = [0] * (12 - len(ids)) + ids[-12:]
        rows.append((k, padded, y))
    df = spark.createDataFrame(rows, "k long, padded array<int>, label double")
    model = text_classifier(TextModelSettings()).fit(df.where(is_train("k")))
    scored = model.transform(df.where(~is_train("k"))).select("label", vector_to_array("probability")[1].alias("p"))
    assert exact_auc(scored, [], "label", "p").first()["auc"] > 0.9


def test_match_batch_score_uses_the_promoted_model(spark, sf0001):
    from labelcraft.plans import matches

    scored = matches.match_outcome_batch_score(spark, sf0001)
    rows = scored.collect()
    assert rows and scored.columns == ["game_id", "source_file", "probability", "predicted_winner"]
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["predicted_winner"] == (1 if r["probability"] > 0.5 else 0) for r in rows)
    assert len({r["game_id"] for r in rows}) == len(rows)


def test_embed_tokens_is_bounded_and_reproducible(spark, sf0001):
    from labelcraft.plans import headlines

    first = {r["token"]: r["vector"] for r in headlines.embed_tokens(spark, sf0001, dim=8).collect()}
    second = {r["token"]: r["vector"] for r in headlines.embed_tokens(spark, sf0001, dim=8).collect()}
    vocabulary = {r["token"] for r in headlines.fit_vocabulary_job(spark, sf0001).collect()}
    assert first and set(first) <= vocabulary
    assert all(len(v) == 8 for v in first.values())
    assert first == second


def test_words_with_the_same_neighbours_have_similar_vectors(spark):
    from labelcraft.operators.embeddings import token_vectors

    rng = random.Random(8)
    topics = [[f"{t}{k}" for k in range(12)] for t in ("sea", "sky")]
    rows = [(rng.choices(topics[k % 2], k=8) + ["the"],) for k in range(600)] + [(None,), ([],), (["alone"],), ([None, "sea1"],)]
    lists = spark.createDataFrame(rows, "tokens array<string>")
    wanted = lists.selectExpr("explode(tokens) AS token").distinct()
    found = {r["token"]: r["vector"] for r in token_vectors(lists, "tokens", wanted, 64).collect()}
    assert set(found) == {"the", *topics[0], *topics[1]}
    alike = lambda a, b: sum(x * y for x, y in zip(found[a], found[b]))
    assert min(alike("sea1", w) for w in topics[0]) > 0.7 > 0.4 > max(alike("sea1", w) for w in topics[1])


def test_sarcasm_promotion_keeps_the_stored_model_without_held_out_rows(spark, sf0001):
    from labelcraft.plans import headlines

    first = headlines.sarcasm_model_promotion(spark, sf0001).first()
    second = headlines.sarcasm_model_promotion(spark, sf0001).first()
    # This table is too small to hold rows out, so nothing can be compared.
    assert first["rows"] == 0 and first["challenger_accuracy"] is None
    # The first run had nothing stored; the second keeps what the first stored.
    assert first["promoted"] is True
    assert second["promoted"] is False
    assert second["kept_accuracy"] == second["saved_accuracy"]
