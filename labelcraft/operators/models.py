"""Model builders on Spark ML, and helpers to read their scores.

Training uses ``pyspark.ml`` estimators only: split statistics are computed
by executors and combined with shuffles, so training scales with the
cluster.  Inputs are persisted around ``fit`` (trees and boosting make many
passes) and released afterwards.  Forests with deep trees are in
:mod:`labelcraft.operators.deep_forest`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelcraft.session import ensure_checkpoint_dir

SEED = 5043


def random_forest(
    num_trees: int = 20,
    max_depth: int = 5,
    impurity: str = "gini",
    seed: int | None = SEED,
    max_bins: int = 32,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestClassifier:
    """Random forest with automatic feature subsets.  Depth is capped at 30
    by Spark."""
    rf = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=min(max_depth, 30),
        impurity=impurity,
        featureSubsetStrategy="auto",
        maxBins=max_bins,
        featuresCol=features_col,
        labelCol=label_col,
        cacheNodeIds=max_depth > 10,
        maxMemoryInMB=512,
    )
    if seed is not None:
        rf.setSeed(seed)
    return rf


def gradient_boosting(
    spark,
    iterations: int = 1000,
    learning_rate: float = 0.1,
    max_depth: int = 5,
    seed: int = SEED,
    features_col: str = "features",
    label_col: str = "label",
) -> GBTClassifier:
    """Boosted trees for a binary label (logistic loss).

    Each iteration extends the lineage of the running predictions, so the
    estimator checkpoints every 10 iterations into the session's checkpoint
    folder.  Node ids are not cached: the trees are shallow, and caching
    doubled the time per iteration.
    """
    ensure_checkpoint_dir(spark)
    return GBTClassifier(
        maxIter=iterations,
        stepSize=learning_rate,
        maxDepth=max_depth,
        lossType="logistic",
        seed=seed,
        featuresCol=features_col,
        labelCol=label_col,
        checkpointInterval=10,
        cacheNodeIds=False,
    )


class Spread(NamedTuple):
    """How many partitions training rows get: one for each ``rows`` up to
    ``partitions``, and beyond that one for each ``large_rows``."""

    rows: int
    partitions: int
    large_rows: int


# The text model is bound by CPU in each pass and gains from many partitions. A
# deep forest is not: every task of a pass keeps and sends statistics of all open
# nodes, whatever rows it has, so the cost of the lower levels is in proportion to
# the number of tasks. Boosting runs several short jobs in each of many rounds,
# where further tasks only add scheduling.
FOREST_SPREAD = Spread(2_500, 12, 1_000_000)
BOOSTING_SPREAD = Spread(7_500, 6, 75_000)
TEXT_SPREAD = Spread(5_000, 64, 1_000_000)


def partition_count(rows: int, spread: Spread) -> int:
    return max(1, min(spread.partitions, -(-rows // spread.rows)), -(-rows // spread.large_rows))


def right_sized(df: DataFrame, rows: int, spread: Spread = FOREST_SPREAD) -> DataFrame:
    """Partition training rows for a learner that makes many passes.

    The number of partitions follows from ``rows`` alone, and rows are dealt
    and ordered by their values. A seeded learner therefore sees the same
    partitions on every cluster and under every shuffle setting.
    """
    values = [c for c, kind in df.dtypes if not kind.startswith(("vector", "map", "variant"))]
    return df.repartition(partition_count(rows, spread), *values).sortWithinPartitions(*values)


def tabular_pipeline(feature_cols: Sequence[str], label_col: str, classifier, on_invalid: str = "error") -> Pipeline:
    """Assembler, label indexer and classifier as one fitted unit."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid=on_invalid),
            StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc"),
            classifier,
        ]
    )


def label_values(model: PipelineModel) -> list[str]:
    """Original label values (as text) in index order, from the label stage."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
    raise ValueError("model has no label stage")


def probability_of(model: PipelineModel, positive: str = "1.0", column: str = "probability") -> Column:
    """Probability that the original label equals ``positive``, whatever index
    the label stage gave it."""
    labels = label_values(model)
    return vector_to_array(column)[labels.index(positive)]


def positive_probability(column: str = "probability") -> Column:
    """Probability of class 1 for a model trained on a 0/1 label directly."""
    return vector_to_array(column)[1]


def score(model: PipelineModel, df: DataFrame, keep: Sequence, positive: str = "1.0", threshold: float = 0.5) -> DataFrame:
    """Apply a fitted model to each row: ``keep`` columns, ``probability`` of
    the positive label (decoded through the label stage when there is one)
    and ``prediction`` = 1.0 when that probability is strictly above the
    threshold, else 0.0."""
    try:
        p = probability_of(model, positive)
    except ValueError:
        p = positive_probability()
    return model.transform(df).select(
        *keep, p.alias("probability"), F.when(p > threshold, 1.0).otherwise(0.0).alias("prediction")
    )


def cross_validate(
    train: DataFrame,
    pipeline: Pipeline,
    grid: list,
    fold_col: str = "fold",
    parallelism: int = 4,
    num_folds: int = 5,
    seed: int = SEED,
):
    """K-fold search by mean ROC AUC; refits the best candidate on all rows.

    Folds come from ``fold_col`` (assigned by key hash), so they do not depend
    on partitioning.  Returns the fitted ``CrossValidatorModel``; its
    ``avgMetrics`` follow the grid order and the first best candidate wins.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol=fold_col,
        numFolds=num_folds,
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(train)


def forest_grid(rf: RandomForestClassifier, max_bins=(25, 28, 31), max_depth=(4, 6, 8), impurity=("entropy", "gini")) -> list:
    """Candidates in listed order: bins vary slowest, impurity fastest."""
    return (
        ParamGridBuilder()
        .addGrid(rf.maxBins, list(max_bins))
        .addGrid(rf.maxDepth, list(max_depth))
        .addGrid(rf.impurity, list(impurity))
        .build()
    )


@dataclass
class TextModelSettings:
    """Settings of the id-sequence classifier."""

    hashed_features: int = 1 << 18
    reg_param: float = 0.01
    max_iter: int = 100


def text_classifier(settings: TextModelSettings, ids_col: str = "padded", label_col: str = "label") -> Pipeline:
    """Learns P(label = 1) from padded id sequences by cross-entropy.

    Ids are treated as tokens; the padding id 0 is ignored.  Word order enters
    through bigrams of consecutive ids.  All ids and bigrams are hashed into one
    vector of ``hashed_features`` places, which needs no list of names: with
    an assembled vector, describing each place in the schema took most of the
    training time.  The model is a logistic regression.
    """
    ids = f"transform(filter({ids_col}, x -> x > 0), x -> cast(x AS string))"
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {ids} AS __id_tokens FROM __THIS__"),
            NGram(n=2, inputCol="__id_tokens", outputCol="__bigram_tokens"),
            SQLTransformer(statement="SELECT *, concat(__id_tokens, __bigram_tokens) AS __terms FROM __THIS__"),
            HashingTF(inputCol="__terms", outputCol="__features", numFeatures=settings.hashed_features),
            LogisticRegression(
                featuresCol="__features",
                labelCol=label_col,
                regParam=settings.reg_param,
                elasticNetParam=0.0,
                maxIter=settings.max_iter,
                family="binomial",
            ),
        ]
    )
