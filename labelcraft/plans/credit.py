"""Credit risk: which applications are risky, and how well can we tell?

Jobs over ``credit_applications`` (and the raw CSV lines it comes from):
ingest, preview, seeded splits and folds, feature packing, label indexing,
a random forest with and without cross-validated tuning, boosted trees,
model save/reload checks and batch scoring with the stored model.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``.  Models and written tables go to the session
workspace (see :mod:`labelcraft.session`).
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelcraft.operators.deep_forest import DeepForest
from labelcraft.operators.encoding import all_valid, assemble_features, label_index_table
from labelcraft.operators.metrics import exact_auc
from labelcraft.operators.models import (
    BOOSTING_SPREAD,
    FOREST_SPREAD,
    SEED,
    Spread,
    cross_validate,
    forest_grid,
    gradient_boosting,
    probability_of,
    random_forest,
    right_sized,
    score,
    tabular_pipeline,
)
from labelcraft.operators.splits import assign_folds, is_train, split_random
from labelcraft.operators.tables import preview
from labelcraft.session import dataset_home, fresh_dir, read_table, report
from labelcraft.sources import model_store
from labelcraft.sources.csv import CREDIT_SCHEMA, parse_delimited
from labelcraft.sources.intermediate import stored
from labelcraft.sources.lines import number_lines, with_file_position
from labelcraft.sources.sinks import write_table

KEY = "application_id"
LABEL = "creditability"
FEATURES = CREDIT_SCHEMA.names[1:]
POSITIVE = "1.0"


def applications(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Credit applications; exact repeated rows once when ``distinct``."""
    df = read_table(spark, data_dir, "credit_applications")
    return df.dropDuplicates() if distinct else df


def _usable(apps: DataFrame, job: str) -> tuple[DataFrame, int]:
    """Rows with every feature and the label present, and their number; the
    rest are counted and reported as skipped."""
    valid = all_valid([*FEATURES, LABEL])
    counts = apps.agg(F.count(F.lit(1)).alias("rows"), F.sum(valid.cast("long")).alias("kept")).first()
    kept = counts["kept"] or 0
    report(job, rows=counts["rows"], skipped_for_nulls=counts["rows"] - kept)
    return apps.where(valid), kept


def training_rows(
    apps: DataFrame, job: str, spread: Spread = FOREST_SPREAD
) -> tuple[DataFrame, DataFrame]:
    """(persisted training rows, held-out rows) of the seeded 70/30 split,
    with the training rows partitioned for the learner."""
    rows, kept = _usable(apps, job)
    train = right_sized(rows.where(is_train(KEY)), kept, spread).persist()
    return train, rows.where(~is_train(KEY))


def _scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    return score(model, df, [KEY, F.col(LABEL).alias("label")], POSITIVE)


def _report_auc(job: str, scored: DataFrame) -> float | None:
    """Report held-out AUC.  Callers store ``scored`` (an id and three
    numbers per row) so the rows they return are not scored a second time."""
    row = exact_auc(scored, [], "label", "probability").first()
    auc = row["auc"] if row else None
    report(job, held_out_auc=auc)
    return auc


def forest_store(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_home(spark, data_dir)}/models/credit_forest"


def fit_forest(train: DataFrame, num_trees: int = 20, max_depth: int = 20) -> PipelineModel:
    """Assembler, label indexer and a seeded Gini forest fitted as one unit."""
    return tabular_pipeline(FEATURES, LABEL, DeepForest(num_trees, max_depth, SEED)).fit(train)


def credit_risk_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 20-tree, depth-20 forest on the seeded 70% split, save it, and
    score the held-out 30%: ``application_id, label, probability,
    prediction``.  Reports held-out AUC and rows skipped for nulls."""
    job = "credit_risk_forest"
    train, held_out = training_rows(applications(spark, data_dir), job)
    try:
        model = fit_forest(train)
    finally:
        train.unpersist()
    model_store.save_version(spark, forest_store(spark, data_dir), model, meta={"features": FEATURES})
    scored = stored(_scored(model, held_out))
    _report_auc(job, scored)
    return scored


def stored_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The current stored credit forest, training and storing one if none exists."""
    store = forest_store(spark, data_dir)
    if model_store.current_version(spark, store) is None:
        credit_risk_forest(spark, data_dir)
    return model_store.load_model(model_store.current_version(spark, store))


def credit_risk_forest_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the forest (bins x depth x impurity, 18 candidates) by
    5-fold cross-validated AUC on the training rows, refit the winner and
    score the held-out rows with the winning settings attached."""
    job = "credit_risk_forest_tuned"
    rows, kept = _usable(applications(spark, data_dir), job)
    train = right_sized(assign_folds(rows.where(is_train(KEY)), KEY), kept).persist()
    rf = random_forest(num_trees=20, max_depth=4, seed=SEED)
    grid = forest_grid(rf)
    try:
        parallelism = max(1, min(8, spark.sparkContext.defaultParallelism))
        cv_model = cross_validate(train, tabular_pipeline(FEATURES, LABEL, rf), grid, "fold", parallelism, num_folds=5)
    finally:
        train.unpersist()
    candidates = [
        {
            "max_bins": pm[rf.maxBins],
            "max_depth": pm[rf.maxDepth],
            "impurity": pm[rf.impurity],
            "mean_auc": metric,
        }
        for pm, metric in zip(grid, cv_model.avgMetrics)
    ]
    best = cv_model.bestModel
    forest = best.stages[-1]
    winner = (forest.getMaxBins(), forest.getMaxDepth(), forest.getImpurity())
    candidate_table = spark.createDataFrame(
        [(c["max_bins"], c["max_depth"], c["impurity"], float(c["mean_auc"])) for c in candidates],
        "max_bins int, max_depth int, impurity string, mean_auc double",
    )
    model_store.save_version(
        spark,
        f"{dataset_home(spark, data_dir)}/models/credit_forest_tuned",
        best,
        tables={"candidates": candidate_table},
        meta={"winner": winner},
    )
    report(job, candidates=candidates, winner=winner)
    scored = stored(_scored(best, rows.where(~is_train(KEY))))
    _report_auc(job, scored)
    return scored.select(
        "*",
        F.lit(winner[0]).cast("int").alias("max_bins"),
        F.lit(winner[1]).cast("int").alias("max_depth"),
        F.lit(winner[2]).alias("impurity"),
    )


def credit_risk_boosted(spark: SparkSession, data_dir: str, iterations: int = 1000) -> DataFrame:
    """Boosted trees (logistic loss, rate 0.1, ``iterations`` rounds) on the
    same split and features as the forest; scores the held-out rows."""
    job = "credit_risk_boosted"
    train, held_out = training_rows(applications(spark, data_dir), job, BOOSTING_SPREAD)
    try:
        gbt = gradient_boosting(spark, iterations=iterations, learning_rate=0.1)
        model = tabular_pipeline(FEATURES, LABEL, gbt).fit(train)
    finally:
        train.unpersist()
    scored = stored(_scored(model, held_out))
    _report_auc(job, scored)
    return scored


def credit_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application (features complete, repeats once) with the
    stored forest and write ``application_id, probability, prediction`` to a
    table that each run replaces, and read it back."""
    model = stored_forest(spark, data_dir)
    apps = applications(spark, data_dir).where(all_valid(FEATURES)).select(KEY, *FEATURES)
    p = probability_of(model, POSITIVE)
    scored = model.transform(apps).select(
        KEY, p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    return write_table(scored, f"{dataset_home(spark, data_dir)}/tables/credit_scores")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, save it to a new path, load it back and score every
    application with complete features with both: the two probabilities
    must agree on every row."""
    train, _ = training_rows(applications(spark, data_dir), "model_store_roundtrip")
    try:
        model = fit_forest(train)
    finally:
        train.unpersist()
    path = fresh_dir(spark, data_dir, "model_store_roundtrip") + "/model"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    apps = applications(spark, data_dir).where(all_valid(FEATURES)).select(KEY, *FEATURES)
    before = model.transform(apps).select(KEY, *FEATURES, probability_of(model, POSITIVE).alias("probability_before"))
    after = reloaded.transform(before).select(
        KEY, "probability_before", probability_of(reloaded, POSITIVE).alias("probability_after")
    )
    return after


def stage_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit assembler, label indexer and forest once as a pipeline and once
    stage by stage on the same rows; score held-out rows with both."""
    train, held_out = training_rows(applications(spark, data_dir), "stage_parity_check")
    try:
        chained = fit_forest(train)
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
        assembled = assembler.transform(train)
        indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc").fit(assembled)
        forest = DeepForest(20, 20, SEED).fit(indexer.transform(assembled))
    finally:
        train.unpersist()
    positive = list(indexer.labelsArray[0]).index(POSITIVE)
    test = held_out.select(KEY, *FEATURES)
    first = chained.transform(test).select(KEY, *FEATURES, probability_of(chained, POSITIVE).alias("probability_chained"))
    second = forest.transform(assembler.transform(first))
    return second.select(KEY, "probability_chained", vector_to_array("probability")[positive].alias("probability_stages"))


def split_random_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``application_id, split``: the seeded 70/30 hash split of every distinct id."""
    ids = read_table(spark, data_dir, "credit_applications").select(KEY).distinct()
    return split_random(ids, KEY)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``application_id, fold``: five hash folds over the distinct training ids."""
    ids = read_table(spark, data_dir, "credit_applications").select(KEY).distinct()
    return assign_folds(ids.where(is_train(KEY)), KEY)


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features of every application as an array of doubles; rows
    with a null or NaN feature are skipped."""
    apps = read_table(spark, data_dir, "credit_applications")
    return assemble_features(apps, FEATURES, keep=[KEY, LABEL], on_invalid="skip").select(KEY, "features", LABEL)


def index_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values numbered by falling frequency, as the label stage does."""
    return label_index_table(read_table(spark, data_dir, "credit_applications"), LABEL)


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema; return the ten applications with the smallest ids."""
    apps = read_table(spark, data_dir, "credit_applications")
    return preview(apps, [KEY], 10).select(KEY, LABEL, "balance", "duration", "amount")


def ingest_credit_csv(spark: SparkSession, paths, out: str, schema: StructType = CREDIT_SCHEMA) -> DataFrame:
    """Type credit CSV files against the fixed schema and store them.

    One pass writes every line, partitioned by ``line_kind`` (row,
    malformed, header, blank); malformed lines keep their raw text for
    inspection.  Returns the typed well-formed rows read back from storage
    and reports how many lines were dropped as malformed.
    """
    started = time.time()
    scan = spark.read.text(paths if isinstance(paths, str) else list(paths))
    parsed = parse_delimited(number_lines(with_file_position(scan)), schema)
    typed = parsed.select(
        "file_name",
        "line_no",
        *schema.names,
        F.when(F.col("__kind") != "row", F.col("value")).alias("raw_line"),
        F.col("__kind").alias("line_kind"),
    )
    typed.write.partitionBy("line_kind").parquet(out)
    table = spark.read.parquet(out)
    malformed = table.where(F.col("line_kind") == "malformed").count()
    report("credit_csv_ingest", malformed_lines_dropped=malformed, seconds=round(time.time() - started, 3))
    return table.where(F.col("line_kind") == "row").select("file_name", "line_no", *schema.names)


# ------------------------------------------------------- expected results
# DuckDB statements over the input tables (as views under their own names)
# that state the exact result of the jobs above; the tests compare them.


def _hash_bucket_sql(seed: str, key: str = "application_id") -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


HASH_SPLIT_SQL = f"""
SELECT application_id,
       CASE WHEN {_hash_bucket_sql('5043')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT application_id FROM credit_applications)
"""

TRAINING_FOLDS_SQL = f"""
SELECT application_id, CAST({_hash_bucket_sql('folds-1729')} % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT application_id FROM credit_applications)
WHERE {_hash_bucket_sql('5043')} % 10000 < 7000
"""

FEATURE_ARRAY_SQL = (
    "SELECT application_id, ["
    + ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
    + "] AS features, creditability FROM credit_applications WHERE "
    + " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan(CAST("{c}" AS DOUBLE))' for c in FEATURES)
)

LABEL_INDEX_SQL = """
SELECT label_value, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, label_value) - 1 AS DOUBLE) AS label_index
FROM (SELECT CAST(creditability AS VARCHAR) AS label_value, count(*) AS rows
      FROM credit_applications WHERE creditability IS NOT NULL GROUP BY 1)
"""

FIRST_TEN_SQL = """
SELECT application_id, creditability, balance, duration, amount
FROM credit_applications ORDER BY application_id LIMIT 10
"""



def credit_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of the credit schema: rows, nulls, minimum, maximum and
    distinct non-null values, over every stored row (repeats included).

    Dirty inputs show up here before training: a field with many nulls
    costs rows at training time, since rows with a null feature are skipped.
    The table is unpivoted to ``(field, value)`` pairs and aggregated by
    field with a map-side partial step; the distinct count de-duplicates
    ``(field, value)`` pairs first, so no task holds a whole column.
    """
    apps = read_table(spark, data_dir, "credit_applications")
    fields = [LABEL, *FEATURES]
    pairs = apps.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in fields])
        ).alias("p")
    ).select("p.field", "p.value")
    stats = pairs.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    distinct = (
        pairs.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return stats.join(distinct, "field", "left").select(
        "field", "rows", "nulls", "min_value", "max_value", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
    )


FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS field, count(*) AS rows, count(*) - count("{c}") AS nulls,
       CAST(min("{c}") AS DOUBLE) AS min_value, CAST(max("{c}") AS DOUBLE) AS max_value,
       count(DISTINCT "{c}") AS distinct_values FROM credit_applications"""
    for c in [LABEL, *FEATURES]
)
