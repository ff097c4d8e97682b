"""Match outcomes: did team 1 win?

Jobs over ``match_records`` (rows of a ``train.csv`` and a ``test.csv``
file): projections, renames, casts, category dictionaries shared by both
team columns, start times, the feature table, and two forests, one of which
is only promoted when it beats the stored model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.functions.dates import epoch_seconds, parse_timestamp
from labelcraft.functions.labels import threshold_class
from labelcraft.functions.text import concat_with_space
from labelcraft.operators.deep_forest import DeepForest
from labelcraft.operators.encoding import all_valid, dictionary_encode, distinct_values, fit_dictionary
from labelcraft.operators.metrics import exact_auc
from labelcraft.operators.models import SEED, positive_probability, right_sized
from labelcraft.operators.tables import (
    align_columns,
    cast_columns,
    drop_null_rows,
    rename_columns,
    select_columns,
    select_features,
    union_all,
)
from labelcraft.session import dataset_home, read_table, report
from labelcraft.sources import model_store
from labelcraft.sources.csv import scan_csv_inferred
from labelcraft.sources.intermediate import stored
from labelcraft.sources.sinks import write_table

KEY = "game_id"
LABEL = "winner"
TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"
DATE_PATTERN = "MM-dd-yyyy HH:mm:ss"
DOMAINS = {"team": ["team_1", "team_2"], "city": ["city_of_game"]}
CODES = {
    "team_1_code": ("team_1", "team"),
    "team_2_code": ("team_2", "team"),
    "city_code": ("city_of_game", "city"),
}
# The twenty statistics of both innings, in table order.
INNINGS_STATS = [
    "inn1_t1_batters_r_gt25_sr_gt125", "inn1_t1_batters_r_lt25_sr_gt125", "inn1_t1_total_4s",
    "inn1_t1_total_6s", "inn1_t1_max_strike_rate", "inn1_t2_fast_bowlers", "inn1_t2_spinners",
    "inn1_t2_wkts_caught_runout", "inn1_t2_wkts_bowled_lbw_stumped", "inn1_t2_extras_wides_noballs",
    "inn2_t2_batters_r_gt25_sr_gt125", "inn2_t2_batters_r_lt25_sr_gt125", "inn2_t2_total_4s",
    "inn2_t2_total_6s", "inn2_t2_max_strike_rate", "inn2_t1_fast_bowlers", "inn2_t1_spinners",
    "inn2_t1_wkts_caught_runout", "inn2_t1_wkts_bowled_lbw_stumped", "inn2_t1_extras_wides_noballs",
]
# Features of the promoted model (day of week included) and of the AUC model
# (start time instead of the day).
PROMOTED_FEATURES = ["team_1_code", "team_2_code", "city_code", "day", "avg_wind_speed", "avg_humidity", *INNINGS_STATS]
TIMED_FEATURES = ["team_1_code", "team_2_code", "city_code", "avg_wind_speed", "avg_humidity", "start_seconds", *INNINGS_STATS]


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_records")


def match_dictionary(rows: DataFrame) -> DataFrame:
    """Team and city dictionaries over the given rows, cached: it is small and
    used by every encoding step.  Repeated rows do not change the distinct
    values, so callers pass the stored rows rather than de-duplicated ones."""
    return fit_dictionary(distinct_values([rows], DOMAINS)).cache()


def encode(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    return dictionary_encode(rows, dictionary, CODES, unseen=0)


def start_seconds(date_col: str = "date_of_game", time_col: str = "time_of_game", trim_date: bool = False) -> F.Column:
    date = F.trim(F.col(date_col)) if trim_date else F.col(date_col)
    return epoch_seconds(parse_timestamp(concat_with_space(date, time_col), DATE_PATTERN))


# ---------------------------------------------------------------- table steps


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, both teams, city and label of every match row."""
    return select_columns(matches(spark, data_dir), [KEY, "team_1", "team_2", "city_of_game", LABEL])


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, column)`` of the feature columns, in table order."""
    names = select_features(matches(spark, data_dir), KEY, LABEL, ["source_file", "date_of_game", "time_of_game"])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, column string")


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    renamed = rename_columns(matches(spark, data_dir), {"city_of_game": "city"})
    return renamed.select(KEY, "source_file", "team_1", "team_2", "city")


def align_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose columns were renamed ``col_1 ..`` get the training
    table's names back by position."""
    rows = matches(spark, data_dir)
    train = rows.where(F.col("source_file") == TRAIN_FILE)
    test = rows.where(F.col("source_file") == TEST_FILE)
    test = test.toDF(*[f"col_{i + 1}" for i in range(len(test.columns))])
    aligned = align_columns(test, train)
    return aligned.select(KEY, "team_1", "team_2", "city_of_game", LABEL)


def cast_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and label as doubles, day as text, humidity unchanged; values that
    cannot be converted become null."""
    return cast_columns(
        matches(spark, data_dir),
        {
            "game_id_d": (KEY, "double"),
            "label": (LABEL, "double"),
            "day_text": ("day", "string"),
            "humidity": ("avg_humidity", "double"),
        },
    )


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    subset = ["city_of_game", "date_of_game", "time_of_game", LABEL]
    return drop_null_rows(matches(spark, data_dir), subset).select(KEY, *subset[:3], LABEL)


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values([matches(spark, data_dir)], DOMAINS)


def fit_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_dictionary(distinct_values([matches(spark, data_dir)], DOMAINS))


def dictionary_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matches(spark, data_dir)
    encoded = encode(rows, match_dictionary(rows))
    return encoded.select(KEY, "team_1_code", "team_2_code", "city_code", LABEL)


def union_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows stacked with test rows that lack the label and list their
    columns in reverse order; matched by name, label null for test rows."""
    rows = matches(spark, data_dir)
    a = rows.where(F.col("source_file") == TRAIN_FILE)
    b = rows.where(F.col("source_file") == TEST_FILE).drop(LABEL)
    b = b.select(*reversed(b.columns))
    return union_all([a, b]).select(KEY, "source_file", "team_1", LABEL)


def concat_with_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select(KEY, concat_with_space("date_of_game", "time_of_game").alias("date_time"))


def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    text = concat_with_space("date_of_game", "time_of_game")
    return matches(spark, data_dir).select(KEY, parse_timestamp(text, DATE_PATTERN).alias("start_ts"))


def epoch_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select(KEY, start_seconds().cast("long").alias("start_seconds"))


# ------------------------------------------------------------- feature table


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table: ``game_id, source_file, features, label`` with encoded
    teams and city, start time in epoch seconds and the innings statistics.
    Exact repeats count once; rows with any null are left out and counted."""
    rows = matches(spark, data_dir).dropDuplicates()
    encoded = encode(rows, match_dictionary(matches(spark, data_dir))).withColumn("start_seconds", start_seconds())
    cols = ["team_1_code", "team_2_code", "city_code", "avg_wind_speed", "avg_humidity", "start_seconds", *INNINGS_STATS]
    valid = all_valid([*cols, LABEL])
    counts = encoded.agg(F.count(F.lit(1)).alias("n"), F.sum(valid.cast("long")).alias("kept")).first()
    report("match_features", rows=counts["n"], left_out_for_nulls=counts["n"] - (counts["kept"] or 0))
    return encoded.where(valid).select(
        KEY,
        "source_file",
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )


def _forest_pipeline(features: list[str], num_trees: int, max_depth: int, seed: int | None) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, DeepForest(num_trees, max_depth, seed)])


def _accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    scored = model.transform(rows).select(
        (threshold_class(positive_probability()).cast("double") == F.col("label")).cast("double").alias("ok")
    )
    return scored.agg(F.avg("ok").alias("a")).first()["a"]


def _labelled(encoded: DataFrame, features: list[str], job: str) -> DataFrame:
    return _labelled_counted(encoded, features, job)[0]


def _labelled_counted(encoded: DataFrame, features: list[str], job: str) -> tuple[DataFrame, int]:
    """Rows with every feature and the label, labelled as doubles; the rest
    are counted and reported as skipped."""
    valid = all_valid([*features, LABEL])
    counts = encoded.agg(F.count(F.lit(1)).alias("n"), F.sum(valid.cast("long")).alias("kept")).first()
    kept = counts["kept"] or 0
    report(job, rows=counts["n"], skipped_for_nulls=counts["n"] - kept)
    return encoded.where(valid).withColumn("label", F.col(LABEL).cast("double")), kept


def match_outcome_promoted(spark: SparkSession, data_dir: str, num_trees: int = 90, max_depth: int = 30) -> DataFrame:
    """Train a forest on train.csv rows and keep it only when its test
    accuracy is strictly higher than the stored model's (or none is stored).

    The dictionaries are stored with the model, and the stored model scores
    the test rows with its own dictionaries.  A new model is written into a
    fresh version folder before it becomes current.
    """
    job = "match_outcome_promoted"
    rows = matches(spark, data_dir).dropDuplicates()
    dictionary = match_dictionary(matches(spark, data_dir))
    data, kept = _labelled_counted(encode(rows, dictionary), PROMOTED_FEATURES, job)
    train = right_sized(data.where(F.col("source_file") == TRAIN_FILE), kept).persist()
    test = data.where(F.col("source_file") == TEST_FILE)
    try:
        model = _forest_pipeline(PROMOTED_FEATURES, num_trees, max_depth, seed=None).fit(train)
        train_accuracy = _accuracy(model, train)
    finally:
        train.unpersist()
    new_accuracy = _accuracy(model, test)

    def saved_test_accuracy(version: str) -> float | None:
        saved_dictionary = model_store.load_table(spark, version, "dictionary")
        saved_rows = _labelled(encode(rows, saved_dictionary), PROMOTED_FEATURES, job + "_saved")
        return _accuracy(model_store.load_model(version), saved_rows.where(F.col("source_file") == TEST_FILE))

    decision = model_store.promote_if_better(
        spark,
        match_store(spark, data_dir),
        model,
        new_accuracy,
        saved_test_accuracy,
        tables={"dictionary": dictionary},
        meta={"test_accuracy": new_accuracy},
    )
    promoted, saved_accuracy, reported = decision["promoted"], decision["saved_score"], decision["kept_score"]
    report(job, promoted=promoted, reported_accuracy=reported)
    return spark.createDataFrame(
        [(train_accuracy, new_accuracy, saved_accuracy, promoted, reported)],
        "train_accuracy double, new_test_accuracy double, saved_test_accuracy double, "
        "promoted boolean, reported_accuracy double",
    )


def match_outcome_auc(spark: SparkSession, data_dir: str, num_trees: int = 200, max_depth: int = 30) -> DataFrame:
    """Forest of 200 trees, depth 30, seed 5043, with the match start time as
    a feature; scores test.csv rows and reports test AUC and the rows skipped
    because their start time did not parse."""
    job = "match_outcome_auc"
    rows = matches(spark, data_dir).dropDuplicates()
    encoded = stored(
        encode(rows, match_dictionary(matches(spark, data_dir))).withColumn("start_seconds", start_seconds(trim_date=True))
    )
    unparsed = encoded.where(F.col("start_seconds").isNull()).count()
    report(job, skipped_unparsable_dates=unparsed)
    data, kept = _labelled_counted(encoded, TIMED_FEATURES, job)
    train = right_sized(data.where(F.col("source_file") == TRAIN_FILE), kept).persist()
    try:
        model = _forest_pipeline(TIMED_FEATURES, num_trees, max_depth, seed=SEED).fit(train)
    finally:
        train.unpersist()
    p = positive_probability()
    scored = stored(
        model.transform(data.where(F.col("source_file") == TEST_FILE)).select(
            KEY, "label", p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
        )
    )
    auc = exact_auc(scored, [], "label", "probability").first()["auc"]
    report(job, AUC=auc)
    return scored


# Types the match files must keep whatever inference finds: the id is a
# 64-bit integer and dates and times stay text until parsed.
MATCH_CSV_OVERRIDES = {"game_id": "bigint", "date_of_game": "string", "time_of_game": "string"}


def ingest_match_csv(spark: SparkSession, paths) -> DataFrame:
    """Read match CSV files (header, inferred types, values kept exactly) with
    the file each row came from as ``source_file``."""
    return scan_csv_inferred(spark, paths, MATCH_CSV_OVERRIDES, file_name_col="source_file")


def match_store(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_home(spark, data_dir)}/models/match_forest"


def match_outcome_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every match row (exact repeats once, features complete) with the
    promoted match forest and the dictionaries stored with it, and write
    ``game_id, source_file, probability, predicted_winner`` to a new table.

    ``probability`` is the chance that team 1 won; the winner is team 1 (1)
    when it is strictly above 0.5.  A team or city the stored dictionary does
    not know gets code 0, as at training time.  When no model has been
    promoted yet, one is trained and promoted first.
    """
    store = match_store(spark, data_dir)
    if model_store.current_version(spark, store) is None:
        match_outcome_promoted(spark, data_dir)
    version = model_store.current_version(spark, store)
    model = model_store.load_model(version)
    dictionary = model_store.load_table(spark, version, "dictionary")
    rows = encode(matches(spark, data_dir).dropDuplicates(), dictionary)
    complete = rows.where(all_valid(PROMOTED_FEATURES)).select(KEY, "source_file", *PROMOTED_FEATURES)
    p = positive_probability()
    scored = model.transform(complete).select(
        KEY, "source_file", p.alias("probability"), threshold_class(p).alias("predicted_winner")
    )
    return write_table(scored, f"{dataset_home(spark, data_dir)}/tables/match_scores")


# ------------------------------------------------------- expected results
# DuckDB statements over the input tables (as views under their own names)
# that state the exact result of the jobs above; the tests compare them.

MATCH_ID_TEAMS_CITY_LABEL_SQL = "SELECT game_id, team_1, team_2, city_of_game, winner FROM match_records"

CITY_RENAMED_SQL = "SELECT game_id, source_file, team_1, team_2, city_of_game AS city FROM match_records"

TEST_ROWS_ALIGNED_SQL = (
    "SELECT game_id, team_1, team_2, city_of_game, winner FROM match_records WHERE source_file = 'test.csv'"
)

SAFE_CASTS_SQL = """
SELECT TRY_CAST(game_id AS DOUBLE) AS game_id_d, TRY_CAST(winner AS DOUBLE) AS label,
       CAST(day AS VARCHAR) AS day_text, avg_humidity AS humidity
FROM match_records
"""

COMPLETE_ROWS_SQL = """
SELECT game_id, city_of_game, date_of_game, time_of_game, winner FROM match_records
WHERE city_of_game IS NOT NULL AND date_of_game IS NOT NULL AND time_of_game IS NOT NULL AND winner IS NOT NULL
"""

TEAM_CITY_VALUES_SQL = """
SELECT 'team' AS domain, team_1 AS value FROM match_records WHERE team_1 IS NOT NULL
UNION SELECT 'team', team_2 FROM match_records WHERE team_2 IS NOT NULL
UNION SELECT 'city', city_of_game FROM match_records WHERE city_of_game IS NOT NULL
"""

TEAM_CITY_DICTIONARY_SQL = f"""
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY value) AS INTEGER) AS code
FROM ({TEAM_CITY_VALUES_SQL})
"""

TEAM_CITY_CODES_SQL = f"""
WITH d AS ({TEAM_CITY_DICTIONARY_SQL})
SELECT m.game_id,
       CASE WHEN m.team_1 IS NULL THEN NULL ELSE coalesce(t1.code, 0) END AS team_1_code,
       CASE WHEN m.team_2 IS NULL THEN NULL ELSE coalesce(t2.code, 0) END AS team_2_code,
       CASE WHEN m.city_of_game IS NULL THEN NULL ELSE coalesce(c.code, 0) END AS city_code,
       m.winner
FROM match_records m
LEFT JOIN d t1 ON t1.domain = 'team' AND t1.value = m.team_1
LEFT JOIN d t2 ON t2.domain = 'team' AND t2.value = m.team_2
LEFT JOIN d c ON c.domain = 'city' AND c.value = m.city_of_game
"""

TRAIN_AND_UNLABELLED_TEST_SQL = """
SELECT game_id, source_file, team_1, winner FROM match_records WHERE source_file = 'train.csv'
UNION ALL
SELECT game_id, source_file, team_1, NULL FROM match_records WHERE source_file = 'test.csv'
"""

DATE_TIME_TEXT_SQL = "SELECT game_id, trim(date_of_game || ' ' || time_of_game) AS date_time FROM match_records"

_START_SQL = (
    "CASE WHEN regexp_full_match(trim(date_of_game || ' ' || time_of_game), "
    "'[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(trim(date_of_game || ' ' || time_of_game), '%m-%d-%Y %H:%M:%S') END"
)

START_TIMESTAMP_SQL = f"SELECT game_id, {_START_SQL} AS start_ts FROM match_records"

START_EPOCH_SECONDS_SQL = f"SELECT game_id, CAST(floor(epoch({_START_SQL})) AS BIGINT) AS start_seconds FROM match_records"
