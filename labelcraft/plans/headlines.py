"""Sarcasm in news headlines.

Jobs over ``headlines`` (lines of JSON Lines files): tokenising, optional
cleaning (punctuation, stop words, entity names, lemmas), token counts, a
19,999-word vocabulary, padded id sequences, word vectors, and a sarcasm
classifier trained on the first 50,000 lines and validated on the rest.
The vocabulary and padding length are stored with the model for scoring.
"""

from __future__ import annotations

import time

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.functions.sequences import pad_sequences
from labelcraft.functions.text import strip_punctuation, tokenize_words
from labelcraft.operators.embeddings import token_vectors
from labelcraft.operators.held_out import deal_groups, held_out_probabilities
from labelcraft.operators.metrics import exact_auc, split_summary
from labelcraft.operators.models import TEXT_SPREAD, TextModelSettings, right_sized, text_classifier
from labelcraft.operators.splits import split_by_position
from labelcraft.operators.text import (
    fit_vocabulary,
    lemmatize,
    max_sequence_length,
    remove_tokens,
    texts_to_sequences,
    token_counts,
)
from labelcraft.session import dataset_home, read_table, report
from labelcraft.sources import model_store
from labelcraft.sources.intermediate import stored
from labelcraft.sources.jsonl import HEADLINE_SCHEMA, scan_jsonl_glob
from labelcraft.sources.sinks import write_table

KEY = "line_id"
NUM_WORDS = 20_000
N_TRAIN = 50_000
EMBEDDING_DIM = 128


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines")


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a headline, with ``tokens``."""
    return headlines(spark, data_dir).where(F.col("headline").isNotNull()).withColumn("tokens", tokenize_words("headline"))


def fit_headline_vocabulary(rows: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    return fit_vocabulary(token_counts(rows, [KEY], "tokens"), num_words, [KEY])


def padding_length(rows: DataFrame) -> int:
    """Largest token count (0 when there are no rows); one value to the driver."""
    return max_sequence_length(rows, "tokens").first()["max_len"] or 0


def encode(rows: DataFrame, vocabulary: DataFrame, length: int, carry: list[str], num_words: int = NUM_WORDS) -> DataFrame:
    ids = texts_to_sequences(rows, KEY, "tokens", vocabulary, "ids", vocabulary_rows=num_words, carry=carry)
    return ids.select(KEY, *carry, pad_sequences("ids", length).alias("padded"))


# ------------------------------------------------------------ token jobs


def tokenize_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines(spark, data_dir).select(KEY, tokenize_words("headline").alias("tokens"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(tokenized(spark, data_dir), [KEY], "tokens")


def max_sequence_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_sequence_length(headlines(spark, data_dir).select(tokenize_words("headline").alias("tokens")), "tokens")


def fit_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_headline_vocabulary(tokenized(spark, data_dir))


def texts_to_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tokenized(spark, data_dir)
    vocabulary = fit_headline_vocabulary(rows).cache()
    return texts_to_sequences(rows, KEY, "tokens", vocabulary, "ids", vocabulary_rows=NUM_WORDS)


def pad_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tokenized(spark, data_dir)
    vocabulary = fit_headline_vocabulary(rows).cache()
    return encode(rows, vocabulary, padding_length(rows), [])


def strip_punctuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines(spark, data_dir).select(KEY, strip_punctuation("headline").alias("text"))


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_tokens(tokenized(spark, data_dir), KEY, "tokens", read_table(spark, data_dir, "stop_words"), "word")


def remove_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_tokens(tokenized(spark, data_dir), KEY, "tokens", read_table(spark, data_dir, "entity_names"), "name")


def lemmatize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lemmatize(tokenized(spark, data_dir), KEY, "tokens", read_table(spark, data_dir, "lemma_forms"))


def headline_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline as a padded id sequence, with its label; the vocabulary
    and padding length are stored for scoring."""
    rows = tokenized(spark, data_dir)
    vocabulary = fit_headline_vocabulary(rows).cache()
    length = padding_length(rows)
    model_store.save_version(
        spark,
        f"{dataset_home(spark, data_dir)}/models/headline_encoder",
        None,
        tables={"vocabulary": vocabulary},
        meta={"sequence_length": length, "num_words": NUM_WORDS},
    )
    return encode(rows, vocabulary, length, ["is_sarcastic"]).select(KEY, "padded", F.col("is_sarcastic").alias("label"))


def embed_tokens(spark: SparkSession, data_dir: str, dim: int = EMBEDDING_DIM, min_count: int = 5) -> DataFrame:
    """Word vectors learned from the tokens around each word (no labels), for
    the vocabulary tokens that occur at least ``min_count`` times.

    Neighbours are counted over whole token lists.  A token without any, which
    always stands alone, gets a vector of zeros.  The same headlines give the
    same vectors in every run.
    """
    rows = tokenized(spark, data_dir)
    wanted = fit_headline_vocabulary(rows).where(F.col("n") >= min_count).select("token").cache()
    vectors = token_vectors(rows, "tokens", wanted, dim)
    return wanted.join(vectors, "token", "left").select("token", F.coalesce("vector", F.array_repeat(F.lit(0.0), dim)).alias("vector"))


# ------------------------------------------------------------ the classifier


def store_path(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_home(spark, data_dir)}/models/sarcasm"


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a headline and a label, split by line order into the first
    50,000 (train) and the rest (validation)."""
    rows = tokenized(spark, data_dir).where(F.col("is_sarcastic").isNotNull())
    return split_by_position(rows, [KEY], N_TRAIN)


def train_sarcasm_model(spark: SparkSession, rows: DataFrame):
    """Fit vocabulary, padding length and classifier on the labelled rows'
    training split.  Returns ``(model, vocabulary, length, summary)`` where
    ``summary`` is ``(split, rows, log_loss, accuracy)`` for both splits."""
    vocabulary = fit_headline_vocabulary(rows).cache()
    length = padding_length(rows)
    encoded = encode(rows.withColumn("label", F.col("is_sarcastic").cast("double")), vocabulary, length, ["label", "split"])
    data = stored(encoded)
    train_rows = data.where(F.col("split") == "train").count()
    train = right_sized(data.where(F.col("split") == "train"), train_rows, TEXT_SPREAD).persist()
    try:
        model = text_classifier(TextModelSettings()).fit(train)
        scored = model.transform(data).select("split", "label", vector_to_array("probability")[1].alias("p"))
        summary = stored(split_summary(scored, "split", "label", "p", ["train", "validation"]))
    finally:
        train.unpersist()
    return model, vocabulary, length, summary


def sarcasm_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sarcasm classifier, validate it, and store it with its
    vocabulary and padding length.  Returns ``(split, rows, log_loss,
    accuracy)``; start and end times are reported."""
    job = "sarcasm_detection"
    started = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    model, vocabulary, length, summary = train_sarcasm_model(spark, labelled_rows(spark, data_dir))
    model_store.save_version(
        spark,
        store_path(spark, data_dir),
        model,
        tables={"vocabulary": vocabulary},
        meta={"sequence_length": length, "num_words": NUM_WORDS},
    )
    report(job, started=started, finished=time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
           **{r["split"]: r.asDict() for r in summary.collect()})
    return summary


def site_of(link: str) -> Column:
    """Host of a link in lower case: what stands between ``//`` and the next
    ``/`` or the end; null without ``//``."""
    start = F.instr(link, "//")
    return F.when(start > 0, F.lower(F.substring_index(F.substring(F.col(link), start + 2, F.length(link)), "/", 1)))


def sarcasm_unseen_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled headline with a model that saw no headline of its
    site, to tell sarcasm from the house style of a site.

    Sites are dealt into five groups; vocabulary and classifier for one group
    are fitted on the other four.  The ROC AUC over all rows is reported, and
    the table ``sarcasm_site_auc`` holds it for each site.  Returns ``line_id,
    site, site_group, label, probability, prediction``, the last two null when
    all rows are of one group.
    """
    rows = tokenized(spark, data_dir).where(F.col("is_sarcastic").isNotNull()).select(
        KEY, "tokens", F.col("is_sarcastic").cast("double").alias("label"), site_of("article_link").alias("site")
    )

    def encode_with(seen: DataFrame, wanted: DataFrame, carry: list[str]) -> DataFrame:
        vocabulary = stored(fit_headline_vocabulary(seen))
        return encode(wanted, vocabulary, padding_length(seen), [c for c in carry if c != KEY])

    scored = held_out_probabilities(deal_groups(rows, "site", "site_group"), "site_group", [KEY, "site"], encode_with)
    named = scored.withColumn("site", F.coalesce("site", F.lit("")))
    write_table(exact_auc(named, ["site"], "label", "probability"), f"{dataset_home(spark, data_dir)}/tables/sarcasm_site_auc")
    overall = exact_auc(scored, [], "label", "probability").first()
    report("sarcasm_unseen_sites", auc=overall and overall["auc"])
    return scored.select(
        KEY, "site", "site_group", F.col("label").cast("int").alias("label"), "probability",
        F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("int")).alias("prediction"),
    )


def sarcasm_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new sarcasm model and keep it only when it is strictly more
    accurate than the stored one on the same held-out rows.

    The stored model scores those rows with its own vocabulary and padding
    length.  Rows are the validation split; when it is empty (fewer labelled
    rows than the training size) a stored model stays.
    Returns one row: ``compared_on, rows, challenger_accuracy,
    saved_accuracy, promoted, kept_accuracy``.
    """
    rows = labelled_rows(spark, data_dir)
    model, vocabulary, length, summary = train_sarcasm_model(spark, rows)
    by_split = {r["split"]: r for r in summary.collect()}
    compared_on = "validation"
    held = rows.where(F.col("split") == compared_on).select(KEY, "tokens", F.col("is_sarcastic").cast("double").alias("label"))
    scorer = (model, vocabulary, length, NUM_WORDS)

    def accuracy_of(scored: DataFrame) -> float | None:
        ok = (F.col("prediction").cast("double") == F.col("label")).cast("double")
        return scored.agg(F.avg(ok).alias("a")).first()["a"]

    challenger = accuracy_of(score_with(scorer, held, ["label"]))
    decision = model_store.promote_if_better(
        spark,
        store_path(spark, data_dir),
        model,
        challenger,
        lambda version: accuracy_of(score_with(load_scorer(spark, version), held, ["label"])),
        tables={"vocabulary": vocabulary},
        meta={"sequence_length": length, "num_words": NUM_WORDS},
    )
    report("sarcasm_model_promotion", compared_on=compared_on, **decision)
    return spark.createDataFrame(
        [(compared_on, by_split[compared_on]["rows"], challenger, decision["saved_score"], decision["promoted"], decision["kept_score"])],
        "compared_on string, rows bigint, challenger_accuracy double, saved_accuracy double, "
        "promoted boolean, kept_accuracy double",
    )


def stored_sarcasm_model(spark: SparkSession, data_dir: str) -> str:
    store = store_path(spark, data_dir)
    if model_store.current_version(spark, store) is None:
        sarcasm_detection(spark, data_dir)
    return model_store.current_version(spark, store)


def load_scorer(spark: SparkSession, version: str) -> tuple:
    """(model, vocabulary, padding length, vocabulary bound) of a stored version."""
    meta = model_store.load_meta(spark, version)
    vocabulary = model_store.load_table(spark, version, "vocabulary").cache()
    return model_store.load_model(version), vocabulary, meta["sequence_length"], meta["num_words"]


def score_with(scorer: tuple, rows: DataFrame, carry: list[str]) -> DataFrame:
    """``(line_id, *carry, probability, prediction)`` for tokenised rows."""
    model, vocabulary, length, num_words = scorer
    encoded = encode(rows, vocabulary, length, carry, num_words)
    p = vector_to_array("probability")[1]
    return model.transform(encoded).select(
        KEY, *carry, p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).alias("prediction")
    )


def score_headlines(spark: SparkSession, rows: DataFrame, version: str, carry: list[str]) -> DataFrame:
    """Score tokenised rows with a stored model, its vocabulary and padding
    length (nothing is refitted)."""
    return score_with(load_scorer(spark, version), rows, carry)


def text_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the stored sarcasm model for the validation rows."""
    version = stored_sarcasm_model(spark, data_dir)
    rows = labelled_rows(spark, data_dir).where(F.col("split") == "validation")
    scored = stored(
        score_headlines(spark, rows, version, ["is_sarcastic"]).select(
            KEY, F.col("is_sarcastic").alias("label"), "probability", "prediction"
        )
    )
    row = exact_auc(scored, [], "label", "probability").first()
    report("text_classifier_scores", validation_auc=row["auc"] if row else None)
    return scored


def ingest_headline_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every headlines JSON Lines file matching ``pattern`` with the
    declared schema: ``file_name, line_no, article_link, headline,
    is_sarcastic``."""
    return scan_jsonl_glob(spark, pattern, HEADLINE_SCHEMA).select(
        "file_name", "line_no", "article_link", "headline", "is_sarcastic"
    )


# ------------------------------------------------------- expected results
# DuckDB statements over the input tables (as views under their own names)
# that state the exact result of the jobs above; the tests compare them.
# DuckDB's ``\s`` is ASCII only, so the Unicode white space characters are
# listed: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
_WHITE_SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TOKENS_SQL = f"regexp_extract_all(lower(headline), '[\\pL\\pN]+|[^\\pL\\pN{_WHITE_SPACE}]')"

HEADLINE_TOKENS_SQL = f"SELECT line_id, {_TOKENS_SQL} AS tokens FROM headlines"

PUNCTUATION_STRIPPED_SQL = """SELECT line_id, regexp_replace(headline, '[''",;:]', '', 'g') AS text FROM headlines"""

_EXPLODED_SQL = f"""
  SELECT line_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos
  FROM (SELECT line_id, {_TOKENS_SQL} AS tokens FROM headlines WHERE headline IS NOT NULL)
"""

TOKEN_FIRST_SEEN_SQL = f"""
SELECT token, count(*) AS n, min(struct_pack(l := line_id, p := pos)).l AS first_line_id,
       CAST(min(struct_pack(l := line_id, p := pos)).p AS INTEGER) AS first_pos
FROM ({_EXPLODED_SQL}) GROUP BY token
"""

LONGEST_TOKEN_LIST_SQL = f"""
SELECT CAST(max(len(tokens)) AS INTEGER) AS max_len, count(*) AS rows
FROM (SELECT {_TOKENS_SQL} AS tokens FROM headlines WHERE headline IS NOT NULL)
"""

TOP_TOKENS_SQL = f"""
SELECT token, CAST(token_id AS INTEGER) AS token_id, n FROM (
  SELECT token, n, row_number() OVER (ORDER BY n DESC, first_line_id, first_pos) AS token_id
  FROM ({TOKEN_FIRST_SEEN_SQL}))
WHERE token_id <= 19999
"""

TOKEN_IDS_SQL = f"""
SELECT t.line_id,
       CAST(coalesce(list(v.token_id ORDER BY t.pos) FILTER (WHERE v.token_id IS NOT NULL), []) AS INTEGER[]) AS ids
FROM (
  SELECT line_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos
  FROM (SELECT line_id, {_TOKENS_SQL} AS tokens FROM headlines WHERE headline IS NOT NULL)
  UNION ALL
  SELECT line_id, NULL, NULL FROM headlines WHERE headline IS NOT NULL
) t LEFT JOIN ({TOP_TOKENS_SQL}) v ON v.token = t.token
GROUP BY t.line_id
"""

PADDED_TOKEN_IDS_SQL = f"""
WITH s AS ({TOKEN_IDS_SQL}), n AS ({LONGEST_TOKEN_LIST_SQL})
SELECT line_id,
       CAST(CASE WHEN len(ids) >= n.max_len THEN ids[len(ids) - n.max_len + 1:]
            ELSE list_concat(list_transform(range(n.max_len - len(ids)), lambda x: 0), ids) END AS INTEGER[]) AS padded
FROM s, n
"""


def _without_words_sql(words_sql: str) -> str:
    return f"""
SELECT e.line_id,
       CAST(coalesce(list(e.token ORDER BY e.pos) FILTER (WHERE e.token IS NOT NULL AND w.hit IS NULL), [])
            AS VARCHAR[]) AS tokens
FROM (
  {_EXPLODED_SQL}
  UNION ALL SELECT line_id, NULL, NULL FROM headlines WHERE headline IS NOT NULL
) e LEFT JOIN ({words_sql}) w ON w.hit = e.token
GROUP BY e.line_id
"""


WITHOUT_STOP_WORDS_SQL = _without_words_sql("SELECT DISTINCT word AS hit FROM stop_words")

WITHOUT_ENTITY_NAMES_SQL = _without_words_sql("SELECT DISTINCT name AS hit FROM entity_names")

LEMMATIZED_SQL = f"""
SELECT e.line_id,
       CAST(coalesce(list(coalesce(l.lemma, e.token) ORDER BY e.pos) FILTER (WHERE e.token IS NOT NULL), [])
            AS VARCHAR[]) AS tokens
FROM (
  {_EXPLODED_SQL}
  UNION ALL SELECT line_id, NULL, NULL FROM headlines WHERE headline IS NOT NULL
) e LEFT JOIN lemma_forms l ON l.form = e.token
GROUP BY e.line_id
"""
