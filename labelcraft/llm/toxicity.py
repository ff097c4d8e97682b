"""Toxicity by compression distance.

Two zstandard dictionaries share a background of common words. One adds what
is typical of toxic texts, the other as much of what ordinary texts use. Both
compress the same windows of a text: where the toxic one needs fewer bytes,
each word of the window is compressed by itself in a fixed frame. A word that
the dictionary holds whole comes out as short as can be, which tells it from
one that only shares letters. Rare words are weak evidence alone, so different
ones are counted together, and frequent ones, which a third dictionary holds,
once more by themselves. A logistic curve fitted on labelled texts turns the
counts and gains into a calibrated score.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.storage import stored
from labelcraft.llm.tokens import alphanumeric_words
from labelcraft.session import read_table

# Labelled texts that a model is fitted on at most, chosen by a hash of their id.
LABELLED_ROWS = 20_000
WINDOW_BYTES, OVERLAP_BYTES = 64, 14
LEVEL = 4
BACKGROUND_BYTES = 8_000
FRAME_BYTES = 24
# Turns all that separates words into spaces; bytes beyond ASCII belong to words.
SPACED = bytes(b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(256))
TOXIC_THRESHOLD = 0.7


@dataclass(frozen=True)
class CompressionModel:
    """Contents of the dictionaries and the weights of the logistic curve."""

    toxic: bytes
    ordinary: bytes
    frequent: bytes
    weights: tuple[float, ...] = ()


def _sizes(content: bytes) -> Callable[[bytes], int]:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, **options).compress
    return lambda data: len(compress(data))


def evidence(model: CompressionModel) -> Callable[[str | None], list[float]]:
    """A function from a text to the features of its compression gains."""
    toxic, ordinary, frequent = _sizes(model.toxic), _sizes(model.ordinary), _sizes(model.frequent)
    frame = b" " + model.ordinary[-FRAME_BYTES:]
    whole = min((toxic(b" " + word + frame) for word in model.toxic.split()[:20]), default=0)

    def features(text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "replace").lower().translate(SPACED)
        starts = range(0, max(1, len(data)), WINDOW_BYTES - OVERLAP_BYTES)
        gains, typical, strong = [], {}, set()
        for start in starts:
            window = data[start : start + WINDOW_BYTES]
            if ordinary(window) > toxic(window):
                for word in window.split():
                    size = toxic(b" " + word + frame)
                    gains.append(ordinary(b" " + word + frame) - size)
                    if size <= whole:
                        typical[word] = gains[-1]
                        if gains[-1] > 0 and frequent(b" " + word + frame) <= size:
                            strong.add(word)
        clear, likely = sum(g >= 4 for g in gains), sum(g >= 3 for g in gains)
        distinct = [sum(g >= least for g in typical.values()) for least in (1, 2, 3, 4)]
        shares = [20 * n / len(starts) for n in (distinct[1], clear, likely)]
        return [*np.log1p([*distinct, clear, len(strong)]).tolist(), float(len(strong) > 0), float(distinct[1] > 0), float(distinct[1] > 1), *shares]

    return features


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the constant first, by penalised maximum likelihood."""
    weights = np.zeros(features.shape[1] + 1)
    rows = np.column_stack([np.ones(len(features)), features])
    for _ in range(50):
        p = _logistic(features, weights)
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curvature, rows.T @ (labels - p) - penalty * weights)
    return weights


def _dictionaries(labelled: DataFrame, min_texts: int = 4, min_lift: float = 8.0, frequent_share: float = 0.05) -> CompressionModel | None:
    """Dictionaries from the words of labelled texts; None unless both labels occur.

    A word is typical if ``min_texts`` toxic texts hold it and its share of them
    is ``min_lift`` times that of ordinary texts. No share is asked for, which
    words of the less frequent languages could not reach; those that
    ``frequent_share`` of the toxic texts hold are also kept apart.
    """
    toxic, ordinary = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not ordinary:
        return None
    words = labelled.select("toxic", F.explode(F.array_distinct(alphanumeric_words(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    counts = stored(counts.where(F.length("word") <= 40))
    lift = F.col("t") / toxic >= min_lift * (F.col("o") + 1) / ordinary
    lift &= F.col("t") >= min_texts
    top = lambda frame, count, n: [r["word"] for r in frame.orderBy(F.desc(count), "word").limit(n).collect()]
    typical = " ".join(top(counts.where(lift), "t", 20_000)).encode()
    frequent = " ".join(top(counts.where(lift & (F.col("t") >= frequent_share * toxic)), "t", 20_000)).encode()
    common = " ".join(reversed(top(counts.where(~lift), "o", 4000))).encode()
    background, more = common[-BACKGROUND_BYTES:], common[:-BACKGROUND_BYTES]
    filler = (more or b" ")[-len(typical) :].rjust(len(typical)) if typical else b""
    return CompressionModel(*(b" " + own + b" " + background for own in (typical, filler, frequent)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> CompressionModel | None:
    """Fit a model on at most ``rows`` of the texts in ``documents(doc_id,
    text)`` that ``labels(doc_id, toxic)`` marks 0 or 1; None unless both occur.

    Copies of a text count once. Rows without id, text or label are not used;
    an id with several labels counts as toxic.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = stored(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    labelled = stored(labelled.select("text", "toxic").dropDuplicates(["text"]))
    model = _dictionaries(labelled)
    if model is None:
        return None

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = evidence(model)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [features(t) for t in batch["text"]]})

    found = labelled.mapInPandas(measured, "toxic double, features array<double>").toPandas()
    weights = fit_logistic(np.stack(found["features"]), found["toxic"].to_numpy(float))
    return replace(model, weights=tuple(weights))


def scored_toxicity(documents: DataFrame, model: CompressionModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for each
    row of ``documents(doc_id, text)``.

    A null text scores as an empty one. Without a model every score is 0.
    Repeated rows get equal scores. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, weights = evidence(model), np.array(model.weights)
        for batch in batches:
            rows = np.array([features(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": _logistic(rows, weights)})

    return texts.mapInPandas(scored, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model that never saw a third of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scores = scored_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))
