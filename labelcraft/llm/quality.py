"""Quality rules: measures of each text, and lines that a host repeats.

Normalised lines are hashed and counted per host over distinct documents.
Lines above the limit are boilerplate; a document that is hardly more than
boilerplate is depleted and rejected.

Copies of one document must not make its own lines look like boilerplate. A
line is therefore counted once for each distinct text, by the hash of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm import words
from labelcraft.llm.storage import stored
from labelcraft.session import read_table

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DIGITS = re.compile(rb"[0-9]+")


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of words found twice or more."""
    if len(hashes) < window:
        return 0
    _, inverse, counts = np.unique(words.shingle_hashes(hashes, window), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(inside)[:-1]))


def measures(text: str | None) -> tuple[int, ...]:
    """The values named in ``MEASURES`` for one text; all 0 for null."""
    data = words.text_bytes(text, lower=False)
    starts, ends = words.word_spans(data)
    in_words = int(np.count_nonzero(words.SPACED[data] & ((data & 0xC0) != 0x80)))
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            duplicates += line in seen
            seen.add(line)
    return len(starts), in_words, int(np.count_nonzero(SYMBOLS[data])), duplicates, repeated_words(words.span_hashes(data, starts, ends))


def line_words(text: str | None) -> dict[int, int]:
    """Words on each distinct normalised line, by its hash: white space is
    collapsed, ASCII is in lower case and numbers count as equal."""
    found: dict[int, int] = {}
    for line in (text or "").encode("utf-8", "replace").lower().split(b"\n"):
        parts = line.split()
        if parts:
            key = xxhash.xxh3_64_intdigest(DIGITS.sub(b"0", b" ".join(parts))) - 2**63
            found[key] = found.get(key, 0) + len(parts)
    return found


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            lines = line_words(text)
            rows.append((*measures(text), list(lines), list(lines.values())))
        result = pd.DataFrame(rows, columns=[*MEASURES, "lines", "line_words"])
        yield pd.concat([batch[["id", "digest", "host"]].reset_index(drop=True), result], axis=1).astype({"id": "Int64"})


def rated_documents(documents: DataFrame, max_documents: int = 20, min_own_percent: int = 20, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict of each row of ``documents(doc_id, source, text)``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated three-word windows. Others
    are kept unless less than ``min_own_percent`` of their words remain once
    lines found in over ``max_documents`` documents of the same ``source`` are
    removed; exact copies count as one document. ``digest`` tells rows of the same id apart. A null text has no
    words and fails; null sources form one host; repeated rows get equal
    results. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest"), F.coalesce("source", F.lit("")).alias("host"), "text"
    )
    schema = "id long, digest long, host string, " + "".join(f"{m} long, " for m in MEASURES)
    measured = stored(texts.mapInPandas(_measured, schema + "lines array<long>, line_words array<long>"))

    lines = measured.select("id", "digest", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    lines = lines.select("id", "digest", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("digest").alias("documents"))
    common = stored(counts.where(F.col("documents") > max_documents).select("host", "line"))
    removed = lines.distinct().join(common, ["host", "line"]).groupBy("id", "digest", "host").agg(F.sum("words").alias("common_words"))

    rows = measured.alias("m").join(stored(removed).alias("r"), F.expr("m.id <=> r.id and m.digest = r.digest and m.host = r.host"), "left")
    rows = rows.select("m.id", "m.digest", *MEASURES, F.coalesce("common_words", F.lit(0)).alias("common_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    own = 100 * (F.col("n_words") - F.col("common_words")) >= min_own_percent * F.col("n_words")
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~failed & own)
    return rows.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of all ``documents``."""
    rated = rated_documents(read_table(spark, data_dir, "documents"))
    return rated.select("doc_id", *MEASURES, "base_failed", "kept", "common_words")
