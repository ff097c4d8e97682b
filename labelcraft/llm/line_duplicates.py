"""Lines that many documents repeat, found with two Bloom filters.

The first filter holds the lines seen once, the second those seen again. Every
task fills a pair for its own documents and the pairs are merged: a line is in
the merged second filter if it was in either second filter, or in both first
ones. Filters never forget a line, so only lines that the second one knows
(true repeats and rare false alarms) are shuffled for the exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.rows import packed, unpacked
from labelcraft.llm.storage import stored
from labelcraft.session import read_table

# 4 MB for each filter. With more than some ten million distinct lines, false
# alarms become frequent: more lines are shuffled, and the result is the same.
FILTER_BITS = 1 << 25
SEGMENT_BITS = 1 << 20
MERGED_AT_ONCE = 64

BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None if it is too short."""
    key = line.strip(BLANK).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    return [line_key(line, min_chars) for line in (text or "").encode("utf-8", "replace").split(b"\n")]


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two filter bits of each 128-bit digest."""
    return (keys.reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def _filled_filters(min_chars: int, bits: int) -> Callable:
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
        for batch in batches:
            found = b"".join(key for text in batch["text"] for key in set(_keys(text, min_chars)) if key)
            keys, counts = np.unique(np.frombuffer(found, dtype="V16"), return_counts=True)
            places = _places(np.frombuffer(keys.tobytes(), dtype=np.uint64), bits)
            repeated = (counts > 1) | once[places].all(axis=1)
            again[places[repeated]] = True
            once[places] = True
        pack = lambda flags: [zlib.compress(np.packbits(part), 1) for part in np.split(flags, bits // SEGMENT_BITS)]
        yield pd.DataFrame({"segment": range(bits // SEGMENT_BITS), "part": TaskContext.get().partitionId(), "once": pack(once), "again": pack(again)})

    return fill


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    once = again = np.zeros(SEGMENT_BITS // 8, dtype=np.uint8)
    for first, second in zip(parts["once"], parts["again"]):
        first, second = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in (first, second))
        again, once = again | second | (once & first), once | first
    part = parts["part"].iloc[0] // MERGED_AT_ONCE
    return pd.DataFrame({"segment": [parts["segment"].iloc[0]], "part": [part], "once": [zlib.compress(once, 1)], "again": [zlib.compress(again, 1)]})


def twice_seen_filter(texts: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Filter bits of all lines that stand in two or more rows of ``texts(text)``."""
    schema = "segment long, part long, once binary, again binary"
    parts = stored(texts.select("text").mapInPandas(_filled_filters(min_chars, bits), schema))
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        groups = parts.groupBy("segment", F.floor(F.col("part") / MERGED_AT_ONCE))
        parts = stored(groups.applyInPandas(_merged, schema))
    segments = {r["segment"]: zlib.decompress(r["again"]) for r in parts.select("segment", "again").collect()}
    empty = bytes(SEGMENT_BITS // 8)
    return np.frombuffer(b"".join(segments.get(k, empty) for k in range(bits // SEGMENT_BITS)), dtype=np.uint8)


def _suspected(known, min_chars: int, bits: int) -> Callable:
    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = np.unpackbits(known.value).view(bool)
        for batch in batches:
            keys = [list({key for key in _keys(text, min_chars) if key}) for text in batch["text"]]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            digests = np.array([key for found in keys for key in found], dtype=object)
            hit = again[_places(np.frombuffer(b"".join(digests), dtype=np.uint64), bits)].all(axis=1)
            yield pd.DataFrame({"id": batch["id"].to_numpy()[rows[hit]], "digest": batch["digest"].to_numpy()[rows[hit]], "key": digests[hit]}).astype({"id": "Int64"})

    return suspect


def _dropping(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, keys):
            lines = (text or "").split("\n")
            if dropped is None:
                rows.append((text or "", len(lines), 0))
                continue
            dropped = set(dropped)
            kept = [line for line, key in zip(lines, _keys(text, min_chars)) if key not in dropped]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return drop


def without_repeated_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``documents(doc_id, text, ...)`` without the lines that many documents share.

    Lines are compared without outer white space and ASCII case. One of at
    least ``min_chars`` characters that stands in ``min_documents`` or more
    documents stays only in the document with the largest ``doc_id``; there,
    all its places stay. Columns ``n_lines`` (before) and ``n_dropped`` are
    added, or replaced if the input has such names; all others are kept.

    A null text counts as one empty line and becomes the empty text. Rows that
    share an id count as one document. A row without an id counts as none: it
    loses repeated lines and never holds the one that stays.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("digest"))
    known = spark.sparkContext.broadcast(twice_seen_filter(texts, min_chars, filter_bits))
    suspects = stored(texts.mapInPandas(_suspected(known, min_chars, filter_bits), "id long, digest long, key binary"))

    counts = suspects.groupBy("key").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("holder"))
    repeated = stored(counts.where(F.col("documents") >= min_documents).select("key", "holder"))
    dropped = suspects.join(repeated, "key").where("id is null or id <> holder")
    dropped = stored(dropped.groupBy("id", "digest").agg(F.collect_set("key").alias("keys")))

    rows = packed(documents, id=F.col("doc_id").cast("long"), digest=F.xxhash64("text")).alias("r")
    rows = rows.join(dropped.alias("d"), F.expr("r.id <=> d.id and r.digest = d.digest"), "left").select("row", "keys")
    done = rows.select("row", _dropping(min_chars)(F.col("row").getField("text"), "keys").alias("done"))
    return unpacked(done, documents.columns, text=F.col("done.text"), n_lines=F.col("done.n_lines"), n_dropped=F.col("done.n_dropped"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of all ``documents``, with a digest of what is kept."""
    kept = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
