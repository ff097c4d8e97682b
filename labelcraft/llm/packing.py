"""Packing tokenized documents into sequences of fixed length.

Texts are tokenized in parallel and cut only where they exceed a sequence.
Pieces are dealt at random into shards of bounded size. Each shard is packed
best fit first; a local search then empties sequences by moving and exchanging
pieces. Sequences that are still underfull meet again in fewer shards.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.encoding import text_encoder
from labelcraft.llm.storage import stored
from labelcraft.session import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARD_PIECES = 1 << 14
DONORS = 64


def _pieces(tokenizer_file: str, capacity: int, keep_ids: bool) -> Callable:
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer_file), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part, rows = batch.iloc[k : k + 1000], []
                for doc_id, ids in zip(part["doc_id"], encode([(t or "").encode("utf-8", "replace") for t in part["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((row, doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
                        row += 1
                yield pd.DataFrame(rows, columns=["row", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]).astype({"doc_id": "Int64"})

    return pieces


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that has room."""
    bins, spaces = np.empty(len(lengths), dtype=np.int64), []
    count = 0
    for k in np.argsort(-lengths, kind="stable"):
        at = bisect_left(spaces, (lengths[k], -1))
        if at < len(spaces):
            space, bins[k] = spaces.pop(at)
        else:
            space, bins[k], count = capacity, count, count + 1
        if space > lengths[k]:
            insort(spaces, (int(space - lengths[k]), int(bins[k])))
    return bins


def _best_exchange(out: np.ndarray, into: np.ndarray, room: np.ndarray) -> tuple[int, int, int] | None:
    """Largest gain from giving ``out[i]`` for ``into[j]`` where the gain fits the room."""
    best = None
    for i, size in enumerate(out):
        gain = np.where((size > into) & (size - into <= room), size - into, 0)
        j = int(gain.argmax()) if len(gain) else 0
        if len(gain) and gain[j] > 0 and (best is None or gain[j] > best[0]):
            best = (int(gain[j]), i, j)
    return best


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins while the free space of underfull ones allows it.

    The emptiest bin gives pieces to fuller ones: by a move, in exchange for a
    smaller piece, or two pieces for one. If it can't, the next bin tries, which
    may open a way for the first. Each step makes the sum of squared fills
    larger, so the search ends; it also does once ``DONORS`` bins in a row fail.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, minlength=int(bins.max(initial=-1)) + 1).astype(np.int64)
    tried: list[int] = []
    while True:
        free = np.where((fill > 0) & (fill < capacity), capacity - fill, 0)
        emptiest = int(free.argmax()) if len(free) else 0
        if not len(free) or free.sum() - free[emptiest] < fill[emptiest] or len(tried) == DONORS:
            return bins
        waiting = free.copy()
        waiting[tried] = 0
        donor = int(waiting.argmax())
        if not waiting[donor]:
            return bins
        fuller = (free > 0) & (fill >= fill[donor])
        fuller[donor] = False
        own, others, targets = np.flatnonzero(bins == donor)[:64], np.flatnonzero(fuller[bins]), np.flatnonzero(fuller)
        pairs = [(a, b) for n, a in enumerate(own) for b in own[n + 1 :]]
        sums = np.array([lengths[a] + lengths[b] for a, b in pairs], dtype=np.int64)
        move = _best_exchange(lengths[own], np.zeros(len(targets), dtype=np.int64), free[targets])
        one, two = (_best_exchange(x, lengths[others], free[bins[others]]) for x in (lengths[own], sums))
        if move:
            given, taken, target = [own[move[1]]], [], targets[move[2]]
        elif one and (not two or one[0] >= two[0]):
            given, taken, target = [own[one[1]]], [others[one[2]]], bins[others[one[2]]]
        elif two:
            given, taken, target = list(pairs[two[1]]), [others[two[2]]], bins[others[two[2]]]
        else:
            tried.append(donor)
            continue
        tried = []
        bins[given], bins[taken] = target, donor
        gain = int(lengths[given].sum() - lengths[taken].sum())
        fill[target] += gain
        fill[donor] -= gain


def _packed(capacity: int) -> Callable:
    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        lengths = shard["length"].to_numpy(np.int64)
        shard["bin"] = local_search(lengths, best_fit(lengths, capacity), capacity)
        groups = shard.groupby("bin")
        shard["offset"] = groups["length"].cumsum() - shard["length"]
        shard["sequence_id"] = groups["row"].transform("min")
        shard["fill"] = groups["length"].transform("sum")
        return shard[["row", "length", "sequence_id", "offset", "fill"]]

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``row, sequence_id, offset`` for each of ``pieces(row, length)``.

    ``row`` must be unique and lengths lie between 1 and ``capacity``.
    """
    schema = "row long, length long, sequence_id long, offset long, fill long"
    left, done = pieces.select("row", "length"), None
    shards = -(-left.count() // shard_pieces)
    while True:
        shard = F.pmod(F.xxhash64("row", F.lit(shards)), F.lit(max(1, shards)))
        # A given number of partitions keeps adaptive execution from merging the small shards into one task.
        dealt = left.withColumn("shard", shard).repartition(max(1, shards), "shard")
        packed = stored(dealt.groupBy("shard").applyInPandas(_packed(capacity), schema))
        # Each shard leaves a few sequences that only pieces of other shards can fill.
        open_rows = packed.where(F.col("fill") < 0.95 * capacity)
        count = open_rows.count() if shards > 1 else 0
        full = packed if not count else packed.where(F.col("fill") >= 0.95 * capacity)
        done = full if done is None else done.unionByName(full)
        if not count:
            return done.select("row", "sequence_id", "offset")
        left, shards = open_rows.select("row", "length"), min(shards - 1, -(-count // shard_pieces))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Sequences of at most ``capacity`` tokens from ``documents(doc_id, text)``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, and with ``keep_ids`` the token ids as little-endian 32-bit
    integers. Every text ends with the id ``END_OF_DOCUMENT``, so a null or
    empty one is a piece of one token. Repeated rows are packed each for
    itself. ``tokenizer_file`` must be readable on every executor. Other
    columns are ignored.
    """
    schema = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInPandas(_pieces(tokenizer_file, capacity, keep_ids), schema))
    placed = pieces.join(pack_pieces(pieces, capacity), "row")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 4,096 tokens of the 49k-word vocabulary."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
