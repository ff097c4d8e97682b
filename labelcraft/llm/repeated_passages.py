"""Passages of 50 bytes or more that an earlier document already has.

Whether a 50-byte string starts in an earlier document is decided by sorting
the suffixes that begin with it, reduced to a 64-bit name of those 50 bytes,
and comparing neighbours. Most suffixes are unique and never leave their task:

1. From every 50 bytes at least one 28-byte *anchor* is chosen, the one with
   the smallest hash, so equal strings choose equal anchors. A fixed-size bit
   map records the anchors that several texts have.
2. Only suffixes whose anchor is in the map go on, in *pieces*: suffixes that
   follow each other in a text mostly share their anchor, and so travel as one
   short stretch of text. Equal suffixes have equal anchors, which decide on the
   partition. A few anchors that very many texts have would fill one partition;
   their suffixes travel singly and are spread by name.
3. Each task first settles whole pieces that repeat among its own documents; the
   suffixes of all others are named and sorted in partitions of bounded size.
4. Documents drop all bytes that their repeated strings cover.

Whole copies of a text are told apart beforehand by their digest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from labelcraft.llm import words
from labelcraft.llm.rows import packed, unpacked
from labelcraft.llm.storage import stored, with_group_min
from labelcraft.operators.joins import broadcast_if_small
from labelcraft.session import read_table

MIN_BYTES = 50
ANCHOR_BYTES = 28
MAP_BITS = 1 << 28  # 32 MB; a fuller map lets more suffixes through, with equal results
MAP_PARTS = 256
# Anchors are counted in this many places for each bit, so few meet by chance.
PLACES_PER_BIT = 32
PART_PLACES = MAP_BITS * PLACES_PER_BIT // MAP_PARTS
BLOCK_BYTES = 1 << 20
SORTED_AT_ONCE = 1_500_000
SETTLED_BYTES = 1 << 25
# Suffixes of anchors that at least this many documents have are spread by name.
OFTEN = 10_000
# In the packed places of a batch, the lower bits hold the logarithm of the number of documents.
COUNT_BITS = 7
MAX_BROADCAST_BYTES = 1 << 26
NO_ID = np.iinfo(np.int64).max

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CODES = words.mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Documents in blocks of about BLOCK_BYTES, with their bytes and end offsets."""
    texts = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
    ends = np.cumsum([len(t) for t in texts])
    for _, rows in pd.Series(range(len(texts))).groupby(ends // BLOCK_BYTES):
        part = texts[rows.iloc[0] : rows.iloc[-1] + 1]
        yield batch.iloc[rows].assign(place=rows.to_numpy()), np.frombuffer(b"".join(part), dtype=np.uint8), np.cumsum([len(t) for t in part])


class Names:
    """Names of all strings of a given length in one block of bytes."""

    def __init__(self, data: np.ndarray):
        powers = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(data), base, np.uint64)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers(_STEP)[:-1], dtype=np.uint64)])
        self.back = powers(_BACK)

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        return words.mix((self.sums[starts + size] - self.sums[starts]) * self.back[starts])


def _windows_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - size + 1], ahead[size - 1 : len(values)])


def anchored_strings(names: Names, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all MIN_BYTES long strings inside the documents of a block,
    the name of the anchor of each, and the document it lies in."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if len(owner) < MIN_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = names.at(np.arange(len(owner) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    chosen = _windows_min(values, MIN_BYTES - ANCHOR_BYTES + 1)
    starts = np.arange(len(chosen))
    starts = starts[starts + MIN_BYTES <= ends[owner[starts]]]
    return starts, chosen[starts], owner[starts]


def _anchor_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors as places in the bit map, by part of the map, and about how many
    documents of the batch have each."""
    for batch in batches:
        found = []
        for _, data, ends in _blocks(batch):
            _, values, owner = anchored_strings(Names(data), ends)
            change = (np.diff(values, prepend=values[:1] + np.uint64(1)) != 0) | (np.diff(owner, prepend=-1) != 0)
            places, owner = (values[change] % np.uint64(MAP_BITS * PLACES_PER_BIT)).astype(np.int64), owner[change]
            order = np.lexsort((owner, places))
            places, owner = places[order], owner[order]
            distinct = (np.diff(places, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
            found.append(places[distinct])
        places, counts = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        cuts = np.searchsorted(places, np.arange(MAP_PARTS + 1) * PART_PLACES)
        packed_places = ((places % PART_PLACES << COUNT_BITS) + np.log2(counts).astype(np.int64)).astype(np.uint32)
        yield pd.DataFrame({"part": range(MAP_PARTS), "places": [packed_places[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _map_part(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One part of the bit map from the anchors of all batches, read in turn,
    and the bits of anchors that very many documents have."""
    once, again, part = np.zeros(PART_PLACES, dtype=bool), np.zeros(MAP_BITS // MAP_PARTS, dtype=bool), None
    documents = np.zeros(len(again), dtype=np.int64)
    for rows in parts:
        part = int(rows["part"].iloc[0])
        for packed_places in rows["places"]:
            places = np.frombuffer(packed_places, dtype=np.uint32)
            counts, places = 1 << (places & ((1 << COUNT_BITS) - 1)).astype(np.int64), places >> COUNT_BITS
            again[places[(counts > 1) | once[places]] // PLACES_PER_BIT] = True
            once[places] = True
            np.add.at(documents, places // PLACES_PER_BIT, counts)
    often = np.flatnonzero(documents >= OFTEN) + part * len(again)
    yield pd.DataFrame({"part": [part], "bits": [np.packbits(again).tobytes()], "often": [often.tobytes()]})


def repeated_anchor_map(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each anchor that two or more of ``texts(text)`` have, and the
    places of the bits of those that very many have, in order."""
    parts = texts.select("text").mapInPandas(_anchor_parts, "part int, places binary")
    rows = parts.groupBy("part").applyInPandas(_map_part, "part int, bits binary, often binary").toPandas().sort_values("part")
    found = dict(zip(rows["part"], rows["bits"]))
    bits = np.frombuffer(b"".join(found.get(k, bytes(MAP_BITS // MAP_PARTS // 8)) for k in range(MAP_PARTS)), dtype=np.uint8)
    return bits, np.frombuffer(b"".join(rows["often"]), dtype=np.int64)


def _settled(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by name: which suffixes an earlier document has, and which
    belong to the first document with their name."""
    order = np.lexsort((ids, names))
    fresh = np.diff(names[order], prepend=names[order][:1] + np.uint64(1)) != 0
    first = ids[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(ids) else ids
    later = ids[order] > first
    return order[later], order[~later]


def _spans(docs: np.ndarray, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Stretches of documents, given in text order, with those that touch joined."""
    fresh = (np.diff(owners, prepend=-1) != 0) | (starts > np.concatenate([ends[:1], ends[:-1]]))
    last = np.append(fresh[1:], True)[: len(fresh)]
    return pd.DataFrame({"id": docs[owners[fresh], 0], "digest": docs[owners[fresh], 1], "start": starts[fresh], "end": ends[last]})


def _compressed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _restored(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches that begin at ``starts``, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Pieces(NamedTuple):
    """Stretches of a block of texts in which repeated anchors begin suffixes."""

    data: np.ndarray
    starts: np.ndarray
    counts: np.ndarray  # of suffixes
    keys: np.ndarray  # equal for equal suffixes
    names: np.ndarray  # of the whole stretch
    owners: np.ndarray
    places: np.ndarray  # in the document


def _pieces(rows: pd.DataFrame, data: np.ndarray, ends: np.ndarray, bits: np.ndarray, often: np.ndarray) -> Pieces:
    named = Names(data)
    starts, anchors, owners = anchored_strings(named, ends)
    spots = (anchors % np.uint64(MAP_BITS * PLACES_PER_BIT) // np.uint64(PLACES_PER_BIT)).astype(np.int64)
    repeated = np.flatnonzero((bits[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8)) & 1)
    starts, anchors, owners, spots = starts[repeated], anchors[repeated], owners[repeated], spots[repeated]
    fresh = (np.diff(starts, prepend=-2) != 1) | (np.diff(anchors, prepend=anchors[:1]) != 0)
    single = np.isin(spots[fresh], often)
    first = np.flatnonzero(fresh | single[np.cumsum(fresh) - 1])
    counts = np.diff(first, append=len(starts))
    single = np.isin(spots[first], often)
    starts, anchors, owners = starts[first], anchors[first], owners[first]
    names = named.at(starts, counts + MIN_BYTES - 1)
    begins = np.concatenate([[0], ends[:-1]])
    return Pieces(data, starts, counts, np.where(single, names, anchors), names, rows["place"].to_numpy()[owners], starts - begins[owners])


def _suspects(known, partitions: int) -> Callable:
    """Repeated pieces that a task settles by itself, and the first of each
    for the partition that sorts its suffixes."""

    def settled(blocks: list[Pieces], docs: np.ndarray) -> pd.DataFrame:
        data, starts, counts, keys, names, owners, places = map(np.concatenate, zip(*blocks))
        sizes = counts + MIN_BYTES - 1
        later, first = map(np.sort, _settled(names, docs[owners, 0]))
        done = _spans(docs, owners[later], places[later], places[later] + sizes[later])
        rows = [(int(docs[0, 1]) % partitions, None, _compressed(done.to_numpy(np.int64)), None, None)] if len(done) else []
        part = (keys[first] % np.uint64(partitions)).astype(np.int64)
        # In text order, neighbours are alike and compress well.
        first = first[np.argsort(part, kind="stable")]
        cuts = np.searchsorted(np.sort(part), np.arange(partitions + 1))
        for k, own in ((k, first[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a):
            present, owner = np.unique(owners[own], return_inverse=True)
            text, steps = data[_stretches(starts[own], sizes[own])], np.diff((owner.astype(np.int64) << 32) | places[own], prepend=0)
            rows.append((k, *map(_compressed, (text, steps, counts[own], docs[present].T))))
        return pd.DataFrame(rows, columns=COLUMNS)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, often = known.value
        for batch in batches:
            docs, held, size = batch[["id", "digest"]].to_numpy(np.int64), [], 0
            for rows, data, ends in _blocks(batch):
                pieces = _pieces(rows, data, ends, bits, often)
                held.append(pieces._replace(starts=pieces.starts + size))
                size += len(data)
                if size > SETTLED_BYTES:
                    yield settled(held, docs)
                    held, size = [], 0
            if held:
                yield settled(held, docs)

    return suspects


COLUMNS = ["part", "text", "places", "counts", "documents"]


def _suffix_names(text: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Names of all suffixes of pieces that lie one after another in ``text``."""
    ends = np.cumsum(counts + MIN_BYTES - 1)
    for _, block in pd.Series(range(len(counts))).groupby(ends // BLOCK_BYTES):
        a, b = block.iloc[0], block.iloc[-1] + 1
        starts = ends[a:b] - counts[a:b] - MIN_BYTES + 1
        yield Names(text[starts[0] : ends[b - 1]]).at(_stretches(starts - starts[0], counts[a:b]), MIN_BYTES)


def _sorted_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches of one partition, beside those that were settled before."""
    done, rows = rows[rows["text"].isna()], rows[rows["text"].notna()]
    found = [pd.DataFrame(_restored(x).reshape(-1, 4), columns=SPAN) for x in done["places"]]
    if len(rows):
        docs, names, owners, places, first = [], [], [], [], 0
        for text, steps, counts, documents in rows[["text", "places", "counts", "documents"]].itertuples(index=False, name=None):
            counts, at = _restored(counts), np.cumsum(_restored(steps))
            names += _suffix_names(_restored(text, np.uint8), counts)
            owners.append(np.repeat((at >> 32) + first, counts))
            places.append(_stretches(at & 0xFFFFFFFF, counts))
            docs.append(_restored(documents).reshape(2, -1).T)
            first += len(docs[-1])
        docs, names, owners, places = map(np.concatenate, (docs, names, owners, places))
        later = np.sort(_settled(names, docs[owners, 0])[0])
        found.append(_spans(docs, owners[later], places[later], places[later] + MIN_BYTES))
    return pd.concat(found)


SPAN = ["id", "digest", "start", "end"]


@F.pandas_udf(BinaryType())
def _runs(spans: pd.Series) -> pd.Series:
    """Starts and ends of the bytes that repeated strings cover, from stretches
    of them as ``start << 32 | end``."""

    def merged(found: np.ndarray) -> bytes:
        found = np.sort(found)
        starts, ends = found >> 32, np.maximum.accumulate(found & 0xFFFFFFFF)
        apart = starts[1:] > ends[:-1]
        return np.stack([starts[np.append(True, apart)], ends[np.append(apart, True)]], axis=1).tobytes()

    return spans.map(merged)


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """What stays of each text, and how much goes in how many runs; empty runs
    mark a copy, which goes whole."""
    rows = []
    for text, found in zip(texts, runs):
        data = (text or "").encode("utf-8", "replace")
        gone = np.zeros((0, 2), np.int64) if found is None else np.frombuffer(found, np.int64).reshape(-1, 2) if len(found) else np.array([[0, len(data)]])
        bounds = [0, *gone.ravel().tolist(), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        rows.append((kept, len(data), len(data) - len(kept), len(gone)))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` with the bytes ``kept`` of each text,
    and ``n_bytes, n_removed, n_spans``.

    A byte goes if a string of ``MIN_BYTES`` bytes that covers it also starts in
    a document with a smaller ``doc_id``. Strings never reach across documents
    and are judged on the texts as given. What is kept may end inside a
    character, so it is binary. A null text has no bytes. Rows that share an id
    take nothing from each other; a row without an id counts as later than all
    others. New columns replace input columns of the same name.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("id"), F.xxhash64("text").alias("digest"), "text")
    texts = texts.where(F.octet_length("text") >= MIN_BYTES)
    firsts = with_group_min(texts.select("id", "digest", F.md5("text").alias("whole")), ["whole"], "id", "first")
    copies = stored(firsts.where("id > first").select("id", "digest").distinct())
    originals = texts.join(broadcast_if_small(copies), ["id", "digest"], "left_anti")

    known = spark.sparkContext.broadcast(repeated_anchor_map(originals))
    size = originals.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(size // (4 * SORTED_AT_ONCE)) + 1
    found = originals.mapInPandas(_suspects(known, partitions), "part long, text binary, places binary, counts binary, documents binary")
    repeated = found.groupBy("part").applyInPandas(_sorted_part, "id long, digest long, start long, end long")
    spans = F.collect_list(F.shiftleft("start", 32).bitwiseOR(F.col("end")))
    repeated = repeated.groupBy("id", "digest").agg(spans.alias("spans")).select("id", "digest", _runs("spans").alias("runs"))
    marks = stored(repeated.unionByName(copies.select("id", "digest", F.lit(b"").alias("runs"))))
    marked = marks.agg(F.sum(F.octet_length("runs") + 64)).first()[0] or 0
    marks = F.broadcast(marks) if marked <= MAX_BROADCAST_BYTES else marks

    rows = packed(documents, id=F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))), digest=F.xxhash64("text"))
    rows = rows.join(marks, ["id", "digest"], "left")
    cut = F.pandas_udf(_cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    done = rows.select("row", cut(F.col("row").getField("text"), "runs").alias("cut"))
    return unpacked(done, documents.columns, **{name: F.col("cut").getField(name) for name in ("kept", "n_bytes", "n_removed", "n_spans")})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all ``documents``, with a digest of what is kept."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
