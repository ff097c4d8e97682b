"""Near-duplicate documents by MinHash signatures.

1. Each text becomes its set of word shingles and ``BANDS * ROWS`` minima of
   universal hash functions over that set.
2. Documents with equal sets are represented by their smallest id.
3. Representatives that agree on all minima of a band meet in a bucket.  Each
   bucket elects its most typical member; the others are compared with it
   alone, so a bucket of any size costs one comparison per member.
4. In buckets that still hold several components, documents stay only if one
   of their rarest shingles is also among the rarest of another component:
   without one, no two sets can overlap enough. So pages built on one template
   drop out. The members outside a bucket's largest component are compared with
   all that are left, in blocks of bounded size.
5. Links are confirmed on the full shingle sets, and components follow from
   them by alternating large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from labelcraft.llm import words
from labelcraft.llm.components import connected_components
from labelcraft.llm.storage import stored, with_group_min
from labelcraft.operators.joins import broadcast_if_small
from labelcraft.session import read_table

SHINGLE_WORDS = 5
# A pair at similarity 0.85 misses all 27 bands of 5 minima about once in 8 million.
BANDS, ROWS = 27, 5
# Estimates this far under the limit (4.5 standard errors) rule a pair out.
ESTIMATE_SLACK = 0.14
BLOCK = 512
# Shingles are counted in this many places. Several may share one, which only
# makes the order by frequency less exact, not the result.
COUNTED_PLACES = 1 << 20

_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty without words."""
    data = words.text_bytes(text)
    return np.unique(words.shingle_hashes(words.span_hashes(data, *words.word_spans(data)), SHINGLE_WORDS))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a non-empty set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 512):
        low = np.minimum(low, (shingles[k : k + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    return low


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["id"], batch["text"]):
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((doc_id, 0, None, None, None))
                continue
            low = minima(shingles)
            bands = words.shingle_hashes(low, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
            digest = shingles.sum().tobytes() + words.mix(shingles).sum().tobytes()
            rows.append((doc_id, len(shingles), digest, words.mix(bands).tobytes(), (low >> np.uint64(16)).astype(np.uint32).tobytes()))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands", "signature"]).astype({"id": "Int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = np.frombuffer(b"".join(batch["bands"]), dtype=np.int64)
        yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(np.int64), BANDS), "bucket": keys})


@F.pandas_udf(DoubleType())
def estimated_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minima of two signatures."""
    return pd.Series([np.mean(np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32)) for a, b in zip(left, right)], dtype=float)


def _alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _confirmed(percent: int):
    @F.pandas_udf(BooleanType())
    def confirmed(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_alike(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(left, right)], dtype=bool)

    return confirmed


def _joined_ends(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both documents of each pair as ``left`` and ``right``."""
    for end, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(name)), end)
    return pairs


def _counted_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places, counts = np.unique(_places(np.frombuffer(b"".join(batch["shingles"]), np.uint64)), return_counts=True)
        yield pd.DataFrame({"place": places, "n": counts})


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTED_PLACES)).astype(np.int64)


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, so many that every set similar enough has one of them."""
    shared = -(-len(shingles) * percent // 100)
    return shingles[np.lexsort((shingles, counts[_places(shingles)]))[: len(shingles) - shared + 1]]


def _with_rare_partner(homes: DataFrame, evidence: DataFrame, percent: int) -> DataFrame:
    """``id`` of documents in ``homes(id, component)`` that may be linked with another component."""
    sets = evidence.join(broadcast_if_small(stored(homes.distinct())), "id")
    counted = sets.select("shingles").mapInPandas(_counted_places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTED_PLACES, dtype=np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    known = evidence.sparkSession.sparkContext.broadcast(counts)

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [rarest(np.frombuffer(x, np.uint64), known.value, percent) for x in batch["shingles"]]
            rows = batch[["id", "component"]].loc[batch.index.repeat([len(x) for x in found])]
            yield rows.assign(shingle=np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))

    shingles = stored(sets.select("id", "component", "shingles").mapInPandas(rare, "id long, component long, shingle long"))
    crossing = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(shingles.join(stored(crossing.select("shingle")), "shingle").select("id").distinct())


def _in_mixed_buckets(homes: DataFrame) -> DataFrame:
    """Rows of ``homes(bucket, id, component)`` whose bucket holds several components."""
    mixed = homes.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(homes.join(stored(mixed.select("bucket")), "bucket"))


def _links_in_block(percent: int):
    """Links between the queries and the members of one block that join separate components."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        queries, members = block[block["query"]], block[~block["query"]]
        found = []
        if len(queries) and len(members):
            bands = np.stack([np.frombuffer(x, np.int64) for x in members["bands"]])
            minimal = np.stack([np.frombuffer(x, np.uint32) for x in members["signature"]])
            home = members["component"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in members["shingles"]]
            ids, bucket = members["id"].to_numpy(), block["bucket"].iloc[0]
            for q in queries.itertuples():
                own = np.frombuffer(q.bands, np.int64)
                met_here = own[(bands == own).argmax(axis=1)] == bucket  # else another bucket compares them
                close = (minimal == np.frombuffer(q.signature, np.uint32)).mean(axis=1) >= percent / 100 - ESTIMATE_SLACK
                joined, mine = set(), np.frombuffer(q.shingles, np.uint64)
                for k in np.flatnonzero(met_here & close & (home != q.component)):
                    if home[k] not in joined and _alike(mine, sets[k], percent):
                        joined.add(home[k])
                        found.append((q.id, ids[k]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _remaining_links(open_members: DataFrame, evidence: DataFrame, percent: int) -> DataFrame:
    """Links that cross components inside buckets: all members outside a
    bucket's largest component against all its members, block by block."""
    sizes = open_members.groupBy("bucket", "component").count()
    main = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("members"))
    main = main.withColumn("outside", F.col("members") - F.col("main.count"))
    rows = open_members.join(stored(main), "bucket").join(evidence, "id")
    spread = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)).alias("own")
    spread_queries = F.pmod(F.xxhash64("id"), F.ceil(F.col("outside") / BLOCK)).alias("own")
    to = lambda total: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(total) / BLOCK) - 1)).alias("other")
    kept = ["bucket", "id", "component", "bands", "signature", "shingles"]
    members = rows.select(*kept, F.lit(False).alias("query"), spread, to("outside")).withColumnsRenamed({"own": "m", "other": "q"})
    queries = rows.where("component <> main.component").select(*kept, F.lit(True).alias("query"), spread_queries, to("members"))
    queries = queries.withColumnsRenamed({"own": "q", "other": "m"})
    return members.unionByName(queries).groupBy("bucket", "m", "q").applyInPandas(_links_in_block(percent), "a long, b long")


def near_duplicate_components(documents: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, n_shingles, component_id, kept``.

    Documents are linked when their distinct shingles overlap by at least
    ``percent`` of their union.  ``component_id`` is the smallest id reachable
    over links and ``kept`` marks that document.  Texts that are null, empty
    or white space have no shingles and are linked with nothing.  A row
    without an id is compared with nothing either: its ``component_id`` is
    null and it is kept.  Rows that share an id form one document for
    linking, and each keeps its own row.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInPandas(_signatures, "id long, n_shingles long, digest binary, bands binary, signature binary"))
    usable = signed.where("id is not null and n_shingles > 0")
    copies = stored(with_group_min(usable.select("id", "digest"), ["digest"], "id", "first").select("id", "first"))
    originals = stored(usable.join(copies.where("id = first").select("id").distinct(), "id").dropDuplicates(["id"]))

    buckets = stored(originals.select("id", "bands").mapInPandas(_buckets, "id long, bucket long"))
    shared = stored(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    members = stored(buckets.join(shared, "bucket"))
    # The most typical member shares its buckets with the most documents.
    typical = members.groupBy("id").agg((-F.sum("members")).alias("rank"))
    ranked = members.join(stored(typical), "id").select("bucket", "id", F.struct("rank", "id").alias("place"))
    pairs = with_group_min(stored(ranked), ["bucket"], "place", "centre").select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
    pairs = stored(pairs.where("a <> b").distinct())

    close = _joined_ends(pairs, originals, "signature").where(estimated_similarity("left", "right") >= percent / 100 - ESTIMATE_SLACK)
    involved = broadcast_if_small(stored(members.select("id").distinct()))
    evidence = stored(texts.join(involved, "id", "left_semi").mapInPandas(_sets, "id long, shingles binary").dropDuplicates(["id"]))
    links = stored(_joined_ends(stored(close.select("a", "b")), evidence, "shingles").where(_confirmed(percent)("left", "right")).select("a", "b"))

    first = connected_components(links)
    homes = members.where("members > 2").join(first.withColumnRenamed("component", "home"), "id", "left")
    open_members = _in_mixed_buckets(stored(homes.select("bucket", "id", F.coalesce("home", "id").alias("component"))))
    likely = _with_rare_partner(open_members.select("id", "component"), evidence, percent)
    open_members = _in_mixed_buckets(open_members.join(broadcast_if_small(likely), "id", "left_semi"))
    more = _remaining_links(open_members, evidence.join(originals.select("id", "bands", "signature"), "id"), percent)

    edges = links.unionByName(more).unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = stored(connected_components(edges))
    result = signed.select("id", "n_shingles").join(found, "id", "left")
    result = result.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` that share 85% of their five-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), percent=85)
