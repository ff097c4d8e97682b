"""Which words of a document repeat a passage of a benchmark.

A prefix-filtered set join, with column expressions only:

1. Benchmark items become windows of ``WINDOW_WORDS`` words and the shingles
   inside them; one pass over the documents finds where those shingles stand.
2. Shingles are ordered by how often they stand in the documents. A window
   must be contained whole, so its rarest shingle is prefix enough to join on.
3. The offset of that shingle gives the only place where the window can
   stand; it must fit into the document.
4. What is left is verified: the shingles at both ends of the place, which
   cover the window, must be the window's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelcraft.llm.storage import stored
from labelcraft.llm.tokens import alphanumeric_words
from labelcraft.operators.joins import broadcast_if_small
from labelcraft.session import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
DOCUMENT = ["id", "digest"]


def _shingle(size: Column | int) -> Column:
    """Hash of the ``size`` words of ``words`` from position ``at`` on."""
    picked = [F.when(F.lit(k) < size, F.get("words", F.col("at") + k)) for k in range(SHINGLE_WORDS)]
    return F.xxhash64(*picked)


def _benchmark_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Windows with their shingles, and the windows of each distinct item text."""
    items = items.select(F.col("item_id"), alphanumeric_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    texts = stored(items.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))))
    of_texts = texts.select("item_ids", "words", starts.alias("start"))
    of_texts = stored(of_texts.select("item_ids", F.slice("words", F.col("start") + 1, WINDOW_WORDS).alias("window")))
    windows = of_texts.select(F.col("window").alias("words")).distinct().withColumn("length", F.size("words"))
    windows = windows.withColumn("size", F.least("length", F.lit(SHINGLE_WORDS)))
    windows = windows.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))).alias("at"))
    shingles = windows.select(F.col("words").alias("window"), "length", "size", F.col("at").alias("offset"), _shingle(F.col("size")).alias("shingle"))
    return stored(shingles), of_texts


def _occurrences(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """Where benchmark shingles stand, and one row at -1 for each document."""
    sizes = [r["size"] for r in shingles.select("size").distinct().collect()]  # five values at most
    rows = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), alphanumeric_words(F.col("text")).alias("words"))
    rows = rows.select("*", F.size("words").alias("n_words"), F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    fits = lambda size: (F.col("at") >= 0) & (F.col("at") + size <= F.col("n_words"))
    hashes = [F.when(fits(s), _shingle(s)) for s in sizes] or [F.lit(None).cast("long")]
    of_document = F.array(F.lit(None).cast("long"))
    column = hashes[0] if len(hashes) == 1 else F.explode(F.when(F.col("at") < 0, of_document).otherwise(F.array(*hashes)))
    placed = rows.select(*DOCUMENT, "n_words", "at", column.alias("shingle"))
    known = broadcast_if_small(stored(shingles.select("shingle").distinct()).withColumn("known", F.lit(True)))
    found = placed.join(known, "shingle", "left").where("known or at = -1")
    return stored(found.select(*DOCUMENT, "n_words", "at", "shingle"))


def _windows_found(occurrences: DataFrame, shingles: DataFrame) -> DataFrame:
    """Places ``start`` to ``end`` of documents where a whole window stands."""
    places = occurrences.where("at >= 0")
    ranked = shingles.join(places.groupBy("shingle").agg(F.count("*").alias("frequency")), "shingle", "left")
    prefix = ranked.groupBy("window", "length", "size").agg(
        F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset", "shingle")).alias("rarest"),
        F.min_by("shingle", "offset").alias("first"), F.max_by("shingle", "offset").alias("last"),
    )
    prefix = stored(prefix.where("rarest.frequency > 0").select("*", "rarest.offset", "rarest.shingle").drop("rarest"))
    placed = places.join(prefix, "shingle").withColumn("start", F.col("at") - F.col("offset"))
    placed = placed.where("start >= 0 and start + length <= n_words")
    placed = placed.select(*DOCUMENT, "window", "start", (F.col("start") + F.col("length")).alias("end"), "size", "first", "last")
    for shingle, at in (("first", F.col("start")), ("last", F.col("end") - F.col("size"))):
        own = places.select(F.col("id").alias("i"), F.col("digest").alias("d"), F.col("at").alias("p"), F.col("shingle").alias("s"))
        same = F.col("id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d")) & (at == F.col("p")) & (F.col(shingle) == F.col("s"))
        placed = placed.join(own, same, "left_semi")
    return stored(placed.select(*DOCUMENT, "window", "start", "end").distinct())


def benchmark_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: ``doc_id, digest,
    n_words, n_hit, n_items, items_sha256, contaminated``.

    A window is ``WINDOW_WORDS`` consecutive words of an item of
    ``benchmark(item_id, text)``; a shorter item is one window. ``n_hit``
    counts the words of the document inside any window that it holds,
    ``n_items`` the items that these windows come from, and ``items_sha256``
    digests their ids. Texts without words, null ones included, neither hit
    nor are hit. Repeated rows each get the same result. The words of an item
    without an id count as hits, but it is in no list. An empty benchmark
    leaves every document clean. ``digest`` tells rows of the same id apart.
    Other columns are ignored.
    """
    shingles, of_texts = _benchmark_windows(benchmark)
    occurrences = _occurrences(documents, shingles)
    found = _windows_found(occurrences, shingles)

    before = Window.partitionBy(*DOCUMENT).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select(*DOCUMENT, "start", "end").distinct().withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.groupBy(*DOCUMENT).agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    items = found.select(*DOCUMENT, "window").distinct().join(of_texts, "window").select(*DOCUMENT, "item_ids").distinct()
    ids = F.sort_array(F.transform(F.array_distinct(F.flatten(F.collect_list("item_ids"))), lambda x: x.cast("string")))
    items = items.groupBy(*DOCUMENT).agg(ids.alias("ids"))
    facts = stored(hits.join(items, hits["id"].eqNullSafe(items["id"]) & (hits["digest"] == items["digest"])).select(hits["*"], "ids"))

    rows = occurrences.where("at = -1").alias("o")
    rows = rows.join(facts.alias("f"), F.expr("o.id <=> f.id and o.digest = f.digest"), "left")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return rows.select(
        F.col("o.id").alias("doc_id"), "o.digest", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all ``documents`` that repeat passages of ``benchmark``."""
    return benchmark_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("digest")
