"""Token statistics, vocabularies and token-table lookups.

Token lists are ``array<string>`` columns.  Lookups against a table (a
vocabulary, lemmas, entity names) explode tokens with their position, join
the table, and regroup per row in position order; the table is broadcast
only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from labelcraft.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

# Positions inside a token list are ints, so (row order, position) packs into
# one exact decimal: order * 2**31 + position.
_POSITION_RADIX = 2**31


def token_counts(df: DataFrame, order_by: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Occurrences of every token and where it first appears.

    ``order_by`` are the row-order columns; the result has ``token``, ``n``,
    ``first_<c>`` for each of them and ``first_pos`` (0-based position in that
    row).  Counting is a grouped aggregation with a map-side partial step, so
    very common tokens are combined before the shuffle.  With one integral
    order column, the first appearance is packed into a single decimal so
    the aggregation stays hash-based (a struct minimum would force a sort of
    every token occurrence).
    """
    exploded = df.select(*order_by, F.posexplode(tokens).alias("pos", "token"))
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, (ByteType, ShortType, IntegerType, LongType)):
        (c,) = order_by
        radix = F.lit(_POSITION_RADIX).cast("decimal(11,0)")
        key = F.col(c).cast("decimal(20,0)") * radix + F.col("pos")
        agg = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("__first"))
        first_row = F.floor(F.col("__first") / radix)
        return agg.select(
            "token",
            "n",
            first_row.cast(df.schema[c].dataType).alias(f"first_{c}"),
            (F.col("__first") - first_row * radix).cast("int").alias("first_pos"),
        )
    agg = exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*order_by, "pos")).alias("first")
    )
    return agg.select(
        "token",
        "n",
        *[F.col("first")[c].alias(f"first_{c}") for c in order_by],
        F.col("first")["pos"].alias("first_pos"),
    )


def fit_vocabulary(counts: DataFrame, num_words: int, order_by: Sequence[str]) -> DataFrame:
    """The ``num_words - 1`` most frequent tokens, numbered from 1.

    Ranking is by count descending, ties by first appearance.  Id 0 is kept
    for padding, as in the usual text-to-sequence convention.  The top-k is a
    bounded ``TakeOrderedAndProject``; only those rows are numbered.
    """
    keep = max(num_words - 1, 0)
    ranking = [F.desc("n"), *[F.asc(f"first_{c}") for c in order_by], F.asc("first_pos")]
    top = counts.orderBy(*ranking).limit(keep)
    w = Window.orderBy(*ranking)
    return top.select("token", F.row_number().over(w).cast("int").alias("token_id"), "n")


def _partitioned(df: DataFrame, key: str, tokens: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows hash-partitioned by ``key``: the only shuffle of a token lookup.

    Exploding, joining a broadcast table and regrouping by ``key`` then all
    happen inside these partitions.  Each row moves once, however many tokens
    it has, and ``carry`` columns (possibly long text) are shuffled once per
    row rather than once per token.
    """
    return df.select(key, tokens, *carry).repartition(key)


def _exploded(base: DataFrame, key: str, tokens: str, carry: Sequence[str] = ()) -> DataFrame:
    return base.select(key, *carry, F.posexplode_outer(tokens).alias("pos", "token"))


def _regroup(exploded: DataFrame, key: str | Sequence[str], value: F.Column, out: str, carry: Sequence[str] = ()) -> DataFrame:
    """Collect ``value`` per key in position order, skipping nulls; ``carry``
    columns depend on the key alone and are passed through."""
    pairs = F.collect_list(F.when(value.isNotNull(), F.struct(F.col("pos"), value.alias("v"))))
    kept = [F.first(c).alias(c) for c in carry]
    keys = [key] if isinstance(key, str) else key
    return exploded.groupBy(*keys).agg(*kept, F.sort_array(pairs).alias("__pairs")).select(
        *keys, *carry, F.transform("__pairs", lambda s: s["v"]).alias(out)
    )


def texts_to_sequences(
    df: DataFrame,
    key: str,
    tokens: str,
    vocabulary: DataFrame,
    out: str = "ids",
    vocabulary_rows: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map each row's tokens to vocabulary ids in order; unknown tokens are
    dropped and a row with no known token gets ``[]``.

    Returns ``(key, *carry, out)``; ``key`` must be unique.  ``vocabulary_rows``
    (an upper bound on the vocabulary size, such as ``num_words``) skips the
    size check before broadcasting.
    """
    exploded = _exploded(_partitioned(df, key, tokens, carry), key, tokens, carry)
    vocab = broadcast_if_small(
        vocabulary.select(F.col("token").alias("__token"), F.col("token_id").cast("int").alias("__id")),
        known_rows=vocabulary_rows,
    )
    joined = exploded.join(vocab, exploded["token"] == vocab["__token"], "left")
    return _regroup(joined, key, F.col("__id"), out, carry)


def keep_tokens(
    df: DataFrame, key: str, tokens: str, words: DataFrame, word_col: str = "token", out: str = "tokens", words_rows: int | None = None
) -> DataFrame:
    """Keep only tokens found in ``words`` (order and repeats kept); returns
    ``(key, out)``.  ``words_rows`` bounds the table size when it is known."""
    table = words.select(F.col(word_col).alias("__w")).distinct()
    exploded = _exploded(_partitioned(df, key, tokens), key, tokens)
    joined = exploded.join(broadcast_if_small(table, known_rows=words_rows), F.col("token") == F.col("__w"), "left")
    return _regroup(joined, key, F.when(F.col("__w").isNotNull(), F.col("token")), out)


def max_sequence_length(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row: the largest token count of any non-null list, and how many
    lists were considered."""
    considered = df.where(F.col(tokens).isNotNull())
    return considered.agg(
        F.max(F.size(tokens)).cast("int").alias("max_len"), F.count(F.lit(1)).alias("rows")
    )


def remove_tokens(
    df: DataFrame, key: str, tokens: str, words: DataFrame, word_col: str, out: str = "tokens"
) -> DataFrame:
    """Drop every token exactly equal to one of ``words``, keeping the order
    and repeats of the rest.  Returns ``(key, out)``, one row per input row
    also where keys repeat; a null token list stays null.
    """
    table = words.select(F.col(word_col).alias("__w")).where(F.col("__w").isNotNull()).distinct().cache()
    # Rows are numbered and put together again without a shuffle in between.
    base = df.select(key, tokens, F.col(tokens).isNull().alias("__none")).repartition(key).withColumn("__row", F.monotonically_increasing_id())
    exploded = _exploded(base, key, tokens, ["__row", "__none"])
    joined = exploded.join(broadcast_if_small(table), F.col("token") == F.col("__w"), "left")
    kept = _regroup(joined, [key, "__row"], F.when(F.col("__w").isNull(), F.col("token")), out, ["__none"])
    return kept.select(key, F.when(~F.col("__none"), F.col(out)).alias(out))


def lemmatize(
    df: DataFrame, key: str, tokens: str, lemmas: DataFrame, form_col: str = "form", lemma_col: str = "lemma", out: str = "tokens"
) -> DataFrame:
    """Replace each token by its lemma when the table has its form, else keep
    it; order, count and repeats are unchanged.  Returns ``(key, out)``."""
    table = lemmas.select(F.col(form_col).alias("__form"), F.col(lemma_col).alias("__lemma"))
    exploded = _exploded(_partitioned(df, key, tokens), key, tokens)
    table = broadcast_if_small(table, MAX_BROADCAST_ROWS)
    joined = exploded.join(table, F.col("token") == F.col("__form"), "left")
    return _regroup(joined, key, F.when(F.col("token").isNotNull(), F.coalesce("__lemma", "token")), out)
