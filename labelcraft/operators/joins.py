"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) shipped whole to every executor.  Dictionaries,
# vocabularies and word lists are far below it; anything larger is joined by
# shuffling both sides on the key (adaptive execution then splits partitions
# of very frequent keys).  At the short keys used here (names, tokens) this
# bounds a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` skips the count when the size is bounded by construction
    (for example a vocabulary cut to ``num_words`` rows).  Callers should
    cache an expensive ``df`` before calling, since the count runs it.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df
