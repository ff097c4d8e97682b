"""Label expressions: thresholds and word/number label maps."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelcraft.functions.text import col_

# The sentiment words and their numeric labels.
SENTIMENT_LABELS = {"positive": 1, "negative": 0}


def threshold_class(probability: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0; null
    stays null.  So exactly 0.5 gives 0."""
    p = col_(probability)
    return F.when(p > threshold, F.lit(1)).when(p <= threshold, F.lit(0)).cast("int")


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def map_labels(value: Column | str, mapping: dict | None = None) -> Column:
    """Exact lookup of a label word; any other text, and null, gives null."""
    return F.try_element_at(_map_literal(mapping or SENTIMENT_LABELS), col_(value))


def unmap_labels(code: Column | str, mapping: dict | None = None) -> Column:
    """Reverse of :func:`map_labels`."""
    reverse = {v: k for k, v in (mapping or SENTIMENT_LABELS).items()}
    return F.try_element_at(_map_literal(reverse), col_(code))
