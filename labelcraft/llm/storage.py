"""Minima of very large groups, by way of intermediate tables.

A table that was written and read back starts later joins from plain scans:
adaptive execution may then split the partitions of very frequent keys on
either side, which it cannot do right after an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelcraft.sources.intermediate import stored

__all__ = ["stored", "with_group_min"]


def with_group_min(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Give each row the smallest ``value`` of its group as column ``name``.

    Unlike a window this never gathers a group: minima are combined before
    the shuffle and joined back, with the join free to split a large group.
    """
    minima = stored(df.groupBy(*keys).agg(F.min(value).alias(name)))
    return df.join(minima, keys)
