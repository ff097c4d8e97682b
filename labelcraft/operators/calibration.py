"""Isotonic calibration: scores turned into probabilities by a rising step curve."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelcraft.operators.joins import broadcast_if_small
from labelcraft.sources.intermediate import stored

# Steps of a curve are looked up in cells of this many neighbouring steps.
STEPS_PER_CELL = 32


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring ``blocks(low, high, total, rows)`` until their means rise.

    Pooling any parts first and then their blocks gives the same as pooling
    all rows at once.
    """
    stack: list[tuple] = []
    for low, high, total, rows in blocks.sort_values("low")[["low", "high", "total", "rows"]].itertuples(index=False, name=None):
        # Means are compared as whole numbers, without rounding.
        while stack and stack[-1][2] * rows >= total * stack[-1][3]:
            low, _, earlier, count = stack.pop()
            total, rows = total + earlier, rows + count
        stack.append((low, high, total, rows))
    return pd.DataFrame(stack, columns=["low", "high", "total", "rows"])


def fit_isotonic(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """``(*by, low, high, value)``: the non-decreasing curve closest to the labels.

    Labels are 0 or 1, every row counts once, and closeness is the sum of
    squared differences. Each output row is one step from score ``low`` to
    ``high``. Rows without a label or score are ignored, as are groups without
    other rows.

    Scores are first reduced to distinct values. Ranges of neighbouring scores
    are pooled in parallel, then the steps that remain of each group: n labels
    leave about n ** (2 / 3) steps at most, so these fit one task.
    """
    counts = df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("low"))
    counts = counts.agg(F.sum(F.col(label).cast("long")).alias("total"), F.count("*").alias("rows")).withColumn("high", F.col("low"))
    ranged = stored(counts.repartitionByRange(*by, "low").withColumn("range", F.spark_partition_id()))
    keys = [ranged.schema[c] for c in by]
    schema = ", ".join([*(f"`{k.name}` {k.dataType.simpleString()}" for k in keys), "low double, high double, total long, rows long"])

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        steps = pooled(rows)
        for at, name in enumerate(by):
            steps.insert(at, name, rows[name].iloc[0])
        return steps

    parts = ranged.groupBy(*by, "range").applyInPandas(pool, schema)
    steps = parts.groupBy(*by).applyInPandas(pool, schema)
    return steps.select(*by, "low", "high", (F.col("total") / F.col("rows")).alias("value"))


def calibrated(df: DataFrame, steps: DataFrame, by: Sequence[str], score: str, out: str = "calibrated") -> DataFrame:
    """Add ``out``, the value of each row's curve at its ``score``.

    Between two steps the curve runs in a straight line; outside all steps it
    keeps the nearest value. Null for a null score and for a group without a
    curve. ``by`` columns are never null.
    """
    steps = steps.withColumnsRenamed({c: f"__{c}" for c in by})
    own = [f"__{c}" for c in by]
    order = Window.partitionBy(*own).orderBy("low")
    steps = steps.select(
        *own,
        F.floor((F.row_number().over(order) - 1) / STEPS_PER_CELL).alias("__cell"),
        F.struct("low", "high", "value", F.lead("low").over(order).alias("next_low"), F.lead("value").over(order).alias("next_value")).alias("__step"),
    )
    cells = stored(steps.groupBy(*own, "__cell").agg(F.sort_array(F.collect_list("__step")).alias("__steps")))
    starts = cells.groupBy(*own).agg(F.sort_array(F.collect_list(F.struct(F.col("__steps")[0]["low"].alias("low"), "__cell"))).alias("__starts"))
    s = F.col(score).cast("double")

    def same(a: Sequence[str], b: Sequence[str]):
        return [F.col(x) == F.col(y) for x, y in zip(a, b)]

    # First the cell, then the step in it: the last one that starts at or below the score.
    found = df.join(broadcast_if_small(starts), same(by, own), "left").drop(*own)
    at = F.greatest(F.size(F.filter("__starts", lambda x: x["low"] <= s)) - 1, F.lit(0))
    found = found.withColumn("__at", F.when(F.col("__starts").isNotNull(), at.cast("long"))).drop("__starts")
    found = found.join(broadcast_if_small(cells), [*same(by, own), F.col("__at") == F.col("__cell")], "left").drop(*own, "__cell", "__at")
    step = F.get("__steps", F.greatest(F.size(F.filter("__steps", lambda x: x["low"] <= s)) - 1, F.lit(0)))
    found = found.withColumn("__step", step).drop("__steps")
    part = (s - F.col("__step.high")) / (F.col("__step.next_low") - F.col("__step.high"))
    between = F.col("__step.value") + part * (F.col("__step.next_value") - F.col("__step.value"))
    flat = (s <= F.col("__step.high")) | F.col("__step.next_low").isNull()
    return found.withColumn(out, F.when(s.isNull(), None).when(flat, F.col("__step.value")).otherwise(between)).drop("__step")
