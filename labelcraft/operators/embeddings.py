"""Word vectors from counts of neighbouring tokens, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelcraft.sources.intermediate import stored

# Places of its own, of all dimensions, in which each neighbour leaves its mark.
MARKS = 8
# Weights are summed as whole numbers of this size, so their order cannot matter.
UNIT = 1e-6


def token_vectors(lists: DataFrame, tokens: str, wanted: DataFrame, dim: int, window: int = 5, seed: int = 5043) -> DataFrame:
    """``token, vector`` for each token of ``wanted(token)`` that ``lists`` hold.

    Two tokens get similar vectors if similar tokens stand up to ``window`` places
    from them. A neighbour counts by how much more often it occurs there than
    chance would have it (positive pointwise mutual information), and adds that
    weight, with a sign, to a few dimensions that a seeded hash of it chooses.
    Vectors have length 1, or are all zero for a token whose neighbours are no
    more frequent than by chance. Null lists and null tokens are ignored.

    Everything is a sum over pairs of tokens, combined before each shuffle.
    """
    around = F.transform(
        F.sequence(F.lit(-window), F.lit(window)),
        lambda step: F.when((step != 0) & (F.col("at") + step >= 0), F.get("all", F.col("at") + step)),
    )
    places = lists.select(F.col(tokens).alias("all"), F.posexplode(tokens).alias("at", "token"))
    pairs = places.select("token", F.explode(around).alias("near")).where("token is not null and near is not null")
    pairs = stored(pairs.groupBy("token", "near").agg(F.count("*").alias("n")))
    # Neighbours are mutual, so one table gives the totals of both.
    totals = stored(pairs.groupBy("token").agg(F.sum("n").alias("total")))
    everything = totals.agg(F.sum("total")).first()[0] or 1

    own = pairs.join(wanted.select("token").distinct(), "token", "left_semi").join(totals, "token")
    own = own.join(totals.select(F.col("token").alias("near"), F.col("total").alias("near_total")), "near")
    surprise = F.log(F.col("n") * F.lit(float(everything)) / (F.col("total") * F.col("near_total").cast("double")))
    weight = F.round(F.greatest(surprise, F.lit(0.0)) / UNIT).cast("long")
    draws = F.transform(F.sequence(F.lit(1), F.lit(MARKS)), lambda k: F.xxhash64("near", k, F.lit(seed)))
    marks = own.select("token", weight.alias("weight"), F.explode(draws).alias("draw"))
    signed = F.when(F.col("draw") < 0, -F.col("weight")).otherwise(F.col("weight"))
    sums = marks.groupBy("token", F.pmod("draw", F.lit(dim)).cast("int").alias("place")).agg(F.sum(signed).alias("value"))
    values = sums.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("values"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda k: F.coalesce(F.try_element_at("values", k), F.lit(0)) * UNIT)
    length = F.sqrt(F.aggregate("dense", F.lit(0.0), lambda total, x: total + x * x))
    values = values.select("token", dense.alias("dense")).withColumn("length", length)
    return values.select("token", F.transform("dense", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("vector"))
