"""Looking into the credit forest: what drives it, what refused customers can be
told, and whether new applications still look like the stored ones.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.operators.encoding import all_valid
from labelcraft.operators.metrics import exact_auc
from labelcraft.operators.models import SEED, score
from labelcraft.operators.ranking import number_sorted
from labelcraft.operators.running import running_sums
from labelcraft.operators.splits import is_train, key_hash
from labelcraft.plans.credit import FEATURES, KEY, LABEL, POSITIVE, applications, stored_forest
from labelcraft.session import read_table
from labelcraft.sources.csv import CREDIT_SCHEMA, parse_delimited
from labelcraft.sources.intermediate import stored


def _field_values(fields: list[str]) -> Column:
    """One ``(field, value)`` row for each of ``fields``."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in fields]))


def distribution_distances(old: DataFrame, new: DataFrame, fields: list[str]) -> DataFrame:
    """How far each of ``fields`` has moved between two tables.

    ``distance`` is the largest difference between the shares of non-null values
    up to any number, and null if a table has none. Also returned are the
    non-null rows and the share of nulls on both sides.
    """
    sides = old.select(_field_values(fields), F.lit(0).alias("new")).unionByName(new.select(_field_values(fields), F.lit(1).alias("new")))
    counts = stored(sides.groupBy("field", "value").agg(F.sum(1 - F.col("new")).alias("old"), F.sum("new").alias("new")))
    known = F.col("value").isNotNull()
    sizes = counts.groupBy("field").agg(
        *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_rows") for side in ("old", "new")],
        *[F.sum(side).alias(f"{side}_all") for side in ("old", "new")],
    )
    sizes = old.sparkSession.createDataFrame([(f,) for f in fields], "field string").join(sizes, "field", "left")
    shares = [F.try_divide(F.col(f"{side}_through"), F.col(f"{side}_rows")) for side in ("old", "new")]
    ranked = running_sums(counts.where(known), ["field"], "value", ["old", "new"]).join(F.broadcast(sizes), "field")
    distances = ranked.groupBy("field").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    return sizes.join(distances, "field", "left").select(
        "field",
        *[F.coalesce(f"{side}_rows", F.lit(0)).cast("long").alias(f"{side}_rows") for side in ("old", "new")],
        *[F.try_divide(F.col(f"{side}_all") - F.col(f"{side}_rows"), F.col(f"{side}_all")).alias(f"{side}_null_share") for side in ("old", "new")],
        "distance",
    )


def credit_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each field of the well-formed lines of new credit files is from
    the stored applications, to be looked at before the files are scored."""
    lines = parse_delimited(read_table(spark, data_dir, "credit_csv_lines"), CREDIT_SCHEMA, "line")
    moved = distribution_distances(applications(spark, data_dir), lines.where(F.col("__kind") == "row"), CREDIT_SCHEMA.names)
    return moved.withColumnsRenamed({"old_rows": "stored_rows", "old_null_share": "stored_null_share"}).select(
        "field", "stored_rows", "new_rows", "stored_null_share", "new_null_share", "distance"
    )


def with_dealt_values(rows: DataFrame, key: str, columns: list[str], seed: int = SEED) -> DataFrame:
    """Add ``dealt_<column>`` for each of ``columns``: its values dealt out anew
    among all rows, each exactly once.

    Rows are numbered in the order of a hash of ``key``, which is unique. Each
    column then sends its values from row i to row (a * i + b) mod n, with numbers
    a and b of its own. Values of all columns travel in one shuffle.
    """
    draw = F.struct(key_hash(key, seed).alias("hash"), F.col(key).alias("key"))
    numbered = stored(number_sorted(stored(rows.withColumn("__all", F.lit(0)).withColumn("__draw", draw)), "__all", "__draw", "__at"))
    n, numbers, sent = numbered.count(), random.Random(seed), []
    for column in columns:
        factor = numbers.randrange(1, max(2, n))
        while math.gcd(factor, max(1, n)) > 1:
            factor = numbers.randrange(1, n)
        to = (F.col("__at").cast("long") * factor + numbers.randrange(max(1, n))) % max(1, n) + 1
        sent.append(F.struct(F.lit(column).alias("column"), to.alias("to"), F.col(column).cast("double").alias("value")))
    values = [F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"dealt_{c}") for c in columns]
    dealt = numbered.select(F.inline(F.array(*sent))).groupBy("to").agg(*values)
    return numbered.join(dealt, F.col("__at") == F.col("to")).drop("__all", "__draw", "__at", "to")


def credit_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much held-out AUC the stored forest loses when the values of one field
    are dealt out anew among the applications; rank 1 loses most."""
    model = stored_forest(spark, data_dir)
    held_out = applications(spark, data_dir).where(all_valid([*FEATURES, LABEL]) & ~is_train(KEY)).select(KEY, LABEL, *FEATURES)
    dealt = with_dealt_values(held_out, KEY, FEATURES)
    versions = [
        F.struct(F.lit(changed).alias("changed"), *[F.col(f"dealt_{c}" if c == changed else c).cast("double").alias(c) for c in FEATURES])
        for changed in ["", *FEATURES]
    ]
    scored = stored(score(model, dealt.select(F.col(LABEL).alias("label"), F.inline(F.array(*versions))), ["changed", "label"], POSITIVE))
    auc = {r["changed"]: r["auc"] for r in exact_auc(scored, ["changed"], "label", "probability").collect()}
    base = auc.get("")
    lost = {c: base - auc[c] if base is not None else None for c in FEATURES if c in auc}
    ranked = sorted(lost, key=lambda c: (-(lost[c] or 0.0), c))
    return spark.createDataFrame(
        [(c, base, auc[c], lost[c], rank) for rank, c in enumerate(ranked, 1)],
        "feature string, base_auc double, shuffled_auc double, importance double, importance_rank int",
    )


def usual_values(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """For each column the smallest value that at least half of its non-null values do not exceed."""
    counts = rows.select(_field_values(columns)).where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count("*").alias("n"))
    ranked = stored(running_sums(counts, ["field"], "value", ["n"]))
    sizes = ranked.groupBy("field").agg(F.sum("n").alias("rows"))
    half = ranked.join(F.broadcast(sizes), "field").where(2 * F.col("n_through") >= F.col("rows"))
    return {r["field"]: r["value"] for r in half.groupBy("field").agg(F.min("value").alias("value")).collect()}


def credit_refusal_reasons(spark: SparkSession, data_dir: str, max_reasons: int = 4) -> DataFrame:
    """Score every complete application with the stored forest and name, for
    refused ones, the fields that would raise the score most.

    A field's gain is what the probability rises by when only this field takes
    the usual value of good customers. Up to ``max_reasons`` fields with a gain
    are listed in ``reasons``, the largest first, beside their ``gains``.
    """
    model = stored_forest(spark, data_dir)
    apps = applications(spark, data_dir)
    usual = usual_values(apps.where(F.col(LABEL) == 1.0), FEATURES)
    scored = stored(score(model, apps.where(all_valid(FEATURES)).select(KEY, *FEATURES), [KEY, *FEATURES], POSITIVE))
    versions = [
        F.struct(F.lit(changed).alias("changed"), *[(F.lit(usual[c]) if c == changed else F.col(c)).cast("double").alias(c) for c in FEATURES])
        for changed in usual
    ]
    refused = scored.where(F.col("prediction") == 0.0).select(KEY, F.col("probability").alias("before"), F.inline(F.array(*versions)))
    tried = score(model, refused, [KEY, "before", "changed"], POSITIVE)
    gain = F.col("probability") - F.col("before")
    gains = tried.where(gain > 0).groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct((-gain).alias("loss"), "changed"))).alias("best"))
    best = F.slice(F.coalesce("best", F.array().cast("array<struct<loss:double,changed:string>>")), 1, max_reasons)
    return scored.join(gains, KEY, "left").select(
        KEY, "probability", "prediction",
        F.transform(best, lambda x: x["changed"]).alias("reasons"), F.transform(best, lambda x: -x["loss"]).alias("gains"),
    )


# ------------------------------------------------------- expected results
# A DuckDB statement over the input tables and ``new_lines``, the typed lines of
# the credit files, that states the exact result; the tests compare it.

FIELD_DRIFT_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS field, stored_rows, new_rows, 1 - stored_rows / stored_all AS stored_null_share, 1 - new_rows / new_all AS new_null_share,
       (SELECT max(abs(o / any_o - n / any_n)) FROM (
          SELECT x, sum(sum(o)) OVER (ORDER BY x) AS o, sum(sum(n)) OVER (ORDER BY x) AS n, sum(sum(o)) OVER () AS any_o, sum(sum(n)) OVER () AS any_n
          FROM (SELECT "{c}" AS x, 1 AS o, 0 AS n FROM (SELECT DISTINCT * FROM credit_applications) UNION ALL SELECT "{c}", 0, 1 FROM new_lines)
          WHERE x IS NOT NULL GROUP BY x)) AS distance
FROM (SELECT count("{c}") AS stored_rows, count(*) AS stored_all FROM (SELECT DISTINCT * FROM credit_applications)),
     (SELECT count("{c}") AS new_rows, count(*) AS new_all FROM new_lines)"""
    for c in CREDIT_SCHEMA.names
)
