"""Classification metrics as grouped aggregations.

Every metric is computed per group (``by`` columns) in one distributed pass
plus small follow-up aggregations; nothing is collected.  ROC AUC is exact:
scores are first reduced to distinct values with positive and negative
counts (a map-side combined aggregation, so a model holding a large share of
the rows is pre-aggregated before the shuffle).  The running count of
negatives up to each score is then built over ranges of scores, so no window
ever has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelcraft.functions.labels import threshold_class
from labelcraft.functions.text import col_
from labelcraft.operators.running import running_sums

LOG_LOSS_EPS = 1e-7


def correct(label: Column | str, probability: Column | str, threshold: float = 0.5) -> Column:
    """1.0 when the thresholded probability equals the label, else 0.0."""
    return (threshold_class(probability, threshold).cast("double") == col_(label).cast("double")).cast("double")


def log_loss_term(label: Column | str, probability: Column | str, eps: float = LOG_LOSS_EPS) -> Column:
    """Binary cross-entropy of one row with the probability clipped to
    ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(col_(probability).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = col_(label).cast("double")
    return -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))


def score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """``(*by, s, pos, neg)``: rows labelled 1 and 0 for each distinct score."""
    y = F.col(label).cast("double")
    return (
        df.where(F.col(score).isNotNull())
        .select(*by, F.col(score).cast("double").alias("s"), y.alias("y"))
        .groupBy(*by, "s")
        .agg(
            F.sum(F.when(F.col("y") == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col("y") == 0.0, 1).otherwise(0)).cast("long").alias("neg"),
        )
    )


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Use a constant group when no group columns are given."""
    if by:
        return df, list(by)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def exact_auc(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Exact ROC AUC per group: the chance that a random positive scores above
    a random negative, ties counting one half.  Null without both classes."""
    if not by:
        df, keys = _grouped(df, by)
        return exact_auc(df, keys, label, score).drop(*keys)
    ranked = running_sums(score_counts(df, by, label, score), by, "s", ["neg"])
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_through") - F.col("neg") / 2.0)).alias("__u"),
        F.sum("pos").alias("__p"),
        F.sum("neg").alias("__n"),
    )
    auc = F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__u") / F.col("__p") / F.col("__n"))
    return agg.select(*by, auc.alias("auc"))


def binned_auc(df: DataFrame, by: Sequence[str], label: str, score: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC through at most ``num_bins`` thresholds, as a fast evaluator
    computes it by default.

    Distinct scores are sorted descending; when there are more than
    ``num_bins`` of them, runs of ``ceil(distinct / num_bins)`` neighbours
    are merged into one threshold.  The area is the trapezoid sum through the
    cumulative (false positive rate, true positive rate) points.
    """
    if not by:
        df, keys = _grouped(df, by)
        return binned_auc(df, keys, label, score, num_bins).drop(*keys)
    counts = score_counts(df, by, label, score).withColumn("score", F.lit(1))
    ranked = running_sums(counts, by, "s", ["score"])
    sizes = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("__d"))
    grouping = F.ceil(F.col("__d") / num_bins)
    binned = ranked.join(sizes, list(by)).withColumn(
        "bin", F.floor((F.col("__d") - F.col("score_through")) / grouping)
    )
    per_bin = binned.groupBy(*by, "bin").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    upto = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*by)
    curve = per_bin.select(
        *by,
        "bin",
        "bpos",
        "bneg",
        F.sum("bpos").over(upto).alias("cpos"),
        F.sum("bneg").over(upto).alias("cneg"),
        F.sum("bpos").over(total).alias("P"),
        F.sum("bneg").over(total).alias("N"),
    )
    # Trapezoid between the previous cumulative point and this one.
    area = (F.col("bneg") / F.col("N")) * ((2 * F.col("cpos") - F.col("bpos")) / F.col("P")) / 2.0
    agg = curve.groupBy(*by).agg(F.sum(area).alias("__a"), F.max("P").alias("__p"), F.max("N").alias("__n"))
    return agg.select(*by, F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__a")).alias("auc_approx"))


def metrics_report(df: DataFrame, by: Sequence[str], label: str, probability: str, threshold: float = 0.5) -> DataFrame:
    """Rows, accuracy, exact ROC AUC and log loss per group of scored rows.

    Rows with a null label or probability are left out.
    """
    scored = df.where(F.col(label).isNotNull() & F.col(probability).isNotNull())
    basic = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(correct(label, probability, threshold)).alias("accuracy"),
        F.avg(log_loss_term(label, probability)).alias("log_loss"),
    )
    auc = exact_auc(scored, by, label, probability)
    return basic.join(auc, list(by), "left").select(*by, "rows", "accuracy", "auc", "log_loss")


def split_summary(df: DataFrame, split_col: str, label: str, probability: str, splits: Sequence[str]) -> DataFrame:
    """``(split, rows, log_loss, accuracy)`` for each named split, including
    empty ones (rows 0, metrics null)."""
    spark = df.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    agg = df.groupBy(F.col(split_col).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(log_loss_term(label, probability)).alias("log_loss"),
        F.avg(correct(label, probability)).alias("accuracy"),
    )
    return names.join(agg, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "log_loss", "accuracy"
    )
