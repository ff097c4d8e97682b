"""Category dictionaries, label indexing and feature vectors.

A *dictionary* is a table ``(domain, value, code)``: the distinct values of
one or more columns, sorted in binary (code point) order and numbered from 1.
Several columns may share a domain (both team columns share ``team``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelcraft.operators.joins import broadcast_if_small
from labelcraft.operators.ranking import number_sorted


def distinct_values(dfs: Sequence[DataFrame], domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct non-null ``(domain, value)`` pairs over several tables.

    ``domains`` maps a domain name to the columns that feed it.  Values are
    compared exactly: no trimming, case folding or normalisation.  One
    aggregation with a map-side partial distinct, nothing collected.
    """
    parts = [
        df.select(F.lit(domain).alias("domain"), F.col(c).cast("string").alias("value"))
        for df in dfs
        for domain, cols in domains.items()
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).distinct()


def fit_dictionary(values: DataFrame) -> DataFrame:
    """Number each domain's values from 1 in ascending binary order.

    Codes are dense and unique per domain.  Beyond a million values they are
    numbered by range partitions (see
    :func:`labelcraft.operators.ranking.number_sorted`), so a domain with very
    many values is never ranked in a single task.
    """
    return number_sorted(values.select("domain", "value").cache(), "domain", "value", "code")


def dictionary_encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Mapping[str, tuple[str, str]],
    unseen: int | None = 0,
) -> DataFrame:
    """Replace category columns by their codes.

    ``columns`` maps an output column to ``(input column, domain)``.  A null
    input gives a null code, a value missing from the dictionary gives
    ``unseen`` (``None`` makes it null).  The dictionary is broadcast once its
    size is checked, so the large table is never shuffled for the lookup.
    """
    lookup = broadcast_if_small(dictionary.select("domain", "value", "code"))
    out = df
    for i, (out_col, (in_col, domain)) in enumerate(columns.items()):
        d = lookup.where(F.col("domain") == domain).select(
            F.col("value").alias(f"__v{i}"), F.col("code").alias(f"__c{i}")
        )
        out = out.join(d, out[in_col] == d[f"__v{i}"], "left")
        code = F.when(F.col(in_col).isNull(), F.lit(None).cast("int")).otherwise(
            F.coalesce(F.col(f"__c{i}"), F.lit(unseen).cast("int"))
        )
        out = out.withColumn(out_col, code).drop(f"__v{i}", f"__c{i}")
    return out


def index_label(train: DataFrame, label_col: str, output_col: str = "label_index") -> StringIndexerModel:
    """Fit the label stage: values as text, numbered from 0 by falling
    frequency, ties in ascending text order."""
    return StringIndexer(
        inputCol=label_col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(train.where(F.col(label_col).isNotNull()))


def label_index_table(train: DataFrame, label_col: str) -> DataFrame:
    """``(label_value, rows, label_index)`` for each non-null label value."""
    model = index_label(train, label_col)
    spark = train.sparkSession
    labels = spark.createDataFrame(
        [(v, float(i)) for i, v in enumerate(model.labelsArray[0])],
        "label_value string, label_index double",
    )
    counts = (
        train.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).cast("string").alias("label_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.join(F.broadcast(labels), "label_value").select("label_value", "rows", "label_index")


def assembler(cols: Sequence[str], output_col: str = "features", on_invalid: str = "skip") -> VectorAssembler:
    """Vector of numeric columns; ``on_invalid`` is ``skip`` (drop rows with
    a null or NaN), ``error`` or ``keep``."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid=on_invalid)


def assemble_features(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), on_invalid: str = "skip", as_array: bool = True
) -> DataFrame:
    """Pack numeric columns into one feature vector (or array of doubles)."""
    out = assembler(cols, "features", on_invalid).transform(df.select(*keep, *cols))
    feature = vector_to_array("features") if as_array else F.col("features")
    return out.select(*keep, feature.alias("features"))


def all_valid(cols: Sequence[str]) -> F.Column:
    """True when every column is non-null and, for floating types, not NaN."""
    return reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols],
    )
