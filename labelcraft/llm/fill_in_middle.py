"""Fill-in-middle examples, which teach a model to write what belongs between two passages.

A text is cut after two of its words and its parts change places: prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``). A marker in front
of each part tells which one it is.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelcraft.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

# A unit is a word with the white space before it; white space at the end of a
# text is one too. One match holds the ends of all units. Possessive quantifiers
# keep no way back, so memory is a few numbers for each word.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")

CUT = StructType([StructField(name, LongType()) for name in ("n", "prefix_end", "middle_end")])


@F.pandas_udf(CUT)
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Units of each text, and the offsets after two numbers of units drawn from 0 to all."""
    rows = []
    for text, *draws in zip(texts, first, second):
        ends = UNITS.fullmatch(text).ends(1)
        low, high = sorted(draw % (len(ends) + 1) for draw in draws)
        rows.append((len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0))
    return pd.DataFrame(rows, columns=CUT.names, dtype="int64")


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of ``documents(doc_id, text)``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those
    as ``spm``; the others stay ``plain``, and so do empty texts and those that
    hold a marker. ``n`` counts the units of a text; the lengths are null for a
    plain one. All draws come from ``seed`` and ``doc_id``, so a rerun gives the
    same examples and repeated rows get equal ones. A null text is empty, a null
    id counts as an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cut", _cuts("text", "draw_0", "draw_1"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (F.col("draw_2") % 100 >= percent)
    suffix_first = F.col("draw_3") % 100 < suffix_first_percent
    form = F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm")
    prefix_chars = F.col("cut.prefix_end").cast("int")
    middle_chars = (F.col("cut.middle_end") - F.col("cut.prefix_end")).cast("int")
    prefix = F.substring("text", F.lit(1), prefix_chars)
    middle = F.substring("text", prefix_chars + 1, middle_chars)
    suffix = F.substring("text", F.col("cut.middle_end").cast("int") + 1, F.char_length("text"))
    prefix, suffix, middle = (F.concat(F.lit(m), part) for m, part in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    return rows.withColumn("form", form).select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(F.col("form") != "plain", prefix_chars.cast("long")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", middle_chars.cast("long")).alias("middle_chars"),
        output.otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, MARKERS, -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-middle examples of all ``documents``, with SHA-256 digests of each
    example and of the text rebuilt from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
