"""JSON Lines sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from labelcraft.sources.lines import number_lines, with_file_position

# Declared schema of headline files: one object per line.
HEADLINE_SCHEMA = StructType(
    [
        StructField("article_link", StringType()),
        StructField("headline", StringType()),
        StructField("is_sarcastic", IntegerType()),
    ]
)


def scan_jsonl_glob(
    spark: SparkSession, pattern: str | Sequence[str], schema: StructType = HEADLINE_SCHEMA, with_lines: bool = True
) -> DataFrame:
    """Read every file matching ``pattern`` as JSON Lines with a declared
    schema (no inference) and stack them.

    Adds ``file_name`` and, with ``with_lines``, ``line_no``: the record's
    1-based position in its file (blank lines are not records).
    """
    scan = spark.read.schema(schema).json(pattern if isinstance(pattern, str) else list(pattern))
    positioned = with_file_position(scan)
    if not with_lines:
        return positioned.drop("__path", "__block", "__seq")
    return number_lines(positioned)
