"""Column expressions that cut texts into words without leaving the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character, accented ones included, stays."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), separators), "")
