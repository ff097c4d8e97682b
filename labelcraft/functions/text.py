"""String column expressions: joining, splitting, tokenising and cleaning text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (L) and digits (N); every other
# character that is not Unicode white space is a token of its own.
WORD_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{IsWhite_Space}]"

# The five characters removed by strip_punctuation: straight single quote,
# double quote, comma, semicolon and colon.
PUNCTUATION = "'\",;:"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """``first + ' ' + second`` with white space stripped from both ends.

    Inner spaces are kept, so a date padded on the right still leaves a double
    space before the time.  A null part gives null.
    """
    joined = F.concat(col_(first), F.lit(" "), col_(second))
    return F.regexp_replace(joined, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def prefix_entity(entity: Column | str, sentence: Column | str, sep: str = " ") -> Column:
    """Entity, separator, sentence; a null part counts as the empty string."""
    return F.concat(
        F.coalesce(col_(entity), F.lit("")), F.lit(sep), F.coalesce(col_(sentence), F.lit(""))
    )


def split_on_space(text: Column | str) -> Column:
    """Cut at every U+0020 space, keeping empty tokens: ``'a  b '`` gives
    ``['a', '', 'b', '']``."""
    return F.split(col_(text), " ", -1)


def lower_tokens(tokens: Column | str) -> Column:
    return F.transform(col_(tokens), lambda t: F.lower(t))


def tokenize_words(text: Column | str) -> Column:
    """Lower-case, then split into words and single punctuation characters.

    ``"nation's 'best' 2024!"`` gives ``nation ' s ' best ' 2024 !``.
    A null text gives null, an empty text an empty array.
    """
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(WORD_PATTERN), 0)


def strip_punctuation(text: Column | str, chars: str = PUNCTUATION) -> Column:
    """Delete every occurrence of the given characters; null stays null."""
    return F.translate(col_(text), chars, "")


def format_percent(ratio: Column | str, digits: int = 3) -> Column:
    """Render a ratio as a percentage, rounded half away from zero: ``0.8125``
    gives ``'81.250%'``."""
    return F.format_string(f"%.{digits}f%%", F.round(col_(ratio) * 100.0, digits))
