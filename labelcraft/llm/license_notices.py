"""Short licence notices in texts, also where they are slightly misspelled.

A notice that may hold ``k`` edits is cut into ``k + 1`` pieces, of which any
acceptable copy holds at least one unchanged. Exact search for the pieces
gives the places to look at; bounded-error matching with the ``regex`` library
decides there and reports where the notice stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm import words
from labelcraft.session import read_table

# Phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wordings of notices, searched with up to one edit in ten characters.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}
CHARS_PER_EDIT = 10

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if words.ALPHANUMERIC[b] else 32 for b in range(256))


def _seeds(notice: str) -> tuple[int, list[tuple[int, bytes]]]:
    """Permitted edits, and the pieces of a notice with their offsets."""
    edits = len(notice) // CHARS_PER_EDIT
    cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
    return edits, [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


_SEARCHES = [
    (label, len(notice), *_seeds(notice), regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (notice.encode(), len(notice) // CHARS_PER_EDIT)))
    for notice, label in NOTICES.items()
]


def normalised(text: str | None) -> bytes:
    """The words of a text in lower case, parted by single spaces."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_SEPARATORS).split())


def _all_places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def phrase_places(text: bytes) -> list[tuple[int, int, str]]:
    """Start, end and label of every place where a phrase stands whole."""
    padded = b" " + text + b" "
    return [(at, at + len(phrase), label) for phrase, label in PHRASES.items() for at in _all_places(padded, b" %s " % phrase.encode())]


def notice_places(text: bytes) -> list[tuple[int, int, str, float]]:
    """Start, end, label and similarity of notices; overlapping ones give way to the closest."""
    found = {}
    for label, length, edits, seeds, pattern in _SEARCHES:
        looked = -1
        for at in sorted({max(0, p - offset - edits) for offset, seed in seeds for p in _all_places(text, seed)}):
            if at <= looked:
                continue
            # One more character on each side shows whether the match is made of whole words.
            match = pattern.search(text, at, min(len(text), at + length + 3 * edits + 1))
            if match:
                looked = match.start()
                found[(*match.span(), label)] = 1 - sum(match.fuzzy_counts) / length
    kept: list[tuple[int, int, str, float]] = []
    for (start, end, label), score in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        # Kept notices are in order and apart, so only the neighbours can overlap.
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, label, score))
    return kept


def _notices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in map(normalised, batch["text"]):
            places = [(a, b, label, 1.0, True) for a, b, label in phrase_places(text)]
            places += [(a, b, label, score, False) for a, b, label, score in notice_places(text)]
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) if places else []
            words_before = np.searchsorted(spaces, [place[:2] for place in places]).reshape(-1, 2).tolist()
            found = sorted((first, last + 1, *place[2:]) for (first, last), place in zip(words_before, places))
            rows.append((text.count(b" ") + bool(text), found))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [r[0] for r in rows], "notices": [[dict(zip(FIELDS, x)) for x in r[1]] for r in rows]}).astype({"doc_id": "Int64"})


FIELDS = ["first_word", "end_word", "label", "similarity", "exact_phrase"]


def license_places(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of each row of ``documents(doc_id, text)``.

    A notice has its first word and the word after its last (counted from 0),
    a label, its similarity to the wording (1 for an exact one), and whether
    it is one of ``PHRASES``. A null or empty text has no words and no
    notices. Repeated rows each get the same result. Other columns are ignored.
    """
    schema = "doc_id long, n_words long, notices array<struct<first_word long, end_word long, label string, similarity double, exact_phrase boolean>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(_notices, schema)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all ``documents``, with counts and places of the exact phrases."""
    found = license_places(read_table(spark, data_dir, "documents"))
    exact = F.filter("notices", lambda n: n["exact_phrase"])
    starts, labels = F.transform(exact, lambda n: n["first_word"]), lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"),
    )
