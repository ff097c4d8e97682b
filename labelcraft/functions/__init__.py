"""Column expressions, all built from Spark's native functions."""
from labelcraft.functions.json import records_from_json, records_to_json
from labelcraft.functions.labels import map_labels, threshold_class, unmap_labels
from labelcraft.functions.text import (
    concat_with_space,
    format_percent,
    lower_tokens,
    prefix_entity,
    split_on_space,
    strip_punctuation,
    tokenize_words,
)

__all__ = [
    "concat_with_space",
    "lower_tokens",
    "records_from_json",
    "records_to_json",
    "strip_punctuation",
    "tokenize_words",
    "unmap_labels",
]
