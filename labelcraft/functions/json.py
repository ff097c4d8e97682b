"""JSON expressions for record bodies and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelcraft.functions.text import col_


def records_to_json(*columns: str) -> Column:
    """Compact JSON object of the given columns in order; nulls written as
    ``null`` rather than left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def parsed_body(body: Column | str) -> Column:
    """The body as a VARIANT when it is one complete JSON object, else null.

    Bodies that are null, truncated, not JSON, not an object, or followed by
    trailing text all give null, and so does one that repeats a key.

    The parser stops after the first complete value. Text after it shows when
    the body is read as an element of an array and as a member of an object.
    """
    text = col_(body)
    value = F.try_parse_json(text)
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(is_object & element.isNotNull() & member.isNotNull(), value)


def string_field(variant: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string (escapes decoded), else null."""
    field = F.variant_get(variant, f"$.{key}", "variant")
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(variant, f"$.{key}", "string")
    )


def records_from_json(body: Column | str, keys: tuple[str, ...] = ("id", "name", "title")) -> list[Column]:
    """Columns for each key (string values only) plus a ``valid`` flag that is
    true iff every key holds a string."""
    value = parsed_body(body)
    fields = [string_field(value, k).alias(k) for k in keys]
    valid = F.lit(True)
    for k in keys:
        valid = valid & string_field(value, k).isNotNull()
    return fields + [valid.alias("valid")]
