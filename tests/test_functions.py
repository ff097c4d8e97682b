"""Column expressions on small rows built here, edge cases included."""

from __future__ import annotations

import json

import regex

from labelcraft.functions import (
    concat_with_space,
    format_percent,
    map_labels,
    prefix_entity,
    records_from_json,
    records_to_json,
    split_on_space,
    strip_punctuation,
    threshold_class,
    tokenize_words,
    unmap_labels,
)


def test_concat_with_space_trims_ends_keeps_inner(spark):
    df = spark.createDataFrame(
        [(" 01-02-2016 ", "16:00:00"), ("01-02-2016  ", "16:00:00"), (None, "16:00:00"), ("d", None)], "d string, t string"
    )
    got = [r[0] for r in df.select(concat_with_space("d", "t")).collect()]
    assert got == ["01-02-2016  16:00:00", "01-02-2016   16:00:00", None, None]


def test_split_on_space_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,), ("x\ty",)], "s string")
    got = [r[0] for r in df.select(split_on_space("s")).collect()]
    assert got == [["a", "", "b", ""], [""], None, ["x\ty"]]


def test_prefix_entity_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Acme ", "is  great"), (None, "x"), ("e", None)], "e string, s string")
    got = [r[0] for r in df.select(prefix_entity("e", "s")).collect()]
    assert got == ["Acme  is  great", " x", "e "]


def test_tokenize_words_matches_unicode_rule(spark):
    # Invented headlines with punctuation, digits, non-ASCII letters and
    # several kinds of white space.
    texts = [
        "nation's 'best' 2024!",
        "ÉTÉ  à Paris — 3½ “quotes”",
        "tab\there em space",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize_words("t")).collect()]
    assert got[0] == ["nation", "'", "s", "'", "best", "'", "2024", "!"]
    pattern = regex.compile(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")
    for text, tokens in zip(texts, got):
        if text is None:
            assert tokens is None
        else:
            assert tokens == pattern.findall(text.lower())
            assert "".join(tokens) == regex.sub(r"\s", "", text.lower())


def test_strip_punctuation_is_idempotent_and_exact(spark):
    df = spark.createDataFrame([("it's \"a\", b; c: d ‘e’",), (None,)], "t string")
    once = df.select(strip_punctuation("t").alias("t"))
    twice = once.select(strip_punctuation("t"))
    assert [r[0] for r in once.collect()] == ["its a b c d ‘e’", None]
    assert [r[0] for r in twice.collect()] == ["its a b c d ‘e’", None]


def test_format_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.8125,), (0.1234565,), (1.0,), (0.0,)], "a double")
    got = [r[0] for r in df.select(format_percent("a")).collect()]
    assert got == ["81.250%", "12.346%", "100.000%", "0.000%"]


def test_threshold_class_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (0.0,), (None,)], "p double")
    assert [r[0] for r in df.select(threshold_class("p")).collect()] == [0, 1, 0, None]


def test_map_labels_exact_and_reversible(spark):
    df = spark.createDataFrame([("positive",), ("negative",), ("Positive",), (" negative",), ("neutral",), (None,)], "s string")
    rows = df.select(map_labels("s").alias("l")).select("l", unmap_labels("l")).collect()
    assert [tuple(r) for r in rows] == [(1, "positive"), (0, "negative"), (None, None), (None, None), (None, None), (None, None)]


def test_records_to_json_keeps_nulls_and_round_trips(spark):
    # Invented employee records.
    rows = [("1", 'Ann "A" \\ B', None), ("2", "Zoë\u0001", "Dev")]
    df = spark.createDataFrame(rows, "id string, name string, title string")
    got = [r[0] for r in df.select(records_to_json("id", "name", "title")).collect()]
    assert got[0] == '{"id":"1","name":"Ann \\"A\\" \\\\ B","title":null}'
    for text, row in zip(got, rows):
        assert json.loads(text) == dict(zip(["id", "name", "title"], row))


def test_records_from_json_validity(spark):
    # Invented request bodies, several deliberately malformed.
    bodies = [
        '{"id": "7", "name": "A", "title": "T", "extra": 1}',
        '  {"id": "8",\n "name": "B\\u00e9", "title": "T"}\n',
        '{"id": 9, "name": "C", "title": "T"}',
        '{"id": "10", "name": "D", "title": null}',
        '{"id": "11", "name": "E"',
        "not json",
        "[1, 2]",
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [tuple(r) for r in df.select(*records_from_json("body")).collect()]
    assert got[0] == ("7", "A", "T", True)
    assert got[1] == ("8", "Bé", "T", True)
    assert got[2] == (None, "C", "T", False)
    assert got[3] == ("10", "D", None, False)
    for row in got[4:]:
        assert row == (None, None, None, False)
