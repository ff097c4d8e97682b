"""Table steps, dictionaries, splits and token lookups on small rows."""

from __future__ import annotations

import pytest

from labelcraft.operators.encoding import dictionary_encode, distinct_values, fit_dictionary, label_index_table
from labelcraft.operators.splits import assign_folds, split_by_position, split_random
from labelcraft.operators.tables import align_columns, rename_columns, select_columns, select_features, union_all
from labelcraft.operators.text import fit_vocabulary, lemmatize, max_sequence_length, remove_tokens, texts_to_sequences, token_counts


def test_dictionary_shared_between_columns(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b")], "t1 string, t2 string")
    d = fit_dictionary(distinct_values([df], {"team": ["t1", "t2"]}))
    assert sorted((r["value"], r["code"]) for r in d.collect()) == [("a", 1), ("b", 2), ("c", 3)]
    other = spark.createDataFrame([("a", "z"), (None, "c"), ("b ", "b")], "t1 string, t2 string")
    enc = dictionary_encode(other, d, {"c1": ("t1", "team"), "c2": ("t2", "team")}).collect()
    assert sorted(((r["c1"], r["c2"]) for r in enc), key=repr) == sorted([(1, 0), (None, 3), (0, 2)], key=repr)


def test_dictionary_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("á",), ("a ",), ("a",)], "v string")
    d = fit_dictionary(distinct_values([df], {"x": ["v"]}))
    ordered = [r["value"] for r in d.orderBy("code").collect()]
    assert ordered == sorted(["b", "B", "á", "a ", "a"])


def test_label_index_frequency_then_text(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (0.0,), (None,)], "y double")
    rows = {r["label_value"]: (r["rows"], r["label_index"]) for r in label_index_table(df, "y").collect()}
    assert rows == {"1.0": (2, 0.0), "0.0": (1, 1.0)}


def test_select_and_rename_errors(spark):
    df = spark.createDataFrame([(1, "x", 0)], "id int, a string, label int")
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "x"})
    with pytest.raises(ValueError):
        select_features(df, "id", "label", ["missing"])
    assert select_features(df, "id", "label") == ["a"]


def test_align_columns_width_must_match(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4, 5)], "p int, q int, r int")
    with pytest.raises(ValueError):
        align_columns(b, a)
    assert align_columns(b.drop("r"), a).columns == ["x", "y"]


def test_union_all_fills_missing_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "t", 1), (1, "t", 1)], "id int, f string, w int")
    b = spark.createDataFrame([("s", 2)], "f string, id int")
    rows = sorted(tuple(r) for r in union_all([a, b]).collect())
    assert rows == [(1, "t", 1), (1, "t", 1), (2, "s", None)]


def test_hash_split_is_stable_and_complete(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "k")
    one = split_random(ids.repartition(7), "k")
    two = split_random(ids.repartition(3), "k")
    a = {r["k"]: r["split"] for r in one.collect()}
    b = {r["k"]: r["split"] for r in two.collect()}
    assert a == b and len(a) == 20000
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.68 < share < 0.72


def test_folds_balanced_and_disjoint(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "k")
    counts = {r["fold"]: r["count"] for r in assign_folds(ids, "k").groupBy("fold").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4]
    for c in counts.values():
        assert abs(c / 20000 - 0.2) < 0.015


def test_split_by_position(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(10)], "row_id long, sheet_row long")
    rows = {r["row_id"]: r["split"] for r in split_by_position(df.repartition(3), ["sheet_row", "row_id"], 4).collect()}
    assert sorted(k for k, v in rows.items() if v == "train") == [6, 7, 8, 9]
    everything = split_by_position(df, ["sheet_row", "row_id"], 50).collect()
    assert {r["split"] for r in everything} == {"train"}


def test_vocabulary_and_sequences(spark):
    df = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "b"]), (3, ["c"])], "k long, tokens array<string>")
    vocab = fit_vocabulary(token_counts(df, ["k"], "tokens"), 3, ["k"])
    assert sorted((r["token"], r["token_id"]) for r in vocab.collect()) == [("a", 2), ("b", 1)]
    seqs = {r["k"]: r["ids"] for r in texts_to_sequences(df, "k", "tokens", vocab).collect()}
    assert seqs == {1: [1, 2], 2: [2, 1], 3: []}


def test_max_sequence_length_is_longest_list(spark):
    df = spark.createDataFrame([(["z"],), (["a", "b", "c"],), (None,)], "tokens array<string>")
    r = max_sequence_length(df).first()
    assert (r["max_len"], r["rows"]) == (3, 2)
    empty = spark.createDataFrame([(None,)], "tokens array<string>")
    r = max_sequence_length(empty).first()
    assert (r["max_len"], r["rows"]) == (None, 0)


def test_remove_tokens_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["the", "cat", "The", "cat", "the"])], "k long, tokens array<string>")
    words = spark.createDataFrame([("the",), ("a",)], "w string")
    assert remove_tokens(df, "k", "tokens", words, "w").first()["tokens"] == ["cat", "The", "cat"]


def test_lemmatize_replaces_known_forms(spark):
    df = spark.createDataFrame([(1, ["cats", "ran", "cats", "x"]), (2, [])], "k long, tokens array<string>")
    lemmas = spark.createDataFrame([("cats", "cat"), ("ran", "run")], "form string, lemma string")
    got = {r["k"]: r["tokens"] for r in lemmatize(df, "k", "tokens", lemmas).collect()}
    assert got == {1: ["cat", "run", "cat", "x"], 2: []}


def test_token_counts_first_appearance(spark):
    df = spark.createDataFrame([(5, ["x", "y", "x"]), (2, ["y"])], "k long, tokens array<string>")
    rows = {r["token"]: (r["n"], r["first_k"], r["first_pos"]) for r in token_counts(df, ["k"], "tokens").collect()}
    assert rows == {"x": (2, 5, 0), "y": (2, 2, 0)}
    assert sum(v[0] for v in rows.values()) == 4


def test_keep_tokens_keeps_only_known_in_order(spark):
    from labelcraft.operators.text import keep_tokens

    df = spark.createDataFrame([(1, ["a", "x", "b", "a"]), (2, ["y"]), (3, [])], "k long, tokens array<string>")
    words = spark.createDataFrame([("a",), ("b",), ("b",)], "token string")
    got = {r["k"]: r["tokens"] for r in keep_tokens(df, "k", "tokens", words).collect()}
    assert got == {1: ["a", "b", "a"], 2: [], 3: []}
