"""Calibration, running sums, dealt values, drift, earlier results and merged records on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest

from labelcraft.operators.calibration import calibrated, fit_isotonic
from labelcraft.operators.text import remove_tokens
from labelcraft.plans.credit_review import distribution_distances, usual_values, with_dealt_values
from labelcraft.plans.employees import merged_records


def least_squares_curve(labels):
    """The rising curve through ``{score: labels}`` by its min-max formula."""
    scores = sorted(labels)
    mean = lambda a, b: sum(sum(labels[s]) for s in scores[a : b + 1]) / sum(len(labels[s]) for s in scores[a : b + 1])
    return {s: max(min(mean(a, b) for b in range(k, len(scores))) for a in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_equals_the_least_squares_curve(spark):
    draws = random.Random(5)
    labels = {k / 40: [int(draws.random() < k / 40) for _ in range(draws.randrange(1, 5))] for k in range(41) if k % 7}
    rows = [("a", score, y) for score, ys in labels.items() for y in ys]
    # Unlabelled rows and a version of one label change nothing.
    rows += [("a", 0.3, None), ("a", None, 1), ("b", 0.5, 1), ("unlabelled", 0.5, None)]
    steps = fit_isotonic(spark.createDataFrame(rows, "version string, score double, label int"), ["version"], "label", "score")
    asked = [("a", k / 80) for k in range(81)] + [("a", None), ("b", 0.1), ("unlabelled", 0.5)]
    found = calibrated(spark.createDataFrame(asked, "version string, score double"), steps, ["version"], "score").collect()
    assert len(found) == len(asked)
    curve = least_squares_curve(labels)
    for version, score, value in found:
        if version == "a" and score is not None:
            low, high = max([s for s in curve if s <= score] or [min(curve)]), min([s for s in curve if s >= score] or [max(curve)])
            part = (score - low) / (high - low) if high > low else 0
            assert value == pytest.approx(curve[low] + part * (curve[high] - curve[low]), abs=1e-12)
        else:
            assert value == (1.0 if version == "b" else None)


def test_each_value_is_dealt_out_once(spark):
    rows = spark.createDataFrame([(k, k % 3, float(k)) for k in range(500)], "id long, code int, amount double")
    dealt = with_dealt_values(rows, "id", ["code", "amount"]).collect()
    for column in ("code", "amount"):
        assert sorted(r[f"dealt_{column}"] for r in dealt) == sorted(r[column] for r in dealt)
    moved = sum(r["amount"] != r["dealt_amount"] for r in dealt)
    together = sum(r["dealt_amount"] % 3 == r["dealt_code"] for r in dealt)
    assert moved > 450 and together < 300
    assert with_dealt_values(rows.where("id = 3"), "id", ["amount"]).first()["dealt_amount"] == 3.0


def test_distances_between_distributions(spark):
    old = spark.createDataFrame([(1, 1.0, None), (2, None, None), (3, 5.0, None)], "a int, b double, c int")
    new = spark.createDataFrame([(2, 1.0, 1), (3, 5.0, 1), (4, 1.0, None), (4, 5.0, None)], "a int, b double, c int")
    found = {r["field"]: tuple(r)[1:] for r in distribution_distances(old, new, ["a", "b", "c"]).collect()}
    assert found == {"a": (3, 4, 0.0, 0.0, 0.5), "b": (2, 4, pytest.approx(1 / 3), 0.0, 0.0), "c": (0, 2, 1.0, 0.5, None)}
    assert {r["distance"] for r in distribution_distances(old, new.where("false"), ["a", "c"]).collect()} == {None}


def test_usual_values_are_lower_medians(spark):
    rows = spark.createDataFrame([(1, 7), (2, None), (3, 7), (9, 8)], "a int, b int")
    assert usual_values(rows, ["a", "b"]) == {"a": 2.0, "b": 7.0}


def test_merging_requests_again_changes_nothing(spark):
    # All persons are made up.
    store = [("1", "Bo", None), ("1", "Bo", "A"), ("1", None, "A"), ("2", "Cy", "B"), ("2", "Cy", "B"), ("3", None, None)]
    asked = [("2", "Di", "new", 5, 1), ("2", "Ed", "newer", 6, 2), ("2", "Flo", "same time", 6, 3), ("4", "Gil", "first", 1, 4)]
    store, asked = (spark.createDataFrame(x, s) for x, s in ((store, "id string, name string, title string"), (asked, "id string, name string, title string, received_at int, request_id long")))
    merged = merged_records(store, asked)
    rows = {r["id"]: tuple(r)[1:] for r in merged.collect()}
    assert rows == {"1": ("Bo", "A", "store"), "2": ("Flo", "same time", "request"), "3": (None, None, "store"), "4": ("Gil", "first", "request")}
    again = merged_records(merged.select("id", "name", "title"), asked)
    assert {r["id"]: tuple(r)[1:3] for r in again.collect()} == {k: v[:2] for k, v in rows.items()}


def test_removed_tokens_with_repeated_keys_and_null_lists(spark):
    rows = [(1, ["a", "b", "a"]), (1, ["b"]), (2, None), (3, []), (4, ["B", None])]
    words = spark.createDataFrame([("b",), ("b",), (None,)], "word string")
    found = remove_tokens(spark.createDataFrame(rows, "k int, tokens array<string>"), "k", "tokens", words, "word").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, ["a", "a"]), (1, []), (2, None), (3, []), (4, ["B"])], key=repr)
