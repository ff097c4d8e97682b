"""Physical plans: native expressions only, filters pushed into the scans,
lookup tables broadcast instead of shuffling the large side."""

from __future__ import annotations

import pytest

from labelcraft.plans import  headlines, matches


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_needed_columns_are_read(spark, sf001):
    text = plan_text(headlines.tokenize_words_job(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,headline:string>" in text


def test_dictionary_lookup_is_broadcast(spark, sf001):
    text = plan_text(matches.dictionary_encode_job(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_sequence_vocabulary_is_broadcast(spark, sf001):
    text = plan_text(headlines.texts_to_sequences_job(spark, sf001))
    assert "BroadcastHashJoin" in text
