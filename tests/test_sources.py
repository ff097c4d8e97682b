"""Readers and writers: typed CSV lines, inferred CSV, JSON Lines, model store."""

from __future__ import annotations

import os
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from labelcraft.sources.jsonl import HEADLINE_SCHEMA, scan_jsonl_glob

THREE = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("c", DoubleType())])


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_jsonl_glob_reads_every_file_with_line_numbers(spark, tmp_path):
    # Invented headlines.
    _write(tmp_path / "headlines_a.json", '{"headline": "one", "is_sarcastic": 1}\n{"headline": "two  é", "article_link": "u"}\n')
    _write(tmp_path / "headlines_b.json", '{"headline": null, "is_sarcastic": 0}\n')
    _write(tmp_path / "other.json", '{"headline": "skip"}\n')
    df = scan_jsonl_glob(spark, str(tmp_path / "headlines_*.json"), HEADLINE_SCHEMA)
    rows = sorted((r["file_name"], r["line_no"], r["headline"], r["is_sarcastic"]) for r in df.collect())
    assert rows == [("headlines_a.json", 1, "one", 1), ("headlines_a.json", 2, "two  é", None), ("headlines_b.json", 1, None, 0)]


def test_cluster_settings_scale_with_input():
    from labelcraft.session import cluster_settings

    small = cluster_settings(10 * 1024**2, total_cores=8)
    big = cluster_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
