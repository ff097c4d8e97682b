"""Readers and writers: CSV, JSON Lines, Parquet tables and fitted models."""
from labelcraft.sources.jsonl import HEADLINE_SCHEMA, scan_jsonl_glob

__all__ = [
    "HEADLINE_SCHEMA",
    "scan_jsonl_glob",
]
