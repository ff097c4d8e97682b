"""Token counts that are computed once for each text and tokenizer.

Counts are kept in a table under the digest of a text and a folder for each
version of a tokenizer. Only texts that are not there yet are tokenized, each
once however many documents hold it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.encoding import ignores_case, text_encoder
from labelcraft.llm.storage import stored
from labelcraft.llm.tokens import lower_ascii
from labelcraft.session import read_table, workspace_root
from labelcraft.sources import files

CACHE_SCHEMA = "digest binary, n_tokens long"
# Digests sent to every executor to pick out new texts: 32 bytes each, 3 MB at most.
FEW_TEXTS = 100_000
CHARACTERS_AT_ONCE = 1 << 23


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of a tokenizer file together with the version of the library that reads it."""
    library = "tokenizers" if tokenizer_file.endswith(".json") else "sentencepiece"
    with open(tokenizer_file, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def _with_content(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with ``content``, the text without the upper case that the tokenizer ignores.

    A null is an empty text. Texts that hold a special token in any case stay
    as they are, since those are looked up before case is folded.
    """
    text = F.coalesce("text", F.lit(""))
    if not tokenizer_file.endswith(".json"):
        return documents.withColumn("content", text)
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    if not ignores_case(settings):
        return documents.withColumn("content", text)
    special = F.lit(False)
    for token in settings.get("added_tokens", []):
        special |= F.contains("folded", F.lit(token["content"].lower()))
    folded = documents.withColumn("folded", lower_ascii(text))
    return folded.withColumn("content", F.when(special, text).otherwise(F.col("folded")))


def _counted(tokenizer_file: str) -> Callable:
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_file)
        for batch in batches:
            # Tokens take several times the memory of their text.
            part = batch["content"].str.len().cumsum() // CHARACTERS_AT_ONCE
            for _, texts in batch.groupby(part):
                ids = encode([text.encode("utf-8", "replace") for text in texts["content"]])
                yield pd.DataFrame({"digest": texts["digest"], "n_tokens": [len(i) // 4 for i in ids]})

    return counted


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``documents(doc_id, text)``.

    Counts are those of the library that reads ``tokenizer_file`` (``tokenizers``
    for .json, ``sentencepiece`` for .model), with no tokens added. They are
    looked up in the folder ``cache``, which is made if missing and then holds
    the new ones too. Two runs at once may both add a text; that changes no
    result. A null text is empty and has no tokens; repeated rows are counted
    each for itself. ``tokenizer_file`` must be readable on every executor.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    path = f"{cache}/{tokenizer_version(tokenizer_file)}"
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    texts = _with_content(documents.select("doc_id", "text"), tokenizer_file)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keys = stored(texts.select("doc_id", n_bytes.alias("n_bytes"), digest))
    wanted = missing = keys.select("digest").distinct()
    if files.exists(spark, path):
        missing = wanted.join(spark.read.schema(CACHE_SCHEMA).parquet(path), "digest", "left_anti")
    missing = stored(missing)
    count = missing.count()
    if count:
        contents = texts.select(digest, "content")
        if count <= FEW_TEXTS:
            contents = contents.join(F.broadcast(missing), "digest", "left_semi")
        # Copies are dropped before texts are shuffled.
        contents = contents.dropDuplicates(["digest"])
        if count > FEW_TEXTS:
            contents = contents.join(missing, "digest", "left_semi")
        contents.mapInPandas(_counted(tokenizer_file), CACHE_SCHEMA).write.mode("append").parquet(path)
    if not files.exists(spark, path):
        return keys.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens"))  # There are no rows.
    known = spark.read.schema(CACHE_SCHEMA).parquet(path)
    counts = stored(known.join(wanted, "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, max_tokens: int = 2048) -> DataFrame:
    """Tokens of all ``documents`` in the 49k-word vocabulary, and which exceed ``max_tokens``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file, f"{workspace_root(spark)}/token_counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
