"""Fill-in-middle examples, token counts and repaired conversations, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelcraft.llm import conversation_repair, fill_in_middle, token_counts
from labelcraft.llm.encoding import text_encoder
from labelcraft.sources import files

SCHEMA = "doc_id long, text string, n int, output string, digest string, draw_0 int"
TEXTS = [
    None, "", " ", "\n\t \x0b\x0c\r", "word", " word ", "two words", "É  naïve café\n\nZeile mehr 😀 end\r\n",
    "a <P> b", "<|endoftext|> and <|ENDOFTEXT|>", "Mixed CASE", "mixed case", "a<", "<S <M", "don't stop. Now", "x " * 60_000,
    "same text", "same text", "Ünïcödé ẞ ΑΣ", "́ accent", *[f"line {k}\nof some  words, {k * k}." for k in range(40)],
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, k, "x", None, 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", None, None, None, None)], SCHEMA)


def expected_example(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_a_plain_version_and_can_be_undone(documents):
    result = fill_in_middle.fill_in_middle(documents)
    rows = result.withColumn("restored", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {row["form"] for row in rows} == {"plain", "spm", "psm"}
    for row in rows:
        text = "no id here" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert tuple(row)[1:6] == expected_example(row["doc_id"], text)
        assert row["restored"] == (text or "")


def test_examples_of_an_empty_table(documents):
    assert fill_in_middle.fill_in_middle(documents.where("false")).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, documents, tmp_path, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(file)
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=file)
        count = lambda text: len(processor.encode(text))
    rows = token_counts.count_tokens(documents, file, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id here" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), count(text))


def test_words_keep_their_ids_when_tokenized_together():
    # Made-up words: plain, accented, upper-case, joined by signs, with digits, combining and other letters.
    words = ["word", "Émile", "straße", "÷×", "don't", "a1b", "e\u0301te\u0301", "İz", "слово", "z", "ÿ", "x.y", "naïveté", "end.", "café$$$", "a'", "b-'s", "<|endoftext|>"]
    texts = [" ".join(words), "", "  \n", "word, word. Ending.", *words]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = text_encoder(file)([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_only_new_texts_are_tokenized(spark, documents, tmp_path):
    file, other = (os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    cache = str(tmp_path)
    stored = lambda name: spark.read.parquet(f"{cache}/{token_counts.tokenizer_version(name)}")
    assert token_counts.count_tokens(documents.where("false"), file, cache).collect() == []
    token_counts.count_tokens(documents, file, cache)
    # A null and an empty text are one, and so are two that differ only in case.
    assert stored(file).count() == stored(file).select("digest").distinct().count() == len(set(TEXTS)) - 2 + 1
    before = files.list_names(spark, f"{cache}/{token_counts.tokenizer_version(file)}")
    again = token_counts.count_tokens(documents, file, cache)
    assert again.count() == len(TEXTS) + 2
    assert files.list_names(spark, f"{cache}/{token_counts.tokenizer_version(file)}") == before
    more = spark.createDataFrame([(1, "same text"), (2, "a new text"), (3, "a new text")], "doc_id long, text string")
    token_counts.count_tokens(more, file, cache)
    assert stored(file).count() == len(set(TEXTS)) - 2 + 2
    token_counts.count_tokens(more, other, cache)
    assert stored(other).count() == 2


# Made-up conversations: each is a list of (turn, role, text).
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (1, "user", "Hi!"), (2, "assistant", "Hello")],
    3: [(0, "assistant", "Hello."), (5, "user", "Hi?"), (5, "user", "Hi?"), (None, "user", "No turn.")],
    4: [(3, "user", " \t")],
    5: [(None, None, None), (None, "user", None)],
    6: [(0, "system", "One."), (1, "system", "Two."), (2, "tool", "Three."), (3, "assistant", "Four.")],
    7: [(0, "user", "What?"), (1, "assistant", "That"), (2, "system", "Stop.")],
    8: [(0, "", "No role."), (2, "User", "Upper case.")],
    None: [(1, "user", "No conversation.")],
}


def cheapest_repair(turns):
    """Tries every sequence of edits with at most two insertions in each place."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    seen, choices = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        extra = 3 if fault == "truncated" else 0
        ways = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        choices.append(ways)
    new = [[]] + [[(a, "")] for a in ("user", "assistant")] + [[("user", ""), ("assistant", "")], [("assistant", ""), ("user", "")]]
    inserted = [(3 * len(rows), "I" * len(rows), rows) for rows in new]
    steps = [inserted] + [part for ways in choices for part in (ways, inserted)]
    best = None
    for way in product(*steps):
        rows = [row for part in way for row in part[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in rows)):
            found = sum(part[0] for part in way), "".join(part[1] for part in way), rows
            best = found if best is None or found[:2] < best[:2] else best
    return best[0], best[1], hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest()


def test_repairs_equal_an_exhaustive_search(spark):
    rows = [(c, t, r, x, "x") for c, turns in CONVERSATIONS.items() for t, r, x in reversed(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")

    repaired = conversation_repair.repaired_turns(turns)
    reports = {r["conv_id"]: r for r in conversation_repair.repair_reports(repaired).collect()}
    assert set(reports) == set(CONVERSATIONS)
    for conv_id, turns in CONVERSATIONS.items():
        report = reports[conv_id]
        assert (report["cost"], report["audit"], report["repaired_sha256"]) == cheapest_repair(turns), conv_id
    counts = {c: tuple(reports[c][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")) for c in (2, 3, 5, 6, 7)}
    assert counts == {2: (0, 0, 1, 1, 1), 3: (4, 0, 1, 0, 1), 5: (0, 2, 0, 0, 1), 6: (0, 0, 0, 0, 3), 7: (0, 0, 0, 1, 1)}


def test_a_long_conversation_is_spilled_and_read_back():
    conversation = conversation_repair._Conversation()
    turns = [(k, "user" if k % 2 else "assistant", f"Turn {k}.", None) for k in range(25_001)]
    for turn in reversed(turns):
        conversation.add(*turn)
    assert len(conversation.offsets) == 2
    edits = list(conversation.edits())
    # The first answer has no question; a deletion costs more than an insertion.
    assert edits[0][:4] == (None, "I", "user", "")
    assert edits[1:] == [(turn, "K", role, text, fault, False) for turn, role, text, fault in turns]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert conversation_repair.repair_reports(conversation_repair.repaired_turns(none)).collect() == []
