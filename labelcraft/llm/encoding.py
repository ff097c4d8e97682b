"""Token ids of many texts, from the files of public tokenizer libraries."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

# How a vocabulary of lower-case words cuts texts: no match holds white space.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_END = re.compile(rb"[.,](?<=[a-z0-9].)(?=[ \n])")
# Plain and accented Latin letters alone, which WORD_SPLIT never cuts.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
CACHED_WORDS = 500_000


def _ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def ignores_case(settings: dict) -> bool:
    """Whether a tokenizer file folds upper case before it looks at a text."""
    steps = settings.get("normalizer") or {}
    return {"type": "Lowercase"} in steps.get("normalizers", [steps])


def _splits_at_spaces(settings: dict) -> bool:
    steps = settings.get("pre_tokenizer") or {}
    return steps.get("pretokenizers", [steps])[0] == WORD_SPLIT and ignores_case(settings)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their token ids, as little-endian 32-bit integers.

    Files ending in .json belong to the ``tokenizers`` library, others to
    ``sentencepiece``. No tokens are added, and nothing is cut or padded. Where a
    vocabulary ignores case and never joins characters across white space, each
    run of other characters is tokenized once and remembered for the later texts
    of a Python worker.
    """
    if not tokenizer_file.endswith(".json"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=tokenizer_file)
        return lambda texts: [_ids(ids) for ids in pieces.encode([t.decode("utf-8", "replace") for t in texts], num_threads=1)]

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def plain(texts: list[bytes]) -> list[bytes]:
        texts = [text.decode("utf-8", "replace") for text in texts]
        return [_ids(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    if not _splits_at_spaces(settings):
        return plain
    vocabulary, suffix = tokenizer.get_vocab(with_added_tokens=False), settings["model"].get("end_of_word_suffix")
    last = [token for token in vocabulary if suffix and token.endswith(suffix)]
    # Any of the 256 bytes may end a word.
    marks_ends = sum(len(token) == len(suffix) + 1 for token in last) == 256
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends_word[[vocabulary[token] for token in last]] = True
    known: dict[bytes, bytes] = {}

    def tokenized(words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words of letters go as one text, which takes half
        the time: the last token of each, and no other, has the suffix."""
        letters = [w for w in words if LETTERS.fullmatch(w)] if marks_ends else []
        others = list(set(words).difference(letters))
        yield from zip(others, plain(others))
        text = b" ".join(letters).decode()
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends, joined = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist(), ids.tobytes()
        yield from zip(letters, (joined[a:b] for a, b in zip([0, *ends], ends)), strict=True)

    def runs(text: bytes) -> list[bytes]:
        # Names of special tokens have a case of their own.
        return text.split() if b"<|" in text else WORD_END.sub(rb" \g<0>", text.lower()).split()

    def by_word(texts: list[bytes]) -> list[bytes]:
        parts = [runs(text) for text in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*parts).difference(known))
        for k in range(0, len(new), 10_000):
            known.update(tokenized(new[k : k + 10_000]))
        return [b"".join(map(known.__getitem__, part)) for part in parts]

    return by_word
