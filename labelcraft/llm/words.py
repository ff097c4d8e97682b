"""Word positions and hashes of one text, computed on its UTF-8 bytes.

Everything is vectorised over the bytes of a text, so a task needs a small
multiple of its longest text in memory and never a list of Python words.
Hashes are 64 bits wide; equal words always have equal hashes.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, dtype=np.uint64)


def byte_table(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in separators:
        table[low : high + 1] = False
    return table


# Bytes that belong to words: all but ASCII white space, or only ASCII letters
# and digits together with every non-ASCII character.
SPACED = byte_table([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def text_bytes(text: str | None, lower: bool = True) -> np.ndarray:
    """The UTF-8 bytes of ``text`` (none for null), with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return data


def word_spans(data: np.ndarray, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1 << 12), _STEP, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty, disjoint span."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    offsets = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    picked = data[np.repeat(starts, lengths) + offsets].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(mix(picked * _STEP) * _powers(longest)[offsets], np.cumsum(lengths) - lengths)
    return mix(sums ^ lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + words[k : k + count]
    return mix(total + np.uint64(size))
