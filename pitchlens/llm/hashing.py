"""Word hashes of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Bytes worked on at a time; the arrays of one step take about 40 times as much.
BLOCK = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
IN_WORD = np.zeros(256, bool)
for low, high in ((48, 58), (97, 123), (128, 256)):  # digits, lower-case letters, non-ASCII text
    IN_WORD[low:high] = True


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range, differently for every seed."""
    with np.errstate(over="ignore"):
        x = values ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x632BE59BD9B4E019) % 2 ** 64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _block_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``: a polynomial over each word's bytes."""
    inside = IN_WORD[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, length = edge[::2], edge[1::2] - edge[::2]
    if not len(start):
        return np.zeros(0, np.uint64), start
    first = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), BASE), dtype=np.uint64)
    return np.add.reduceat((data[inside] + np.uint64(1)) * powers[within], first), start


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets between which each text's words lie.

    Words are runs of letters and digits; case and punctuation don't matter. Null texts have
    none. Long texts are worked on in blocks cut between words, so memory stays bounded.
    """
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    joined = b" ".join([*raw, b""])
    data = np.frombuffer(joined, np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            end = joined.find(b" ", end) + 1
        h, s = _block_hashes(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(raw) + 1, np.int64)
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.searchsorted(np.concatenate(starts), ends, "left")
    return mixed(np.concatenate(hashes)), np.concatenate([[0], counts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; shorter texts have one shingle of all their words."""
    if len(words) <= size:
        size = max(len(words), 1)
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * BASE + words[k:k + count]
    return mixed(out)
