"""Token counts of byte-pair encodings, without producing the tokens.

A text is split into pieces by the encoding's pattern, and each piece is merged with a
heap of adjacent pairs over a linked list of symbols: the pair of lowest rank is merged
first, the leftmost of equals, until no known pair is left. A piece then has as many
tokens as it had bytes, less one per merge. The cost is n log n, also for a piece of many
megabytes without a space.

Each Python worker remembers the counts of pieces it has seen, up to a fixed number.

Edge cases: null and empty texts have no tokens. The strings of special tokens count as
one token each wherever they stand in a text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How byte-level encodings split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered by one Python worker, and the most characters of one.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; all others are numbered from 256.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class PieceCounts(dict):
    """Tokens by piece; a missing piece is merged and remembered."""

    def __init__(self, merges: list[list[str]]):
        super().__init__()
        ids = {s: i for i, s in enumerate(byte_symbols())}
        self.merged = [ids.setdefault(left + right, len(ids)) for left, right in merges]
        # Ranks by pair of symbols, the pair as one number.
        self.ranks: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            self.ranks.setdefault(ids[left] << 32 | ids[right], rank)

    def __missing__(self, piece: str) -> int:
        count = self.count(piece.encode("utf-8", "replace"))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def count(self, data: bytes) -> int:
        rank_of, merged = self.ranks.get, self.merged
        symbols = list(data)
        end = left = len(symbols)
        # Heap entries hold the rank above the position, so ties go to the leftmost pair.
        heap = [rank << 40 | i for i in range(end - 1)
                if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        symbols.append(-1)
        while heap:
            entry = heappop(heap)
            i, rank = entry & 0xFFFFFFFFFF, entry >> 40
            j = after[i] if symbols[i] >= 0 else end
            # An entry is out of date once either symbol has been merged.
            if j >= end or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            new = symbols[i] = merged[rank]
            symbols[j] = -1
            left -= 1
            k = after[i] = after[j]
            before[k] = i
            if k < end and (rank := rank_of(new << 32 | symbols[k])) is not None:
                heappush(heap, rank << 40 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | new)) is not None:
                heappush(heap, rank << 40 | h)
        return left


class TokenCounter:
    """Counts a text's tokens for a byte-level encoding given as the JSON of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.counts = PieceCounts(merges)
        special = sorted((t["content"] for t in spec.get("added_tokens") or []), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.pieces.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text``; the tokenizer file is read on the driver and sent to the workers."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(spec.value)
        for texts in batches:
            yield texts.map(counter).astype("int64")

    return count(F.coalesce(text, F.lit("")))
