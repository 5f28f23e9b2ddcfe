"""Find benchmark items inside documents, also after small edits.

Item and document texts are compared word by word. A random walk embeds the words from a
position on: it repeats or advances depending on the word it stands on, which turns an edit
distance into a Hamming distance. Samples of the embedding's places are the hash keys of a
locality-sensitive index. Walks start at every word of a document and of an item, so any
part of an item that stayed whole can give it away. How far they go and how often they are
repeated follows from the item's length: a passage with all allowed edits, spread as evenly
as they can be, is still found with the wanted recall. Items of five to seven words may
differ in one word only, so for them every sample that leaves out one word of the window is
taken, which finds all of them; shorter items must occur unchanged.

Items may be as many and as long as they like: their keys are made in tasks and stay in a
table. Documents are read once to look up their keys in a bitmap of bounded size, and only
keys that pass are joined with that table. The few texts with candidates are read again for
the words around them, which are verified by the exact edit distance to the whole item.

Edge cases: null and empty texts match nothing, and neither do items without words. Case and
punctuation don't count. Items without an id are found like others, with a null id; rows
equal in id and text are found once each. Equal texts are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.hashing import BASE, mixed, word_hashes
from pitchlens.llm.parts import bounded_parts, publish_texts
from pitchlens.operators.lookups import bounded_broadcast
from pitchlens.session import publish

SIMILARITY = 0.8
RECALL = 0.999    # of passages with all allowed edits
LONGEST_WALK = 5  # words that a walk must pass at most
MOST_WALKS = 8
LEAST_WALKED = 8  # items with fewer words are looked up by their runs of words
WORDS_AT_A_TIME = 100_000
# Places in the bitmap of item keys, as powers of two: at least, and at most (32 MB).
LEAST_BITS, MOST_BITS = 22, 28
BROADCAST_BYTES = 32 << 20
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
WALK_KINDS = 64


def places_of(passed: int) -> int:
    """Places of a walk that must pass ``passed`` words; it passes one at every other place on average."""
    return 2 * passed + 1


def sampled_places(passed: int, walk: int) -> set[int]:
    """Places of the embedding that make up a key, about four fifths of them."""
    places = places_of(passed)
    return set(np.random.default_rng([passed, walk]).choice(places, places - places // 5, replace=False).tolist())


@cache
def walks_for(length: int, edits: int, recall: float = RECALL) -> tuple[int, int]:
    """Words to pass and number of walks that find an item of ``length`` words after ``edits`` edits.

    Evenly spread edits leave the shortest whole parts. A walk is sure to give the same key
    if it stays inside such a part. The longest walks that reach ``recall`` are taken, as
    they have the fewest chance hits.
    """
    whole, longer = divmod(length - edits, edits + 1)
    for passed in range(LONGEST_WALK, -1, -1):
        steps = places_of(passed) - 1
        inside = [sum(comb(steps, n) for n in range(passed, left)) / 2 ** steps for left in range(1, whole + 2)]
        missed = [log1p(-min(x, 1 - 1e-12)) for x in inside]
        per_walk = (edits + 1) * sum(missed[:whole]) + longer * missed[whole]
        if per_walk and (walks := ceil(log(1 - recall) / per_walk)) <= MOST_WALKS:
            return passed, walks
    raise ValueError(f"{edits} edits leave too little of {length} words")


def window_keys(words: np.ndarray, starts: np.ndarray, walks: dict[int, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words to pass, keys, words passed) of the walks from ``starts``; ``walks`` has their number by words to pass.

    ``words`` must go on for the places of the longest walk after the last start.
    """
    for walk in range(max(walks.values(), default=0)):
        steps = mixed(words, walk)
        at = starts.copy()
        samples = [(passed, sampled_places(passed, walk), np.full(len(starts), np.uint64(passed * 64 + walk)))
                   for passed, repeats in walks.items() if walk < repeats]
        for k in range(max(places_of(passed) for passed, _, _ in samples)):
            here = steps[at]
            for passed, places, keys in samples:
                if k in places:
                    keys *= BASE
                    keys += here
                if k == places_of(passed) - 1:
                    yield passed, mixed(keys), at - starts
            at += ((here >> np.uint64(k)) & np.uint64(1)).astype(np.int64)


def run_keys(words: np.ndarray, starts: int, length: int, without: int | None = None) -> np.ndarray:
    """Hashes of the runs of ``length`` words from each of the first ``starts`` words.

    ``without`` is the place of a word to leave out. The hash is a polynomial over the words
    that remain, so equal words give equal hashes whichever word was left out.
    """
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(words), BASE), dtype=np.uint64)
        back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(starts, INVERSE)]), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        low, high = np.arange(starts), np.arange(starts) + length
        if without is None:
            return (sums[high] - sums[low]) * back[:-1]
        gap = low + without
        return (sums[gap] - sums[low]) * back[:-1] + (sums[high] - sums[gap + 1]) * back[1:]


def edits_allowed(length: int, similarity: float) -> int:
    """Most edits after which an item of ``length`` words still has ``similarity``."""
    return int((1 - similarity) * length + 1e-9)


def edits_within(item: np.ndarray, words: np.ndarray, most: int, from_start: bool = False) -> tuple[int, int] | None:
    """Least edits that turn some run of ``words`` into ``item``, if at most ``most``, and the first such run's end.

    With ``from_start`` the run must start with the first of ``words``.
    """
    across = np.arange(len(words) + 1)
    row = across if from_start else np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(new - across) + across
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


def best_match(item: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and a run of ``words``, and where the run starts.

    Of equally good runs the shortest that ends first is taken, so one whose first word was
    dropped or replaced starts at the item's second word.
    """
    # Every item word that is absent costs an edit.
    if np.count_nonzero(~np.isin(item, words)) > most:
        return None
    found = edits_within(item, words, most)
    if not found:
        return None
    edits, end = found
    _, length = edits_within(item[::-1], words[:end][::-1], edits, from_start=True)
    return edits, end - length


def item_keys(words: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(kind, keys, places in the item) of one item; kinds are walks or, if negative, lengths of runs."""
    length = len(words)
    if length < LEAST_WALKED:
        gaps = range(length) if edits_allowed(length, similarity) else ()
        yield -length, np.concatenate([run_keys(words, 1, length), *[run_keys(words, 1, length, i) for i in gaps]]
                                      ), np.zeros(1 + len(gaps), np.int64)
        return
    passed, walks = walks_for(length, edits_allowed(length, similarity))
    starts = np.arange(length)
    padded = np.concatenate([words, np.zeros(places_of(passed), np.uint64)])
    for walk, (_, keys, moved) in enumerate(window_keys(padded, starts, {passed: walks})):
        inside = (moved >= passed) & (starts + moved < length)
        yield passed * WALK_KINDS + walk, keys[inside], starts[inside]


def document_keys(words: np.ndarray, starts: int, kinds: set[int], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys at the first ``starts`` words, for all kinds of keys that items have, and whether each counts."""
    for length in (-k for k in kinds if k < 0):
        seed = WALK_KINDS + length
        windows = [(length, None)]
        if edits_allowed(length, similarity):
            # A word replaced, dropped or added.
            windows += [(length, i) for i in range(length)] + [(length - 1, None)]
            windows += [(length + 1, i) for i in range(1, length)]
        for window in windows:
            yield mixed(run_keys(words, starts, *window), seed), np.ones(starts, bool)
    walks: dict[int, int] = {}
    for passed, walk in (divmod(k, WALK_KINDS) for k in kinds if k >= 0):
        walks[passed] = max(walks.get(passed, 0), walk + 1)
    if walks:
        for passed, keys, moved in window_keys(words, np.arange(starts), walks):
            yield keys, moved >= passed


def text_key(text: Column) -> Column:
    """What tells texts apart: their MD5."""
    return F.md5(text.cast("binary"))


def _index(items: DataFrame, item_id: str, item_text: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Words of all items, and their keys."""
    spark = items.sparkSession
    numbered = publish(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).cast("long").alias("id"),
                                    F.col(item_text).alias("text")), spark, "benchmark-items")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in bounded_parts(batch.column(2)):
                part = batch.slice(start, n)
                found, at = word_hashes(part.column(2).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["item", "id", "words"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, own in zip(*(batch.column(i) for i in (0, 2)), strict=True):
                own = own.values.to_numpy().view(np.uint64)
                for kind, found, places in item_keys(own, similarity) if len(own) else ():
                    if kind < 0:
                        found = mixed(found, WALK_KINDS - kind)
                    same = lambda value: pa.array(np.full(len(found), value, np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), same(item.as_py()), pa.array(places), same(len(own)), same(kind)],
                        ["key", "item", "place", "length", "kind"])

    known = publish(numbered.mapInArrow(words, "item long, id long, words array<long>"), spark, "benchmark-words")
    return known, publish(known.mapInArrow(keys, "key long, item long, place long, length long, kind long"),
                          spark, "benchmark-keys")


def _bitmap(keys: DataFrame, count: int) -> tuple[np.ndarray, int]:
    """Which first bits the keys have, as a bitmap, and the number of these bits."""
    bits = min(max(LEAST_BITS, count.bit_length() + 10), MOST_BITS)
    place = F.shiftrightunsigned("key", 64 - bits) + 1  # places of Spark's bitmaps count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).toArrow()
    out = np.zeros((2 ** bits // 32768, 4096), np.uint8)
    for bucket, bitmap in zip(*(c.to_pylist() for c in parts.columns), strict=True):
        out[bucket - 1] = np.frombuffer(bitmap, np.uint8)
    return out.ravel(), bits


def _hits(texts: DataFrame, sent, bits: int, kinds: set[int], similarity: float) -> DataFrame:
    """Per text with a key in the bitmap, those keys and the words at which they start."""
    room = max([places_of(k // WALK_KINDS) if k >= 0 else 1 - k for k in kinds]) + 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sent.value
        for batch in batches:
            for start, n in bounded_parts(batch.column(1)):
                part = batch.slice(start, n)
                words, at = word_hashes(part.column(1).to_pylist())
                keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for low in range(0, len(words), WORDS_AT_A_TIME):
                    block = np.concatenate([words[low:low + WORDS_AT_A_TIME + room], np.zeros(room, np.uint64)])
                    for found, usable in document_keys(block, min(len(words) - low, WORDS_AT_A_TIME), kinds, similarity):
                        first = found >> np.uint64(64 - bits)
                        near = np.flatnonzero((bitmap[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8)) & usable)
                        keys.append(found[near])
                        places.append(near + low)
                keys, places = np.concatenate(keys), np.concatenate(places)
                order = np.argsort(places, kind="stable")
                keys, places = keys[order], places[order]
                text = np.searchsorted(at, places, "right") - 1
                offsets = pa.array(np.searchsorted(places, at), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (keys.view(np.int64), places - at[text])]
                full = pa.array(np.diff(offsets.to_numpy()) > 0)
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["text_key", "keys", "places"]).filter(full)

    return texts.mapInArrow(look_up, "text_key string, keys array<long>, places array<long>")


def _surroundings(texts: DataFrame, similarity: float) -> DataFrame:
    """The words around every candidate; candidates of an item close to each other share them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, asked in zip(*batch.columns, strict=True):
                words, _ = word_hashes([text.as_py()])
                spans: list[list[int]] = []
                for item, length, begin in sorted((a["item"], a["length"], a["begin"]) for a in asked.as_py()):
                    edits = edits_allowed(length, similarity)
                    low, high = max(begin - edits, 0), begin + length + edits
                    if spans and spans[-1][0] == item and low <= spans[-1][3] + edits:
                        spans[-1][2:] = high, begin
                    else:
                        spans.append([item, low, high, begin])
                for first in range(0, len(spans), 1000):
                    some = spans[first:first + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(some)), pa.array([x[0] for x in some]), pa.array([x[1] for x in some]),
                         pa.array([words[x[1]:x[2]].view(np.int64) for x in some], pa.list_(pa.int64()))],
                        ["text_key", "item", "low", "near"])

    return texts.mapInArrow(cut, "text_key string, item long, low long, near array<long>")


def _verified(candidates: DataFrame, similarity: float) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, item, number, low, near, own in zip(*batch.columns, strict=True):
                near, own = (x.values.to_numpy().view(np.uint64) for x in (near, own))
                found = best_match(own, near, edits_allowed(len(own), similarity))
                if found:
                    rows.append((key.as_py(), item.as_py(), number.as_py(), found[0], low.as_py() + found[1]))
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([("text_key", pa.string()), ("item", pa.int64()), ("number", pa.int64()), ("edits", pa.int64()),
                        ("word", pa.int64())])
    return candidates.select("text_key", "id", "item", "low", "near", "words").mapInArrow(
        check, "text_key string, item long, number long, edits long, word long")


def contained_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per different text of ``docs`` and item found in it.

    It has the text's ``text_key``, the ``item``'s id, its fewest ``edits`` in words and the
    ``word``, counted from 0, at which that passage starts.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    known, keys = _index(items, item_id, item_text, similarity)
    about = keys.groupBy("kind").count().collect()  # one row per kind, some dozens at most
    if not about:
        return spark.createDataFrame([], "text_key string, item long, edits long, word long")
    bitmap, bits = _bitmap(keys, sum(r["count"] for r in about))
    sent = spark.sparkContext.broadcast(bitmap)
    hits = publish_texts(_hits(texts, sent, bits, {r["kind"] for r in about}, similarity), spark, "benchmark-hits")
    sent.destroy()
    starts = (hits.select("text_key", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("places").alias("at"))))
              .join(bounded_broadcast(keys, max_bytes=BROADCAST_BYTES), "key")
              .select("text_key", "item", "length", (F.col("at") - F.col("place")).alias("begin")).distinct())
    asked = publish(starts.groupBy("text_key").agg(F.collect_list(F.struct("item", "length", "begin")).alias("asked")),
                    spark, "benchmark-candidates")
    chosen = texts.join(bounded_broadcast(asked, max_bytes=BROADCAST_BYTES), "text_key").select("text_key", "text", "asked")
    around = publish_texts(_surroundings(chosen, similarity), spark, "benchmark-surroundings")
    found = _verified(around.dropDuplicates(["text_key", "item", "low"]).join(bounded_broadcast(known, max_bytes=BROADCAST_BYTES), "item"), similarity)
    best = found.groupBy("text_key", "number", "item").agg(F.min(F.struct("edits", "word")).alias("best"))
    return publish(best.select("text_key", "item", "best.*"), spark, "benchmark-matches")
