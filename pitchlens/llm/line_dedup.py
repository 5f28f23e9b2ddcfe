"""Delete runs of lines that an earlier document already has.

Lines are hashed. A gram is the shortest run of lines from some line on with half of the
wanted words, and winnowing keeps, for every run with all the wanted words, the gram with
the least hash in it. Two copies of a passage therefore always keep a gram in common,
wherever they stand. Each kept gram is joined with its first position in the corpus,
ordered by document and line; the match is extended line by line both ways as far as the
texts agree, and if it has enough words, the later copy is deleted. The first position of
a gram need not have the longest match, so grams that occur again are also compared by the
whole runs in which they were the least. These are the shortest runs with the wanted words
from every line and up to every line; together they cover every line of any longer repeated
run, so none is missed.

A gram carries the few lines around it, so matches are extended without reading any text
again. A passage that a third of all documents share costs one row per copy.

Edge cases: null texts have no lines and stay null. Blank lines are skipped in comparing
and deleted only within a run. Within one document the first copy stays. Rows equal in id
and text count as one document and are cleaned alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitchlens.llm.columns import fields_of
from pitchlens.llm.hashing import BASE, mixed
from pitchlens.operators.lookups import bounded_broadcast
from pitchlens.session import publish

MIN_WORDS = 50
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
GRAM = ("doc long, mark long, gram long, first int, last int, before array<long>, after array<long>, "
        "words_before array<int>, words_after array<int>, words int, lines_before array<int>, "
        "lines_after array<int>, runs array<struct<hash:long,from:int,to:int>>")


def run_ends(words: np.ndarray, least: int) -> np.ndarray:
    """For every line the end (exclusive) of the shortest run from it with ``least`` words; -1 if none."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least, "left")
    return np.where(ends <= len(words), ends, -1)


def fingerprints(hashes: np.ndarray, words: np.ndarray, least: int) -> list[tuple[int, int, int, list]]:
    """(hash, first line, end) of the grams that winnowing keeps, and (hash, first line, end) of their runs."""
    half, full = run_ends(words, -(-least // 2)), run_ends(words, least)
    powers = np.cumprod(np.full(len(hashes), BASE), dtype=np.uint64)
    shifts = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), INVERSE)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])

    def contents(first: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs: a polynomial over their lines' hashes, the same wherever a run stands."""
        return (sums[ends] - sums[first]) * shifts[first]

    reach = int(np.count_nonzero(half >= 0))  # only the last lines have no gram
    grams = mixed(contents(np.arange(reach), half[:reach]))
    total = np.concatenate([[0], np.cumsum(words)])
    up_to = np.flatnonzero(total >= least)  # ends of the shortest runs up to a line
    latest = np.searchsorted(total, total[up_to] - least, "right") - 1
    begins = np.flatnonzero(full >= 0)
    starts, ends = np.unique(np.concatenate([np.stack([begins, full[begins]]), np.stack([latest, up_to])], axis=1), axis=1)
    runs = contents(starts, ends).tolist()
    inside = np.searchsorted(half[:reach], ends, "right").tolist()
    kept: dict[int, list] = {}
    for i, stop, end, run in zip(starts.tolist(), inside, ends.tolist(), runs, strict=True):
        best = i + int(grams[i:stop].argmin())
        kept.setdefault(best, []).append((run - 2 ** 63, i, end))
    return [(int(grams[i]), i, int(half[i]), found) for i, found in sorted(kept.items())]


def kept_grams(df: DataFrame, key: str, text: str, least: int) -> DataFrame:
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body, mark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = [(n, x) for n, x in enumerate(map(str.strip, (body or "").split("\n"))) if x]
                words = np.array([len(x.split()) for _, x in lines], np.int64)
                if words.sum() < least:  # too short for any run
                    continue
                at = np.array([n for n, _ in lines])
                hashes = np.array([xxh3_64_intdigest(x.encode("utf-8", "replace")) for _, x in lines], np.uint64)
                signed = hashes.view(np.int64)
                total = np.concatenate([[0], np.cumsum(words)])
                for gram, a, b, runs in fingerprints(hashes, words, least):
                    # Lines on both sides, up to the wanted number of words.
                    low = max(int(np.searchsorted(total, total[a] - least, "right")) - 1, 0)
                    high = min(int(np.searchsorted(total, total[b] + least, "left")), len(words))
                    rows.append((doc, mark, gram - 2 ** 63, int(at[a]), int(at[b - 1]),
                                 signed[low:a][::-1], signed[b:high], words[low:a][::-1], words[b:high],
                                 int(words[a:b].sum()), at[low:a][::-1], at[b:high],
                                 [{"hash": h, "from": int(at[x]), "to": int(at[y - 1])} for h, x, y in runs]))
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("gram", pa.int64()), ("first", pa.int32()),
                        ("last", pa.int32()), ("before", longs), ("after", longs), ("words_before", ints),
                        ("words_after", ints), ("words", pa.int32()), ("lines_before", ints), ("lines_after", ints),
                        ("runs", pa.list_(pa.struct([("hash", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])))])
    return df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"),
                     F.xxhash64(text).alias("mark")).mapInArrow(grams, GRAM)


def agreeing(a: Column, b: Column) -> Column:
    """Number of leading elements in which two arrays agree."""
    differ = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: ~x["a"].eqNullSafe(x["b"]))
    place = F.array_position(differ, True)
    return F.least(F.size(a), F.size(b), F.when(place > 0, place - 1).otherwise(F.size(a))).cast("int")


def repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Per document (``doc``, ``mark``: its id and text hash) the ``runs`` of lines to delete.

    A run has its first and last line, counted from 0, and the id of the document that has it first.
    """
    grams = publish(kept_grams(df, key, text, least), df.sparkSession, "line-grams")
    place = F.struct("doc", "mark", "first")
    origin = (grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"),
                                        F.min(F.struct("doc", "mark", "first", "before", "after")).alias("o"))
              .where("n > 1").select("gram", "o"))
    met = grams.join(origin, "gram").where(
        place != F.struct(F.col("o.doc").alias("doc"), F.col("o.mark").alias("mark"), F.col("o.first").alias("first")))
    met = met.withColumn("up", agreeing(F.col("before"), F.col("o.before"))).withColumn(
        "down", agreeing(F.col("after"), F.col("o.after")))

    def total(words: str, n: str) -> Column:
        return F.aggregate(F.slice(words, F.lit(1), F.col(n)), F.lit(0), lambda s, w: s + w)

    def end(lines: str, n: str, own: str) -> Column:
        return F.when(F.col(n) > 0, F.get(lines, F.col(n) - 1)).otherwise(F.col(own))

    extended = met.where(F.col("words") + total("words_before", "up") + total("words_after", "down") >= least).select(
        "doc", "mark", end("lines_before", "up", "first").alias("from"),
        end("lines_after", "down", "last").alias("to"), F.col("o.doc").alias("first_doc"))
    runs = met.select("doc", "mark", F.explode("runs").alias("r")).select("doc", "mark", "r.*")
    earliest = (runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "mark", "from")).alias("e"))
                .where("n > 1").drop("n"))
    again = runs.join(earliest, "hash").where(F.struct("doc", "mark", "from") != F.col("e")).select(
        "doc", "mark", "from", "to", F.col("e.doc").alias("first_doc"))
    return extended.union(again).groupBy("doc", "mark").agg(
        F.array_sort(F.collect_set(F.struct("from", "to", "first_doc"))).alias("runs"))


def without_repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text", into: str = "runs",
                          least: int = MIN_WORDS) -> DataFrame:
    """``df`` with later copies of repeated runs deleted from ``text``, and the deleted ``into`` runs.

    A column named ``into`` is replaced.
    """
    runs = publish(repeated_runs(df, key, text, least), df.sparkSession, "line-runs")
    # Most documents have no such run; then the few that do are sent to the documents, not the other way round.
    runs = bounded_broadcast(runs.select("doc", "mark", F.col("runs").alias("found")), max_bytes=32 << 20)
    rows = df.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.join(runs, F.col("id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("mark")), "left")
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        F.col("found"), lambda r: (i >= r["from"]) & (i <= r["to"]))), "\n")
    return rows.select(*fields_of("row", df, without=(text, into)),
                       F.when(F.col("found").isNull(), F.col("text")).otherwise(clean).alias(text),
                       F.coalesce("found", F.array().cast(runs.schema["found"].dataType)).alias(into))
