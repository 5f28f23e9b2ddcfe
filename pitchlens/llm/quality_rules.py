"""Document quality rules with verdicts on whole hosts.

Each document is measured and checked against rules. The rule failures are then
counted per host, each host's failure rate is shrunk towards the corpus-wide rate
with an empirical beta prior, and the host's verdict is joined back to its
documents. A host whose shrunk rate is too high is distrusted: its documents must
meet stricter limits. A document that breaks no rule by a wide margin is therefore
kept wherever it comes from, and a small host is not condemned by a few bad pages.

Everything runs as DataFrame expressions inside the JVM. The per-document work
needs no shuffle; only counts per host are exchanged, summed in each task first,
so a host with a third of all documents costs one row per task.

Edge cases: a null or empty text has no words and fails the word minimum. Documents
with a null host form one host of their own. Repeated rows are measured and returned
each. An empty table gives an empty result. All findings sit in one struct column, so
the input's own columns keep their values whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import fields_of
from pitchlens.session import publish

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Limits:
    """Limits of the rules; shares are of the document's words, or lines for repeated lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_repeated_lines: float = 0.3
    min_word_length: float = 2.0
    max_word_length: float = 15.0
    # A distrusted host's documents must stay under this share of the three upper limits.
    distrusted_share: float = 0.5
    # A host is distrusted when its shrunk failure rate exceeds this.
    max_host_failure_rate: float = 0.5


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Number of words inside ``size``-word windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hash. Most texts repeat only a few distinct windows,
    which are then looked up directly; with more, the windows are sorted together with
    their positions, so the cost stays that of a sort for very long, repetitive texts.
    """
    few = 16

    def windows(ws: Column) -> Column:
        return F.slice(F.transform(ws, lambda w, i: F.xxhash64(
            w, *[F.get(ws, i + k) for k in range(1, size)])), F.lit(1), F.size(ws) - size + 1)

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("before")),
            lambda s, p: F.struct((s["n"] + F.least(F.lit(size), p - s["before"])).alias("n"),
                                  p.alias("before")),
            lambda s: s["n"])

    def by_sorting(hashes: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(
            hashes.alias("h"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("at")))
        starts = bind(placed, lambda p: F.filter(p, lambda w, i: (
            (w["h"] == F.get(p, i - 1)["h"]) | (w["h"] == F.get(p, i + 1)["h"]))))
        return covered(F.sort_array(F.transform(starts, lambda w: w["at"])))

    def by_lookup(hashes: Column, repeated: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return covered(F.array_compact(at))

    def count(hashes: Column) -> Column:
        twice = bind(F.sort_array(hashes), lambda s: F.array_distinct(
            F.filter(s, lambda h, i: h == F.get(s, i + 1))))
        return bind(twice, lambda r: F.when(F.size(r) == 0, F.lit(0))
                    .when(F.size(r) <= few, by_lookup(hashes, r)).otherwise(by_sorting(hashes)))

    return F.when(F.size(words) <= size, F.lit(0)).otherwise(
        bind(bind(words, windows), count)).cast("long")


def measured(df: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` with the counts that the rules compare."""
    filled = F.coalesce(F.col(text), F.lit(""))
    split = df.select(F.struct("*").alias("row"), F.array_remove(F.split(filled, SPACE), "").alias("_words"),
                      F.filter(F.split(filled, "\n"), lambda x: x.rlike(NOT_SPACE)).alias("_lines"))
    lines = F.col("_lines")
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(filled, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"))
    return split.select(*fields_of("row", df, without=(into,)), counts.alias(into))


def base_failed(q: Column, limits: Limits) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((q["n_words"] < limits.min_words)
            | (100 * q["n_repeat_words"] > limits.max_repeat_percent * q["n_words"]))


def exceeds(q: Column, limits: Limits, share: float = 1.0) -> Column:
    """Whether symbols, repeated lines or word lengths pass ``share`` of their limits."""
    return ((q["n_symbols"] > share * limits.max_symbols_per_word * q["n_words"])
            | (q["n_dup_lines"] > share * limits.max_repeated_lines * q["n_lines"])
            | (q["word_chars"] < limits.min_word_length * q["n_words"])
            | (q["word_chars"] > limits.max_word_length * q["n_words"]))


def host_verdicts(df: DataFrame, host: str = "source", quality: str = "quality",
                  limits: Limits = Limits()) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and whether it is distrusted.

    The beta prior's mean and strength are fitted to the hosts' observed rates by the method
    of moments, after taking off the variance that sampling alone would cause. Only these two
    numbers come to the driver.
    """
    q = F.col(quality)
    failed = (base_failed(q, limits) | exceeds(q, limits)).cast("long")
    hosts = (df.groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("documents"), F.sum(failed).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    m, v, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    m = m or 0.0
    spread = m * (1 - m)
    between = max((v or 0.0) - spread * (noise or 0.0), 1e-6 * spread)
    strength = max(spread / between - 1, 1.0) if spread else 1.0
    shrunk = (F.col("failures") + m * strength) / (F.col("documents") + strength)
    return (hosts.withColumn("failure_rate", shrunk)
            .withColumn("distrusted", shrunk > limits.max_host_failure_rate))


def assess(df: DataFrame, text: str = "text", host: str = "source", into: str = "quality",
           keep: list[str] | None = None, limits: Limits = Limits()) -> DataFrame:
    """Measure every document, judge its host and give the verdict ``kept``.

    Returns the columns ``keep`` (default: all) and the struct ``into`` with the counts,
    ``base_failed``, ``host_failure_rate``, ``host_distrusted`` and ``kept``. The measured
    table is written once, so texts are measured once although they are used twice; host
    verdicts are written too, which tells the planner whether they are small enough to send
    to every executor.
    """
    spark = df.sparkSession
    kept_columns = df.select(*[F.col(f"`{c}`") for c in keep]) if keep else df
    row = F.struct(*[F.col(f"`{c}`") for c in kept_columns.columns])
    measures = measured(df.select(row.alias("row"), F.col(host).alias("host"), F.col(text).alias("text")), "text", "q")
    rows = publish(measures.drop("text"), spark, "quality-measures")
    hosts = publish(host_verdicts(rows, "host", "q", limits)
                    .select(F.col("host").alias("judged"), "failure_rate", "distrusted"),
                    spark, "host-verdicts")
    q = F.col("q")
    bad = base_failed(q, limits)
    kept = ~bad & ~exceeds(q, limits) & ~(F.col("distrusted") & exceeds(q, limits, limits.distrusted_share))
    return (rows.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
            .select(*fields_of("row", kept_columns, without=(into,)),
                    q.withField("base_failed", bad)
                    .withField("host_failure_rate", F.col("failure_rate"))
                    .withField("host_distrusted", F.col("distrusted"))
                    .withField("kept", kept).alias(into)))
