"""How filters of a corpus interact: what each removes alone, after others, and on average.

Texts are counted by a transducer over their UTF-8 bytes: a table gives every byte a class,
and another gives, for the state (inside a word or not) and the class, what to note. Words
are the spans between a noted start and end; they go into a hash table that compares the
words themselves when their hashes meet, so distinct words are counted exactly.

Which filters a document fails is one number, a bit per filter. Documents are first added up
by part of the corpus and that number, so every order in which the filters could be applied
is worked out on a few sums, however many documents there are.

Edge cases: a null text counts as an empty one, and a null part as the empty string. A
document repeats another if its text equals that of a smaller id; rows with the smallest or
no id repeat none. Repeated marks of an id count once, the highest. Extra columns are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.parts import bounded_parts
from pitchlens.operators.lookups import bounded_broadcast
from pitchlens.session import publish

COUNTS = ("words", "distinct_words", "capitals", "symbols", "code_points")
SYMBOLS = b"#$%&*|"

# Classes of bytes.
SPACE, CAPITAL, SYMBOL, INNER, OTHER = range(5)
CLASS = np.full(256, OTHER, np.uint8)
CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASS[ord("A"):ord("Z") + 1] = CAPITAL
CLASS[list(SYMBOLS)] = SYMBOL
CLASS[0x80:0xC0] = INNER  # second and later bytes of a character

# What the transducer notes, as bits.
WORD_STARTS, WORD_ENDS, IS_CAPITAL, IS_SYMBOL, IS_CODE_POINT = 1, 2, 4, 8, 16
# By state (0 between words, 1 inside one) and class. A space leads to state 0, all else to 1.
NOTED = np.array([[IS_CODE_POINT, IS_CODE_POINT | IS_CAPITAL, IS_CODE_POINT | IS_SYMBOL, 0, IS_CODE_POINT]] * 2, np.uint8)
NOTED[0, SPACE + 1:] |= WORD_STARTS
NOTED[1, SPACE] |= WORD_ENDS


def counted(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts of every text. A text ends with an added space, which ends its last word."""
    data = b" ".join([*texts, b""])
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    classes = CLASS[np.frombuffer(data, np.uint8)]
    # The next state follows from the byte's class alone, so all steps can be taken at once.
    state = np.concatenate([np.zeros(1, np.uint8), (classes[:-1] != SPACE).view(np.uint8)])
    noted = NOTED[state, classes]
    per_text = lambda bit: np.add.reduceat(noted & bit != 0, starts, dtype=np.int64)
    begin, end = (np.flatnonzero(noted & bit) for bit in (WORD_STARTS, WORD_ENDS))
    at = np.searchsorted(begin, np.concatenate([starts, [len(data)]])).tolist()
    begin, end = begin.tolist(), end.tolist()
    distinct = [len({data[b:e] for b, e in zip(begin[i:j], end[i:j], strict=True)}) for i, j in zip(at, at[1:], strict=False)]
    return {"words": np.diff(at), "distinct_words": np.array(distinct, np.int64), "capitals": per_text(IS_CAPITAL),
            "symbols": per_text(IS_SYMBOL), "code_points": per_text(IS_CODE_POINT) - 1}


def text_counts(text: Column) -> Column:
    """Struct of the words, distinct words, capitals ``A`` to ``Z``, symbols and code points of a text."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        done = []
        for start, n in bounded_parts(texts):
            done.append(counted(pc.fill_null(texts.slice(start, n).cast(pa.binary()), b"").to_pylist()))
        columns = [np.concatenate([d[c] for d in done]) if done else np.zeros(0, np.int64) for c in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    return count(text)


def with_first_id(rows: DataFrame, key: str, content: str, into: str) -> DataFrame:
    """Add the smallest ``key`` of the rows with equal ``content``; null where there is only one row."""
    first = (rows.groupBy(F.col(content).alias("_content")).agg(F.min(key).alias(into), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    first = bounded_broadcast(first, max_bytes=64 << 20)
    return rows.join(first, rows[content] == first["_content"], "left").drop("_content")


def failures(docs: DataFrame, checks: Mapping[str, Column], repeats: str, key: str = "doc_id", text: str = "text",
             part: str = "source") -> DataFrame:
    """Per document its ``key``, ``part`` and ``failed``: a bit for every filter it fails, the first lowest.

    ``checks`` gives failure conditions on the columns of ``text_counts``; the filter named
    ``repeats`` comes last and fails documents whose text an earlier id has.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.md5(filled.cast("binary")).alias("content"), text_counts(filled).alias("c")).select(
        "id", "part", "content", "c.*")
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(checks.values())]
    stored = publish(rows.select("id", "part", "content", reduce(Column.__add__, bits).alias("failed")),
                     docs.sparkSession, "filter-failures")
    repeated = F.when(F.col("id") > F.col("first"), 1 << len(checks)).otherwise(0)
    return with_first_id(stored, "id", "content", "first").select(
        "id", "part", (F.col("failed") + repeated).alias("failed"))


def orders(names: str) -> Column:
    """Every step of every order of the filters: the order, the step, its filter and those before it, as bits."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [f"named_struct('filter_order', '{''.join(order)}', 'step', {i + 1}, 'own', {bit[name]}, "
             f"'before', {sum(bit[n] for n in order[:i])})"
             for order in permutations(names) for i, name in enumerate(order)]
    return F.inline(F.expr(f"array({', '.join(steps)})"))


def interactions(failed: DataFrame, names: str, marks: DataFrame, good: str, bad: str, mark_key: str) -> DataFrame:
    """One row per part, order and step with what the step's filter does there.

    ``marks`` says of some documents whether they are ``good`` or ``bad`` (1). ``shapley`` is
    what a filter removes, summed over all orders.
    """
    known = marks.groupBy(F.col(mark_key).alias("id")).agg(F.max(good).alias("good"), F.max(bad).alias("bad"))
    sums = (failed.join(known, "id", "left").groupBy("part", "failed")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("good") == 1).alias("good"),
                 F.count_if(F.col("bad") == 1).alias("bad")))
    steps = sums.select("*", orders(names))
    fails, reached = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    out = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"), total(reached & fails, "bad").alias("toxic_lost"))
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
