"""Rearranged texts, filter audits and vector search against plain Python versions; all texts are made up."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlens.llm import fill_in_middle, filter_audit, nearest_vectors, parts

TEXTS = ["a\nb\nc", "a\n\n\nb\n", "\n", "", None, "one line", "é\n中文\n\U0001f600 x\n" * 40, "has <P> inside\nx\n",
         "ends <\nS>\nx<\n", "tab\tand\rreturn\n", "x" * 50_000 + "\n" + "y\n" * 3000]


def plain_rearranged(text, key, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("rate", [100, 60])
def test_rearranged_texts_match_plain_python_and_can_be_restored(spark, odd, rate, monkeypatch):
    monkeypatch.setattr(parts, "ROWS", 3)
    rows = [(i if i % 7 else None, t) for i, t in enumerate(TEXTS * 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").union(odd.select("doc_id", "text"))
    made = frame.withColumn("m", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"), rate=rate))
    out = made.withColumn("again", fill_in_middle.restored(F.col("m.output"), F.col("m.form"))).collect()
    assert {r["m"]["form"] for r in out} == {"plain", "spm", "psm"}
    for r in out:
        assert tuple(r["m"]) == plain_rearranged(r["text"], r["doc_id"], rate, 50)
        assert r["again"] == (r["text"] or "")
    assert made.limit(0).count() == 0


def test_parts_are_bounded_and_complete():
    import pyarrow as pa
    texts = pa.array(["x" * n if n else None for n in (5, 0, 3, 50, 1, 1, 9, 4)])
    got = list(parts.bounded_parts(texts, 10, 3))
    assert got == [(0, 3), (3, 1), (4, 2), (6, 1), (7, 1)]


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (len(found), len(set(found)), len(re.findall("[A-Z]", text or "")),
            len(re.findall(r"[#$%&*|]", text or "")), len(text or ""))


def test_transducer_counts_match_regular_expressions(spark, odd):
    texts = [*TEXTS, "A b A b c", " lead and trail ", "ÀÉ Z#$|\x1f", "\x0b\x0c", "a" * 9 + " " + "a" * 9]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").union(odd.select("text"))
    for r in frame.select("text", filter_audit.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(r["c"]) == plain_counts(r["text"])


def test_interactions_match_a_replay_of_every_order(spark):
    rng = np.random.default_rng(5)
    texts = ["short", "Long text " * 5, "$ sign", "", None, "X Y Z", "same same same"]
    docs = [(int(i), texts[rng.integers(len(texts))], [None, "", "a", "b"][rng.integers(4)], 1) for i in range(120)]
    docs += [(7, "same row", "a", 1), (7, "same row", "a", 1), (None, "short", "b", 1)]
    marks = [(i, int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 120, 2)] + [(0, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, failed int")
    known = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    checks = {"A": F.expr("words < 3"), "B": F.expr("symbols > 0")}
    failed = filter_audit.failures(frame, checks, "C")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
           for r in filter_audit.interactions(failed, "ABC", known, "quality", "toxic", "doc_id").collect()}

    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    labels = {i: (q, t) for i, q, t in marks if q is not None}
    want, removals = Counter(), Counter()
    for i, text, part, _ in docs:
        words, _, _, symbols, _ = plain_counts(text)
        fails = {x for x, bad in zip("ABC", (words < 3, symbols > 0, i is not None and first[text or ""] < i)) if bad}
        for order in map("".join, permutations("ABC")):
            out = False
            for step, name in enumerate(order, 1):
                cell = (part or "", order, step)
                removed = name in fails and not out
                good, bad = labels.get(i, (0, 0))
                for k, value in enumerate((not out and not removed, removed, name in fails and out, fails == {name},
                                           removed and good == 1, removed and bad == 1)):
                    want[*cell, k] += value
                removals[part or "", name] += removed
                out = out or removed
    assert len(got) == 3 * 6 * 3
    for (part, order, step), row in got.items():
        assert row == (*[want[part, order, step, k] for k in range(6)], removals[part, order[step - 1]])
    assert filter_audit.interactions(failed.limit(0), "ABC", known, "quality", "toxic", "doc_id").count() == 0


def exact_nearest(rows, k):
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items()}
    out = {}
    for q in units:
        if q % 10 == 0:
            scores = [(-round(float(units[q] @ v), 12), i) for i, v in units.items() if i != q]
            out[q] = [i for _, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("size", [3, 64, 100])
def test_found_vectors_match_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERY_BYTES", 8 * size * 20)  # several blocks of queries
    rng = np.random.default_rng(size)
    rows = {i: (rng.normal(size=size) + 0.5).astype(np.float32).tolist() for i in range(600)}
    for i in range(40, 60):  # ties
        rows[i] = rows[40]
    odd = [(600, None), (610, [0.0] * size), (620, [float("nan")] * size), (630, [None] * size), (640, [1.0] * (size + 1)),
           (650, [float("inf")] + [1.0] * (size - 1)), (660, []), (None, [1.0] * size), (5, rows[5])]
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<float>, score double")
    found = nearest_vectors.nearest(nearest_vectors.vector_index(frame.repartition(4)), F.col("id") % 10 == 0).collect()
    got, want = {}, exact_nearest(rows, 5)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        a, b = np.array(rows[r["query_id"]], float), np.array(rows[r["vec_id"]], float)
        assert r["score"] == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert got.keys() == want.keys() and got[50] == [40, 41, 42, 43, 44]
    assert np.mean([i in got[q] for q in want for i in want[q]]) > 0.98


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1e300, 0.0]), (1, [1e-300, 1e-300])], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(nearest_vectors.vector_index(rows), F.col("id") == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 1)]
    assert got[0]["score"] == pytest.approx(0.5 ** 0.5)
    empty = nearest_vectors.vector_index(rows.limit(0))
    assert nearest_vectors.nearest(empty, F.col("id") == 0).count() == 0
