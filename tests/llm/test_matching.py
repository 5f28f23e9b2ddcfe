"""Operators that compare documents with each other or with benchmark items, and archives."""

import base64
import hashlib
import io
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlens.llm import decontamination, groups, line_dedup, similarity, warc
from pitchlens.llm.hashing import word_hashes


def words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


def changed(rng, text, edits):
    """The text with some words replaced, dropped or doubled."""
    out = list(text)
    for i in rng.choice(len(out), edits, replace=False):
        out[i] = str(rng.choice([f"new{i}", "", f"{out[i]} {out[i]}"]))
    return [w for w in out if w]


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(25):
        base = words(rng, int(rng.integers(40, 200)))
        texts += [" ".join(changed(rng, base, int(rng.integers(0, 5)))) for _ in range(int(rng.integers(1, 9)))]
    texts += [texts[0], texts[0].upper(), "", None, "one two", "One, two!"]
    sets = [set(s.tolist()) for s in similarity.shingle_sets(texts, 5)]
    links, root = defaultdict(int), list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.similar_documents(frame, block=10).collect()}
    assert got == {i: (root[i], links[i]) for i in range(len(texts))}


def test_similarity_of_odd_rows(odd):
    got = similarity.similar_documents(odd).collect()
    assert len(got) == odd.count()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[2]["class_id"] == 1 and by_id[9]["n_links"] == 1 and by_id[3]["n_links"] == 0
    assert similarity.similar_documents(odd.limit(0)).count() == 0


def test_one_of_similar_documents_stays_whatever_their_ids(spark):
    rng = np.random.default_rng(6)
    a, b, c, d, e = (words(rng, 100) for _ in range(5))
    near = lambda text: [*text[:-1], "new"]
    rows = [(1, a), (5, near(a)), (5, b), (5, c), (5, near(c)), (None, d), (None, near(d)), (7, e), (7, e), (None, near(b))]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].split()) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 5 and (1, a) in kept and (5, b) in kept and (7, e) in kept
    assert sum(x in ((5, c), (5, near(c))) for x in kept) == 1
    assert sum(x in ((None, d), (None, near(d))) for x in kept) == 1


def test_banding_reaches_its_recall():
    bands, rows = similarity.bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= similarity.MOST_HASHES


def test_connected_groups_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501)]
    got = {r["node"]: r["root"] for r in groups.connected(spark.createDataFrame(links, "node long, first long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500, 502: 500}


def found_items(spark, docs, items):
    """(item, edits, word) of every text's items, by its place in ``docs``."""
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(frame.repartition(8), table)
    keyed = frame.select("doc_id", decontamination.text_key(F.col("text")).alias("text_key"))
    out = defaultdict(list)
    for r in keyed.join(found, "text_key").collect():
        out[r["doc_id"]].append((r["item"], r["edits"], r["word"]))
    return out


def test_benchmark_items_match_brute_force(spark):
    rng = np.random.default_rng(2)
    text = lambda n: [f"w{i}" for i in rng.integers(0, 60, n)]
    items = [text(int(n)) for n in rng.integers(1, 40, 60)]
    docs = []
    for item in items:
        edits = int(rng.integers(0, decontamination.edits_allowed(len(item), 0.8) + 2))
        docs.append(text(30) + changed(rng, item, min(edits, len(item))) + text(20))
    want = set()
    for d, words_of in enumerate(docs):
        hashes = word_hashes([" ".join(words_of)])[0]
        for i, item in enumerate(items):
            own = word_hashes([" ".join(item)])[0]
            best = decontamination.edits_within(own, hashes, decontamination.edits_allowed(len(own), 0.8))
            if best:
                want.add((d, i, best[0]))
    found = found_items(spark, [" ".join(x) for x in docs], [(i, " ".join(x)) for i, x in enumerate(items)])
    assert {(d, i, edits) for d, hits in found.items() for i, edits, _ in hits} == want


def test_benchmark_items_in_odd_rows(spark, odd):
    rows = [(100, None), (101, ""), (102, " .,"), (None, "x")]
    table = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.contained_items(odd, table)
    hits = odd.join(found, decontamination.text_key(odd["text"]) == found["text_key"]).collect()
    assert [(r["doc_id"], r["item"]) for r in hits] == [(7, None)]
    assert decontamination.contained_items(odd, table.limit(0)).count() == 0
    assert decontamination.contained_items(odd.limit(0), table).count() == 0


@pytest.mark.parametrize("length", [5, 10, 20, 40])
def test_a_passage_at_exactly_the_least_similarity_matches(length):
    item = [f"w{i}" for i in range(length)]
    passage = [f"new{i}" if i % 5 == 3 else w for i, w in enumerate(item)]
    most = decontamination.edits_allowed(length, 0.8)
    hashes = lambda x: word_hashes([" ".join(x)])[0]
    assert decontamination.best_match(hashes(item), hashes(passage), most) == (length // 5, 0)
    passage[1] = "new"
    assert decontamination.best_match(hashes(item), hashes(passage), most) is None


def test_positions_after_dropped_and_added_words(spark):
    item = [f"w{i}" for i in range(20)]
    before = ["x", "y", "z", "q", "r"]
    passages = [item, item[:3] + item[5:], item[:4] + ["new", "more", "words"] + item[4:], item[1:], item[:-2]]
    found = found_items(spark, [" ".join(before + p + ["after"] * 9) for p in passages], [(1, " ".join(item))])
    assert [found[i] for i in range(5)] == [[(1, 0, 5)], [(1, 2, 5)], [(1, 3, 5)], [(1, 1, 5)], [(1, 2, 5)]]


def test_short_items_and_items_without_id_are_found(spark):
    rng = np.random.default_rng(8)
    items = [words(rng, 1 + i % 7) for i in range(70)]
    table = [(2 ** 60 + i if i % 2 else None, " ".join(x)) for i, x in enumerate(items)]
    docs = [" ".join(["before"] * (i % 5) + x + ["after"] * (i % 3)) for i, x in enumerate(items)]
    found = found_items(spark, docs, table)
    for i in range(len(items)):
        assert (2 ** 60 + i if i % 2 else None, 0, i % 5) in found[i]


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_edited_passages_of_every_length_are_found(spark, share):
    rng = np.random.default_rng(int(share * 10))
    lengths = [n for n in (5, 6, 7, 8, 10, 15, 19, 20, 35, 40, 59, 200) for _ in range(60)] + [1000] * 5 + [5000] * 2
    items = [words(rng, n) for n in lengths]
    docs = []
    for item in items:
        edits = int(share * len(item) + 1e-9)
        gaps = np.full(edits + 1, (len(item) - edits) // (edits + 1))
        gaps[:(len(item) - edits) % (edits + 1)] += 1
        passage = list(item)  # replaced words at even distances leave the shortest whole parts
        for i in np.cumsum(rng.permutation(gaps)[:-1] + 1) - 1:
            passage[i] = f"new{i}"
        docs += [" ".join(words(rng, 50) + x + words(rng, 50)) for x in (passage, changed(rng, item, edits))]
    found = found_items(spark, docs, [(i, " ".join(x)) for i, x in enumerate(items)])
    missed = defaultdict(int)
    for d in range(len(docs)):
        missed[lengths[d // 2]] += d // 2 not in [i for i, _, _ in found[d]]
    assert all(n <= 1 for n in missed.values()) and sum(missed.values()) <= 4, missed
    assert missed[1000] == missed[5000] == 0


def test_edit_distance_matches_a_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(1, 12))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.edits_within(a, b, 99)[0] == min(row)


def test_repeated_passages_are_deleted_once(spark, odd):
    rng = np.random.default_rng(4)
    line = lambda n: " ".join(words(rng, n))
    passage = [line(12) for _ in range(6)]
    own = [[line(20) for _ in range(4)] for _ in range(4)]
    docs = [(1, own[0][:2] + passage + own[0][2:]), (2, passage + own[1]), (3, own[2] + passage), (4, own[3] + passage[:2]),
            (5, [line(80), "short"]), (6, own[0] * 2)]
    frame = spark.createDataFrame([(i, "\n".join(x)) for i, x in docs], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.without_repeated_runs(frame).collect()}
    assert got[1] == docs[0][1] and got[2] == own[1] and got[3] == own[2]
    assert got[4] == docs[3][1] and got[5] == docs[4][1]  # two shared lines are too few words
    assert got[6] == own[0]  # the first document has these lines only in two short parts
    kept = line_dedup.without_repeated_runs(odd)
    assert kept.columns == [*[c for c in odd.columns if c != "text"], "text", "runs"] and kept.count() == odd.count()
    assert line_dedup.without_repeated_runs(odd.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_deleted_lines_match_brute_force(spark, seed):
    """A line goes if it lies in a run of at least 8 words that an earlier place has, line for line."""
    rng = np.random.default_rng(seed)
    least = 8
    line = lambda: " ".join(f"w{i}" for i in rng.integers(0, 9, rng.integers(1, 5)))
    stock = [line() for _ in range(40)]
    docs = []
    for _ in range(60):
        lines = [line() for _ in range(int(rng.integers(0, 8)))]
        for _ in range(int(rng.integers(0, 4))):
            at = int(rng.integers(0, 36))
            lines += stock[at:at + int(rng.integers(1, 7))] + [line()]
        docs.append(lines)
    seen, want = set(), []
    for lines in docs:
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone |= set(range(i, j))
                    seen.add(run)
        want.append([x for i, x in enumerate(lines) if i not in gone])
    frame = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_runs(frame, least=least).collect()}
    assert sum(map(len, want)) < sum(map(len, docs))
    assert got == {i: "\n".join(x) for i, x in enumerate(want)}


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://d\r\nX: 1", ""),
             (5, "http://e", "0123456789" * 1000), (6, "u", "WARC/1.1\r\n\r\n"), (6, "u", "WARC/1.1\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(frame, chunk_bytes=999), chunk_bytes=700).collect()
    data, last = defaultdict(bytes), {}
    for c in sorted(chunks, key=lambda c: c["chunk_no"]):
        assert len(c["data"]) <= 700
        if c["record_id"] != 6:
            data[c["record_id"]] += c["data"]
        if c["last"]:
            last[c["record_id"]] = c
    assert sum(c["last"] for c in chunks) == len(pages)
    for page_id, _, html in pages:
        full = (html or "").encode()
        assert last[page_id]["payload_bytes"] == len(full)
        assert last[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(full).digest()).decode()
    assert data[1] == "<p>é</p>".encode() and len(data[5]) == 10_000
    assert (last[2]["record_type"], last[2]["refers_to"]) == ("revisit", 1)
    assert (last[4]["record_type"], last[4]["refers_to"]) == ("revisit", 3)
    assert last[6]["record_type"] == "response"
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0


def test_a_damaged_archive_is_reported():
    row = {"size": 5, "_first": None, "record_id": 1, "url": "u", "_sha": hashlib.sha1(b"hello").hexdigest()}
    head = warc.record_head(row, "2024-01-01T00:00:00Z")
    assert [c["bytes_so_far"] for c in warc.read_chunks(io.BytesIO(head + b"hello\r\n\r\n"), 2)] == [2, 4, 5]
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_chunks(io.BytesIO(head + b"hellO\r\n\r\n"), 2))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_chunks(io.BytesIO(head + b"hel"), 2))


def test_word_hashes_ignore_case_and_blocks(monkeypatch):
    texts = ["A b-c", None, "", "a B c", "déjà vu " * 50]
    whole, at = word_hashes(texts)
    monkeypatch.setattr("pitchlens.llm.hashing.BLOCK", 7)
    parts, again = word_hashes(texts)
    assert (whole == parts).all() and (at == again).all()
    assert at.tolist() == [0, 3, 3, 3, 6, 106] and (whole[:3] == whole[3:6]).all()
