"""Operators that judge, count, place or choose single documents, against plain Python versions."""

import json
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlens.llm import language_id, mixing, quality_classifier, quality_rules, sharding, token_counts
from pitchlens.llm.columns import row_hash
from pitchlens.llm.samples import fitting_sample


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_plain_python(spark, odd):
    texts = ["a b c a b c a b c", "a b c d a b c", "x x x x x", " ".join("abcd"[i * i % 4] for i in range(300)),
             " ".join(f"v{i % 40}" for i in range(90)), "tab\tand\vnew\nline #*", "é è |"]
    frame = odd.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in quality_rules.measured(frame).collect():
        q = row["quality"]
        got = tuple(q[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain_measures(row["text"]), row["text"][:50]


def test_a_distrusted_host_keeps_clean_documents_only(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    doubtful = clean + " #######"  # within the limit, but over half of it
    rows = [(i, "###", "bad") for i in range(200)] + [(i, clean, "good") for i in range(200, 500)]
    rows += [(900, clean, "bad"), (901, doubtful, "bad"), (902, doubtful, "good"), (903, "###", "small")]
    got = {r["doc_id"]: r["quality"] for r in quality_rules.assess(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[900]["kept"] and not got[901]["kept"] and got[902]["kept"]
    assert got[901]["host_distrusted"] and not got[0]["kept"]
    assert got[903]["host_failure_rate"] < 1


def test_quality_rules_keep_all_rows_and_columns(odd):
    out = quality_rules.assess(odd)
    assert out.columns == [*odd.columns, "quality"]
    assert out.count() == odd.count() and {r[0] for r in out.select("n_words").collect()} == {7}
    assert quality_rules.assess(odd.limit(0)).count() == 0


def plain_shard(hashes, shards):
    """Jumps as a loop; ``hashes`` has a key's hash for every jump."""
    shard, ahead, jump = -1, 0, 0
    while ahead < shards:
        shard = ahead
        ahead = int((shard + 1) * (2 ** 31 / ((hashes[jump] % 2 ** 64 >> 33) + 1)))
        jump += 1
    return shard


def test_jumps_match_a_loop_and_move_keys_only_to_the_new_shard(spark):
    rows = spark.range(6000).withColumn("hashes", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.xxhash64("id", i)))
    for n in (1, 2, 16, 17, 1000):
        rows = rows.withColumn(f"s{n}", sharding.shard_of(F.col("id"), n))
    got = rows.collect()
    assert all(r[f"s{n}"] == plain_shard(r["hashes"], n) for r in got for n in (1, 2, 16, 17, 1000))
    before, after = (np.array([r[c] for r in got]) for c in ("s16", "s17"))
    assert set(after[before != after]) == {16}
    assert abs((before != after).mean() - 1 / 17) < 0.015
    assert np.bincount(before, minlength=16).min() > 300


def test_slots_have_no_gaps(spark, odd):
    frame = spark.range(3000).select(F.col("id").alias("doc_id"))
    rows = sharding.with_slots(frame.withColumn("shard", F.col("doc_id") % 3), "shard", "doc_id", rows_per_block=100)
    for shard in range(3):
        assert sorted(r["slot"] for r in rows.where(F.col("shard") == shard).collect()) == list(range(1000))
    assert sharding.assign_shards(odd, 4).count() == odd.count()
    assert sharding.assign_shards(odd.limit(0), 4).count() == 0


def test_shortage_goes_to_siblings_before_other_branches(spark):
    # Branch x can't fill leaf x1, so x2 takes over its share; y keeps its own budget.
    leaves = spark.createDataFrame([("x", "x1", 10), ("x", "x2", 1000), ("y", "y1", 1000), ("y", "y2", 1000)],
                                   "a string, b string, _tokens long")
    got = {r["b"]: r["_budget"] for r in mixing.leaf_budgets(leaves, ["a", "b"], 400, {}, 1).collect()}
    assert got == pytest.approx({"x1": 10, "x2": 190, "y1": 100, "y2": 100})
    got = {r["b"]: r["_budget"] for r in mixing.leaf_budgets(leaves, ["a", "b"], 2900, {"b": {"y2": 0}}, 1).collect()}
    assert got == pytest.approx({"x1": 10, "x2": 1000, "y1": 1000, "y2": 0})


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("text"), F.lit("s").alias("s"))
    assert mixing.mix(docs, ["s"], {}, F.lit(10), 1 / 3).count() == 1000


def test_mixture_matches_a_prefix_of_the_random_order(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "ab"[rng.integers(2)], "xyz"[rng.integers(3)], int(rng.integers(0, 30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, n long")
    placed = docs.select("*", row_hash(docs, 7).alias("h")).select("*", *[
        F.pmod(F.xxhash64("h", F.lit(e)), F.lit(mixing.DRAWS)).alias(f"d{e}") for e in (1, 2)]).collect()
    weights = {"a": {"a": 3.0}, "b": {"x": 2.0, "y": 0.5}}
    leaves = docs.groupBy("a", "b").agg(F.sum("n").alias("_tokens"))
    total = sum(r[3] for r in rows)
    want = set()
    for leaf in mixing.leaf_budgets(leaves, ["a", "b"], total * 1.2, weights, 2).collect():
        spent = 0
        for epoch in (1, 2):
            for r in sorted((r for r in placed if (r["a"], r["b"]) == (leaf["a"], leaf["b"])), key=lambda r: r[f"d{epoch}"]):
                if spent < leaf["_budget"]:
                    want.add((r["doc_id"], epoch))
                spent += r["n"]
    out = mixing.mix(docs, ["a", "b"], weights, F.col("n"), 1.2, max_epochs=2, rows_per_slice=50).collect()
    assert {(r["doc_id"], r["mix_epoch"]) for r in out} == want and len(out) == len(want)


def test_mixture_meets_its_budgets(spark, odd):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "p").otherwise("q").alias("s"))
    out = mixing.mix(docs, ["s"], {"s": {"p": 3, "q": 1}}, F.lit(5), 0.8, max_epochs=2, rows_per_slice=300)
    got = {r["s"]: r["t"] for r in out.groupBy("s").agg(F.sum("mix_tokens").alias("t")).collect()}
    assert got["p"] == 10_000 and abs(got["q"] - 6_000) <= 5  # p is full after two epochs
    assert out.where("mix_epoch = 1 and s = 'p'").select("doc_id").distinct().count() == 1000
    for frame in (odd, odd.limit(0)):
        everything = mixing.mix(frame, ["lang", "source"], {}, mixing.word_tokens(F.col("text")))
        assert everything.where("mix_tokens > 0").count() == frame.where(r"text rlike '\\S'").count()


def test_merging_matches_a_repeated_search_for_the_best_pair():
    merges = [["a", "b"], ["b", "c"], ["ab", "c"], ["a", "a"], ["aa", "a"], ["abc", "abc"]]
    ranks = {tuple(m): i for i, m in enumerate(merges)}

    def plain(text):
        parts = list(text)
        while pairs := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
            _, i = min(pairs)
            parts[i:i + 2] = ["".join(parts[i:i + 2])]
        return len(parts)

    counts = token_counts.PieceCounts(merges)
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = "".join(rng.choice(list("abcd"), rng.integers(0, 14)))
        assert counts.count(text.encode()) == plain(text), text


def test_token_counts_match_the_tokenizers_library(spark, odd):
    import os
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    extra = ["a<|endoftext|>b <|endoftext|>", "it's  \n\n x  'S", "é" * 3000, "x" * 5000, "١٢٣ ²½ 中文字 \U0001f600"]
    frame = odd.select("text").union(spark.createDataFrame([(t,) for t in extra], "text string"))
    for row in frame.withColumn("n", token_counts.token_count(spark, F.col("text"), path)).collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
    assert token_counts.TokenCounter(json.dumps({"model": {"merges": []}}))("abc") == 3


def test_samples_stay_bounded_when_ids_repeat(spark):
    rows = spark.range(300).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("doc_id"),
                                   F.concat(F.lit("text "), "id").alias("text"), (F.col("id") % 2).alias("label"))
    sample = fitting_sample(rows, rows, "doc_id", "text", "label", 250)
    assert len(sample) == rows.select("doc_id").distinct().count() == 201
    assert len(fitting_sample(rows, rows, "doc_id", "text", "label", 50)) == 50


def test_fitting_texts_are_whole_and_bounded_in_bytes(spark):
    rows = spark.createDataFrame([(i, "x" * (10 if i else 5000), 1) for i in range(50)], "doc_id long, text string, label int")
    sample = fitting_sample(rows, rows, "doc_id", "text", "label", 1000, most_bytes=320)
    assert len(sample) == 32 and set(sample["text"]) == {"x" * 10}


def test_languages_are_told_apart(spark, odd):
    rng = np.random.default_rng(2)
    parts = {"en": "the th ing and wh ed", "de": "der sch ung und ei st", "fr": "eau le oi que ent é", "es": "ción el ado que os ñ"}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang].split(), 2)) for _ in range(40))
    langs = list(parts) * 60
    model = language_id.fit([make(x) for x in langs], langs)
    assert np.mean([model.predict(make(x))[0] == x for x in langs]) > 0.98
    got = odd.select("text", language_id.language(F.col("text"), model).alias("l")).collect()
    assert all((r["l"]["lang"] == "und") == (not re.search("[a-z]", r["text"] or "")) for r in got)
    assert language_id.fit([], []).predict("text") == ("und", 0.0)
    assert language_id.fit(["some text"], ["xx"]).predict("12 ab")[0] == "xx"
    assert language_id.fit(["some text"], ["xx"]).predict("\u00bd \u00b2 \u2462 _ 7")[0] == "und"  # number signs


def test_network_finds_a_mark_anywhere_in_a_text(spark, odd):
    rng = np.random.default_rng(4)
    noise = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    good = [noise(300) for _ in range(150)]
    bad = [noise(150) + "$$!" * 20 + noise(150) for _ in range(150)]
    net = quality_classifier.fit(good + bad, np.array([1.0] * 150 + [0.0] * 150))
    assert quality_classifier.score(net, noise(500)) > 0.5 > quality_classifier.score(net, noise(200) + "$$!" * 20)
    scores = [r[0] for r in odd.select(quality_classifier.quality_score(F.col("text"), net)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality_classifier.score(quality_classifier.fit([], np.zeros(0)), "x") == pytest.approx(0.5)


def test_chunks_cover_every_window():
    data = bytes(np.random.default_rng(5).integers(0, 256, 10_000, np.uint8))
    covered = {bytes(c[i:i + quality_classifier.WIDTH]) for c in quality_classifier.chunks(data)
               for i in range(len(c) - quality_classifier.WIDTH + 1)}
    assert {data[i:i + quality_classifier.WIDTH] for i in range(len(data) - quality_classifier.WIDTH + 1)} <= covered
