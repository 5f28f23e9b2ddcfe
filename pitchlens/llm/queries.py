"""The corpus operators applied to the ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` tables.

Each job takes a session and the folder that holds the tables, reads them whole and
returns one DataFrame.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import (decontamination, fill_in_middle, filter_audit, language_id, line_dedup, mixing,
                           nearest_vectors, quality_classifier, quality_rules, sharding, similarity, token_counts, warc)
from pitchlens.llm.samples import fitting_sample
from pitchlens.operators.lookups import bounded_broadcast

TOKENIZER = "byte_bpe_50k.json"
MOST_TOKENS = 512
SHARDS = 16
QUALITY_FROM = 0.3
# Shares of the corpus by length of text and by language; sources share alike.
TARGET_WEIGHTS = {"domain": {"long": 0.6, "short": 0.4},
                  "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def remainder(key: str, divisor: int) -> Column:
    """A stable pseudo-random number of a document: the CRC-32 of its id's digits, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def domain(text: str = "text") -> Column:
    """Long texts of 2,000 characters or more, and short ones."""
    return F.when(F.length(text) >= 2000, "long").otherwise("short")


def host_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether its own and its source's failures let it stay."""
    docs = table(spark, source_dir, "documents")
    judged = quality_rules.assess(docs, keep=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate", "host_distrusted")])


def hierarchical_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents chosen so that tokens follow the target weights, up to four times each."""
    docs = table(spark, source_dir, "documents").withColumn("domain", domain())
    mixed = mixing.mix(docs, ["domain", "lang", "source"], TARGET_WEIGHTS, mixing.word_tokens(F.col("text")),
                       max_epochs=4)
    return mixed.select("doc_id", "domain", "lang", "source", "mix_epoch", "mix_tokens")


def byte_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of the labels is held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").where(remainder("doc_id", 5) != 0)
    sample = fitting_sample(docs, labels, "doc_id", "text", "quality", quality_classifier.SAMPLE_ROWS)
    net = quality_classifier.fit(sample["text"].tolist(), sample["label"].to_numpy(np.float64))
    scored = docs.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         quality_classifier.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_FROM).cast("int"))


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every record's size, digest and type."""
    archives = warc.write_archives(table(spark, source_dir, "pages"))
    return warc.read_archives(archives).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of fitting."""
    docs = table(spark, source_dir, "documents")
    # Text and language are drawn together, so a repeated id can't mix up its rows.
    known = docs.where(remainder("doc_id", 4) != 2).select(F.xxhash64("doc_id", "text").alias("row"), "text", "lang")
    sample = fitting_sample(known, known, "row", "text", "lang", language_id.SAMPLE_ROWS)
    model = language_id.fit(sample["text"].tolist(), sample["label"].tolist())
    found = docs.select("doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: the item, its edits in words and where it starts."""
    docs = table(spark, source_dir, "documents")
    found = decontamination.contained_items(docs, table(spark, source_dir, "benchmark"))
    keyed = docs.select("doc_id", decontamination.text_key(F.col("text")).alias("text_key"))
    return keyed.join(bounded_broadcast(found, max_bytes=decontamination.BROADCAST_BYTES), "text_key").select(
        "doc_id", F.col("item").alias("item_id"), "edits", F.col("word").alias("at_word"))


def repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text after deleting passages that earlier documents have, as length and checksum."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    clean = line_dedup.without_repeated_runs(docs)
    return clean.select("doc_id", F.size("runs").alias("n_runs"), "runs", "chars_before",
                        F.length("text").alias("chars_after"),
                        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def jump_hash_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once another shard is appended."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, SHARDS, grown="grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and its number of links to similar documents."""
    return similarity.similar_documents(table(spark, source_dir, "documents"))


def bpe_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = table(spark, source_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(spark, F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


# Failure conditions of the audited filters, on the counts of a text; E fails repeated texts.
AUDITED = {"A": "words < 200", "B": "100 * distinct_words < 50 * words", "C": "100 * capitals > 2 * code_points",
           "D": "symbols > 0"}


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove per source, for every order in which they could be applied."""
    failed = filter_audit.failures(table(spark, source_dir, "documents"), {k: F.expr(v) for k, v in AUDITED.items()}, "E")
    return filter_audit.interactions(failed, "ABCDE", table(spark, source_dir, "labels"), "quality", "toxic", "doc_id")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    index = nearest_vectors.vector_index(table(spark, source_dir, "embeddings"))
    return nearest_vectors.nearest(index, F.col("id") % 50 == 0)


def gap_training_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged to train filling in a gap: its form, sizes and checksums."""
    docs = table(spark, source_dir, "documents")
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("m")).select(
        "doc_id", "m.*")
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
                       checksum(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
