"""Prepare a training corpus from the ``documents`` table in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder
with the other tables. Its result is written and read again before the next stage, so a
lost executor costs at most part of one stage. All stages but the last return the columns
of the documents as they came; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import decontamination, mixing, quality_rules, sharding, similarity
from pitchlens.llm.columns import fields_of, unused_name
from pitchlens.llm.queries import SHARDS, TARGET_WEIGHTS, domain, table
from pitchlens.operators.lookups import bounded_broadcast
from pitchlens.session import publish

# Share of the tokens that reach mixing which the mixture may use.
BUDGET_SHARE = 0.9


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged together with their source."""
    verdict = unused_name(docs, "quality")
    judged = quality_rules.assess(docs, into=verdict)
    return judged.where(F.col(verdict)["kept"]).select(*_columns(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id.

    Rows are told apart by a stored number, as ids may be missing or repeated; null ids
    count as the largest. Documents without words are similar to nothing and stay.
    """
    rows = publish(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                   spark, "numbered-documents")
    groups = publish(similarity.similar_documents(rows, "row", "doc.text").where("n_links > 0").select("row", "class_id"),
                     spark, "similar-documents")
    first = groups.join(rows.select("row", F.col("doc.doc_id").alias("id")), "row").groupBy("class_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    copies = groups.join(first.select("first.row"), "row", "left_anti").select("row")
    return rows.join(publish(copies, spark, "dropped-copies"), "row", "left_anti").select(*fields_of("doc", docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, not even a slightly changed one."""
    found = decontamination.contained_items(docs, table(spark, sf_dir, "benchmark"))
    leaking = bounded_broadcast(found.select(F.col("text_key").alias("leaking")).distinct())
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.join(leaking, decontamination.text_key(text) == leaking["leaking"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose tokens follow the target weights as far as the supply allows, each at most once."""
    levels = {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", "source")
    mixed = mixing.mix(rows, levels, TARGET_WEIGHTS, mixing.word_tokens(F.col("text")), budget_share=BUDGET_SHARE)
    return mixed.select(*fields_of("doc", docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard they belong to and their slot in it."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the result of the last one."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
