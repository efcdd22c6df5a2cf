"""Turn raw documents into packed training windows, one stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.llm import mixing, packing, repeats, similarity, toxicity
from counterpane.llm.queries import TOKENIZER
from counterpane.llm.tables import small_side, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity doesn't reach a toxic grade."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = toxicity.grade_severity(docs, model).where("toxic").select("doc_id")
    return docs.join(small_side(stored(toxic, "toxic")), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of similar documents.

    A doc_id may stand in many rows. Rows are told apart by doc_id and text, and of those that agree in both one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similarity.similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), size=5, percent=80)
    members = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("group"), F.count("*").alias("times"))
    members = stored(members, "members")
    ids = keyed.select("_row", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    chosen = members.join(ids, "_row").groupBy("group").agg(first.alias("_row")).select("_row")
    copies = members.join(chosen, "_row", "left_anti").select("_row")
    left = keyed.join(small_side(stored(copies, "copies")), "_row", "left_anti")
    repeated = members.where("times > 1").select("_row")
    if not repeated.isEmpty():
        repeated = small_side(repeated)
        once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(once)
    return left.select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that stand more than once; emptied ones go.

    The earliest place of a passage isn't spared: what many documents
    share is boilerplate.
    """
    cut = repeats.cut_word_runs(docs, longest=50).where((F.col("n_cut") == 0) | F.col("text").rlike(r"[^\t-\r ]"))
    return cut.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copies of documents, so that small sources weigh more, in random order."""
    return mixing.replicate(docs, mixing.repetition_rates(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each training window."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
