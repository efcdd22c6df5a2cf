"""The operators with production settings, applied to the tables of a folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.llm import (
    dialogues,
    manifest,
    mixing,
    neighbours,
    packing,
    quality,
    ranking,
    repeats,
    similarity,
    simhash,
    token_store,
    toxicity,
    urls,
)

TOKENIZER = "byte_bpe_50k.json"

# Hosts and paths that are judged by hand; the longest that fits wins.
LISTED_URLS = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Words for gambling, drug and adult offers. Pages that use them are the examples from which URL rules are mined.
UNWANTED_TERMS = ["adult", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "viagra", "xxx"]


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _read(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that also stand elsewhere."""
    return repeats.remove_repeats(_read(spark, tables, "documents")).drop("kept")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids and describe what the files hold."""
    return token_store.token_digest(_read(spark, tables, "documents"), _tokenizer())


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, by a model fitted to the labelled ones."""
    docs = _read(spark, tables, "documents")
    return toxicity.grade_severity(docs, toxicity.fit_severity(docs, _read(spark, tables, "labels")))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge_quality(_read(spark, tables, "documents"))


def packed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Place all documents in windows of 2048 tokens that mix the sources evenly."""
    return packing.pack(_read(spark, tables, "documents"), _tokenizer())


def dialogue_views(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return dialogues.rotate_perspectives(_read(spark, tables, "conversations"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similarity.similar_groups(_read(spark, tables, "documents"), size=3, percent=90)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's URL by listed rules and by rules mined from what the pages themselves speak of."""
    pages = _read(spark, tables, "pages")
    return urls.judge_urls(pages, LISTED_URLS, urls.mine_rules(urls.label_pages(pages, UNWANTED_TERMS)))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    docs = _read(spark, tables, "documents")
    return mixing.replicate(docs, mixing.repetition_rates(docs))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle proof for every document, checked against a copy of the table in which a fifth of the texts lost their capitals."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    rows = manifest.prove_rows(_read(spark, tables, "documents"), {"text": F.when(altered, lowered).otherwise(F.col("text"))})
    rows = rows.withColumns({
        "proof_sha256": manifest.proof_digest(F.col("siblings")),
        "folded_root": manifest.fold_proof(F.col("found"), F.col("siblings")),
    })
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def simhash_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most 4 bits."""
    return simhash.simhash_groups(_read(spark, tables, "documents"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranking.search(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
