"""Ranked lexical search over impact-sorted postings.

Each posting holds what a term adds to a document's score. A task takes its documents in runs, sorts
their postings by impact and reads them from the highest down. After each round a document's score lies between what
was read for it and that sum plus the most that its unread terms could still add. A query is settled for a run
once no document there can reach the scores that it has already found; all others read on until scores are exact.
The best of all tasks are merged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.llm.tables import stored
from counterpane.llm.text import slices

# A term is a run of digits, ASCII letters and characters beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
TERMS_AT_ONCE = 1 << 20  # terms of all queries that share one pass over the documents
CELLS = 1 << 20  # scores that a task holds at once, of every query for a run of documents
ROUNDS = (0.1, 0.2, 0.4, 0.7, 1)  # shares of the postings at which bounds are drawn up


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, A-Z lower-cased."""
    return TERM.findall((text or "").encode().lower())


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: item_id, term."""
    key = queries.schema["item_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(set(terms_of(t.as_py()))) for t in batch.column("text")]
            owner = [k for k, terms in enumerate(found) for _ in terms]
            terms = pa.array([t.decode() for terms in found for t in terms], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner, pa.int32())), terms], ["item_id", "term"])

    found = queries.where("item_id IS NOT NULL").select("item_id", "text").mapInArrow(run, f"item_id {key.simpleString()}, term string")
    return found.distinct()


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For each row with a term: doc_id, length (all its terms) and how often it has each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lengths, ids, times = [], [], []
            for text in batch.column("text"):
                counts = Counter(terms_of(text.as_py()))
                held = counts.keys() & terms.keys()
                lengths.append(counts.total())
                ids.append([terms[t] for t in held])
                times.append([counts[t] for t in held])
            columns = [pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "length", "terms", "times"])

    schema = "doc_id long, length long, terms array<int>, times array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema).where("length > 0")


class Postings(NamedTuple):
    """What terms add to the scores of a run of documents, one entry for each document and term."""

    doc: np.ndarray
    term: np.ndarray
    impact: np.ndarray


class Wanted(NamedTuple):
    """The terms of all queries, in the order of terms: ``query[first[t]:first[t + 1]]`` hold term t."""

    query: np.ndarray
    term: np.ndarray
    first: np.ndarray


def best_scores(postings: Postings, docs: int, wanted: Wanted, enough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, document and exact score of all that may stand among a query's ``k`` best, read by falling impact.

    ``enough`` is the score below which a query needs no document.
    """
    doc, term, impact = (x[np.argsort(-postings.impact, kind="stable")] for x in postings)
    highest = np.zeros(len(wanted.first) - 1, np.int64)
    highest[term[::-1]] = impact[::-1]
    low = np.zeros((len(enough), docs), np.int64)
    seen = np.zeros((len(enough), docs), np.int32)
    unsettled, at = np.ones(len(enough), bool), 0
    for share in ROUNDS:
        end = int(share * len(doc))
        holders = wanted.first[term[at:end] + 1] - wanted.first[term[at:end]]
        which = np.repeat(np.arange(at, end), holders)
        query = wanted.query[np.arange(len(which)) - np.repeat(np.cumsum(holders) - holders - wanted.first[term[at:end]], holders)]
        which, query = which[unsettled[query]], query[unsettled[query]]
        np.add.at(low, (query, doc[which]), impact[which])
        np.add.at(seen, (query, doc[which]), 1)

        # An unread posting adds at most ``most``, and a term that was seen has no lower highest impact.
        at, most = end, impact[end] if end < len(doc) else 0
        unread = np.zeros(len(enough), np.int64)
        np.add.at(unread, wanted.query, np.minimum(highest[wanted.term], most))
        if docs >= k:
            enough = np.maximum(enough, np.partition(low, docs - k, axis=1)[:, docs - k])
        unsettled &= (low + unread[:, None] - seen * most >= enough[:, None]).any(axis=1)
        if not unsettled.any():
            break
    query, found = np.nonzero((low >= enough[:, None]) & unsettled[:, None])
    return query, found, low[query, found]


def _search_some(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Search for the queries of ``terms`` (query, term), whose rows fit in memory: query, doc_id, score."""
    rows = terms.toArrow()
    query, term = rows.column("query").to_numpy(), rows.column("term").combine_chunks()
    named, term = np.unique(term.to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    order = np.argsort(term, kind="stable")
    owners, query = np.unique(query, return_inverse=True)
    wanted = Wanted(query[order], term[order], np.searchsorted(term[order], np.arange(len(named) + 1)))

    counted = stored(count_terms(docs, {t.encode(): k for k, t in enumerate(named.tolist())}), "counted")
    size = counted.agg(F.count("*").alias("n"), F.sum("length").alias("total")).first()
    n, total = size["n"], size["total"] or 0
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    held = held.select("term", F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1))).alias("weight")).toArrow()
    weight = np.zeros(len(named), np.int64)
    weight[held.column("term").to_numpy()] = held.column("weight").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enough, best = np.ones(len(owners), np.int64), None
        for batch in batches:
            step = CELLS // (len(owners) + 1) + 1
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                ids, times = part.column("terms"), part.column("times").flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), ids.value_lengths().to_numpy())
                norm = 100 - 50 + 50 * part.column("length").to_numpy() * n // total
                term = ids.flatten().to_numpy()
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc]))
                query, found, score = best_scores(Postings(doc, term, impact), part.num_rows, wanted, enough, k)
                fresh = pa.table([pa.array(query), part.column("doc_id").take(pa.array(found)), pa.array(score)], ["query", "doc_id", "score"])
                best = fresh if best is None else pa.concat_tables([best, fresh])

                # Keep the k best of each query; its last score is what later documents have to reach.
                ids = best.column("doc_id").fill_null(0).to_numpy()
                query, score = best.column("query").to_numpy(), best.column("score").to_numpy()
                order = np.lexsort((ids, best.column("doc_id").is_valid().to_numpy(), -score, query))
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                best = best.take(pa.array(order[rank < k])).combine_chunks()
                full = order[rank == k - 1]
                enough[query[full]] = score[full]
        if best is not None:
            yield from best.set_column(0, "query", pa.array(owners[best.column("query").to_numpy()])).to_batches()

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Rare terms weigh more, repeats of a term add less and less, and long documents need more of them.
    Equal scores rank by ascending doc_id, nulls first. A query has fewer rows if fewer documents share a term of
    any weight with it, and none without terms.

    Null and empty texts have no terms. Rows that repeat a doc_id are documents of their own. Queries that share an item_id are
    one query with the terms of all, and those with a null item_id are left out. Other columns are left out.
    """
    found = stored(query_terms(queries), "query_terms")
    items = stored(found.select("item_id").distinct().withColumn("query", F.monotonically_increasing_id()), "items")
    terms = stored(found.join(items, "item_id").select("query", "term"), "terms")
    passes = max(-(-terms.count() // TERMS_AT_ONCE), 1)
    scored = [_search_some(docs, terms.where(F.col("query") % passes == p), k) for p in range(passes)]
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.unionByName, scored).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")
