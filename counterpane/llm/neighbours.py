"""Approximate nearest neighbours: a graph built by NN-descent and searched greedily.

Vectors are dealt to shards of bounded size by a hash. In each shard a graph links
every vector with near ones. Rounds of Spark joins improve it: a vector's
neighbours are joined with their own neighbours, and the best of these become its
new neighbours. A query walks each shard's graph from good starting points
towards better vectors, and the best finds of all shards are merged.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.llm.tables import stored

SHARD_ROWS = 12_000
LINKS = 24  # nearest neighbours of a vector, and at most as many that have it as theirs
ROUNDS = 3
BEAM = 192  # candidates that a walk keeps
QUERY_BLOCK = 512


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(x, np.float32) for x in column])


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that gives all vectors one length: then the largest product also means the nearest."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _with_reverse(near: np.ndarray) -> list[np.ndarray]:
    """Each node's neighbours, and at most LINKS nodes that have it as neighbour, nearest ranks first."""
    n, k = near.shape
    target, source, rank = near.ravel(), np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    real = target >= 0
    order = np.lexsort((source[real], rank[real], target[real]))
    target, source = target[real][order], source[real][order]
    first = np.searchsorted(target, np.arange(n + 1))
    return [np.union1d(near[v][near[v] >= 0], source[a : min(b, a + LINKS)]) for v, (a, b) in enumerate(zip(first[:-1], first[1:]))]


def _best(x: np.ndarray, v: int, candidates: np.ndarray) -> np.ndarray:
    """The LINKS candidates nearest to node v, nearest first, filled up with -1."""
    candidates = np.unique(candidates)
    candidates = candidates[candidates != v]
    scores = x[candidates] @ x[v]
    top = np.argsort(-scores, kind="stable")[:LINKS]
    return np.pad(candidates[top], (0, LINKS - len(top)), constant_values=-1)


def build_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour lists of ``nodes`` (shard, node, vector), where nodes count from 0 in each shard: shard, node, links."""

    def table(shard: int, links: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard, "node": np.arange(len(links)), "links": links})

    def start(group: pd.DataFrame) -> pd.DataFrame:
        """Neighbours among vectors that fall together on random lines."""
        group = group.sort_values("node")
        x = _lifted(_matrix(group["vector"]))
        lines = np.random.default_rng(5).normal(size=(x.shape[1], 4)).astype(np.float32)
        places = np.argsort(x @ lines, axis=0, kind="stable")
        found: list[list[np.ndarray]] = [[] for _ in range(len(x))]
        for line in places.T:
            for at in range(0, len(x), 64):
                block = line[at : at + 64]
                for v in block:
                    found[v].append(block)
        near = np.stack([_best(x, v, np.concatenate(c)) for v, c in enumerate(found)])
        return table(group["shard"].iloc[0], _with_reverse(near))

    def improve(candidates: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        x = _lifted(_matrix(group["vector"]))
        near = np.full((len(x), LINKS), -1)
        for v, c in zip(candidates["node"], candidates["candidates"]):
            near[v] = _best(x, v, c)
        return table(group["shard"].iloc[0], _with_reverse(near))

    schema = "shard int, node int, links array<int>"
    graph = stored(nodes.groupBy("shard").applyInPandas(start, schema), "graph")
    for _ in range(rounds):
        steps = graph.select("shard", "node", F.explode("links").alias("via"))
        beyond = graph.select("shard", F.col("node").alias("via"), F.col("links").alias("next"))
        joined = steps.join(beyond, ["shard", "via"]).groupBy("shard", "node")
        candidates = joined.agg(F.array_distinct(F.concat(F.collect_list("via"), F.flatten(F.collect_list("next")))).alias("candidates"))
        both = candidates.groupBy("shard").cogroup(nodes.groupBy("shard"))
        graph = stored(both.applyInPandas(improve, schema), "graph")
    return graph


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Greedy search of all queries at once: the k best nodes each, -1 where there are fewer."""
    n, rows = len(x), np.arange(len(queries))[:, None]
    entries = np.random.default_rng(3).permutation(n)[: max(256, n // 8)]
    beam = min(max(BEAM, k), n)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # stands for "no node"
    seen[:, entries] = True
    nodes = np.tile(entries, (len(queries), 1))
    scores = queries @ x[entries].T
    done = np.zeros(nodes.shape, bool)
    while True:
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        nodes, scores, done = (np.take_along_axis(a, order, 1) for a in (nodes, scores, done))
        turn = np.argsort(done, axis=1, kind="stable")[:, :8]  # the best that weren't expanded yet
        fresh = ~np.take_along_axis(done, turn, 1) & (np.take_along_axis(nodes, turn, 1) < n)
        if not fresh.any():
            return np.where(np.isfinite(scores), nodes, -1)[:, :k]
        np.put_along_axis(done, turn, True, 1)
        reached = np.where(fresh[:, :, None], links[np.take_along_axis(nodes, turn, 1)], n).reshape(len(queries), -1)
        reached.sort(axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = n
        reached = np.where(seen[rows, reached], n, reached)
        seen[rows, reached] = True
        reached.sort(axis=1)
        reached = reached[:, : max(1, int((reached < n).sum(1).max()))]
        new = np.full(reached.shape, -np.inf, np.float32)
        q, at = np.nonzero(reached < n)
        new[q, at] = np.einsum("ij,ij->i", queries[q], x[reached[q, at]])
        nodes, scores = np.hstack([nodes, reached]), np.hstack([scores, new])
        done = np.hstack([done, np.zeros(reached.shape, bool)])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, found by graph search.

    ``vectors`` and ``queries`` have vec_id and embedding. A query never finds
    its own vec_id. Equal vectors share one node of the graph; ties go to the smaller vec_id. Vectors that
    are null, zero, of another length than most, or hold null or non-finite numbers take no part, nor do
    null vec_ids. A vec_id names one vector: repeated rows count once, and of different vectors the smallest
    in array order counts. Returns query_id, rank from 1, vec_id and score, the product in double precision.
    """
    def valid(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        found = df.select("vec_id", v.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
        return found.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    usable = valid(vectors)
    length = usable.agg(F.mode(F.size("vector"))).first()[0] or 0
    usable = usable.where(F.size("vector") == length).withColumn("same", F.xxhash64("vector"))
    order = Window.partitionBy("same", "vector").orderBy("vec_id")
    members = stored(usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1), "members")
    leaders = members.where("place = 1")
    shards = max(1, -(-leaders.count() // shard_rows))
    dealt = leaders.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "same", "vector")
    number = F.row_number().over(Window.partitionBy("shard").orderBy("vec_id")) - 1
    nodes = stored(dealt.withColumn("node", number), "nodes")
    graph = build_graph(nodes.select("shard", "node", "vector"))

    asked = valid(queries).where(F.size("vector") == length).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    indexed = nodes.join(graph, ["shard", "node"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(ask: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or index.empty:
            return pd.DataFrame({"query_id": [], "same": [], "leader": [], "score": []})
        index = index.sort_values("node")
        exact = np.stack(index["vector"])
        x, q = _lifted(exact.astype(np.float32)), np.stack(ask["query"])
        links = np.full((len(x) + 1, 2 * LINKS), len(x))
        for v, near in enumerate(index["links"]):
            links[v, : len(near)] = near
        found = _walk(x, links, np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32), k + 1)
        at, place = np.nonzero(found >= 0)
        node = found[at, place]
        return pd.DataFrame(
            {
                "query_id": ask["query_id"].to_numpy()[at],
                "same": index["same"].to_numpy()[node],
                "leader": index["vec_id"].to_numpy()[node],
                "score": np.einsum("ij,ij->i", q[at], exact[node]),
            }
        )

    pairs = asked.groupBy("shard", "block").cogroup(indexed.groupBy("shard", "block"))
    found = pairs.applyInPandas(search, "query_id long, same long, leader long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "leader")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    heads = members.groupBy("same", "vector").agg(F.min("vec_id").alias("leader"), F.collect_list("vec_id").alias("ids"))
    each = found.join(heads.select("leader", "ids"), "leader").withColumn("vec_id", F.explode("ids")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
