"""Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows of a group are the leaves of a tree, and the roots of all groups are the leaves of
one more tree. In each level, runs of 16 nodes are hashed into their parent. Lag and lead columns
supply a node's siblings, and the first node of each run hashes them all. Rows are numbered
over all tasks and windows hold a fixed number of nodes, so no group has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpane.llm.tables import running_total, stored

RUN = 16
BLOCK = RUN**3  # nodes in one window; whole runs, so that siblings never stand in two windows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each led by its length in bytes; a null is told apart from any text."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold_proof(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(siblings, lambda s: F.concat(s["left"], s["right"]))), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's index in its group."""
    return running_total(rows.withColumn("_one", F.lit(1)), group, order, "_one", "place").drop("_one")


def _with_siblings(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Add ``left`` and ``right``: the digests that stand before and after each node in its run."""
    window = Window.partitionBy(*group, F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % RUN
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot < RUN - k, F.lead("digest", k).over(window)) for k in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _levels(leaves: DataFrame, group: list[str]) -> list[DataFrame]:
    """All levels of each group's tree, the leaves first: group, place, digest, done.

    A row with ``done`` repeats the root of a group whose tree ends one level below.
    """
    levels = [leaves.select(*group, "place", "digest", F.lit(False).alias("done"))]
    while len(levels) == 1 or not levels[-1].where("not done").isEmpty():
        first = _with_siblings(levels[-1].where("not done"), group).where(F.col("place") % RUN == 0)
        alone = (F.col("place") == 0) & (F.col("right") == "")
        # A lone last node is hashed as well, as long as its level has other nodes.
        parent = F.when(alone, F.col("digest")).otherwise(F.sha2(F.concat("digest", "right"), 256))
        first = first.select(*group, F.expr(f"place div {RUN}").alias("place"), parent.alias("digest"), alone.alias("done"))
        levels.append(stored(first, "level"))
    return levels


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match, with the keys kept once."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(named, [left[k].eqNullSafe(named[f"_{k}"]) for k in keys]).drop(*[f"_{k}" for k in keys])


def _prove(leaves: DataFrame, levels: list[DataFrame], group: list[str], tops: DataFrame) -> DataFrame:
    """Add ``siblings`` and the other columns of ``tops`` to the leaves, passing proofs down from level to level.

    ``tops`` has a row for each group, whose ``siblings`` continue the proof above the group's root.
    """
    above = _join(levels[-1].select(*group, "place", "done"), tops, group)
    for k in range(len(levels) - 2, -1, -1):
        nodes = _with_siblings(levels[k].where("not done") if k else leaves, group).withColumn("run", F.expr(f"place div {RUN}"))
        nodes = _join(nodes, above.withColumnsRenamed({"place": "run", "done": "top"}), [*group, "run"])
        path = F.when(F.col("top"), F.col("siblings")).otherwise(F.concat(F.array(F.struct("left", "right")), "siblings"))
        nodes = nodes.withColumn("siblings", path)
        if k:
            nodes = nodes.withColumn("done", F.lit(False)).select(above.columns)
            ended = _join(levels[k].where("done").select(*group, "place", "done"), tops, group)
            above = stored(nodes.unionByName(ended), "proofs")
    return nodes.drop("left", "right", "run", "top")


def prove_rows(docs: DataFrame, now: dict[str, Column] | None = None) -> DataFrame:
    """Digest, proof and roots of every row of ``docs`` (doc_id, source, lang, n_chars, text).

    Returns doc_id, source, leaf, found, subroot (root of the row's source), root (of the table) and siblings. Rows
    of a source stand in ascending order of doc_id, and sources in ascending byte order, nulls
    first in both. ``now`` gives columns as they stand at a later check, and ``found`` is the digest of the row with them;
    ``fold_proof(found, siblings)`` equals the root only if nothing changed.

    Every row is a leaf, repeated ones too; rows with the same doc_id stand in order of their digests. Nulls
    and empty texts have digests of their own. An empty table has no rows and no root. Other columns are left out.
    """
    now = now or {}
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    found = row_digest(*[now.get(c, F.col(c)) for c in FIELDS])
    rows = docs.select("doc_id", "source", leaf.alias("digest"), found.alias("found"), F.monotonically_increasing_id().alias("copy"))
    leaves = _numbered(stored(rows, "leaves"), ["source"], ["doc_id", "digest", "copy"]).drop("copy")
    leaves = stored(leaves, "numbered")
    levels = _levels(leaves, ["source"])

    ended = [level.where("done").select("source", "digest", F.lit(0).alias("table")) for level in levels[1:]]
    roots = stored(_numbered(reduce(DataFrame.unionByName, ended), ["table"], ["source"]), "roots")
    upper = _levels(roots, ["table"])
    top = upper[-1].select("table", F.col("digest").alias("root"), F.array().cast(STEP).alias("siblings"))
    tops = _prove(roots, upper, ["table"], top).select("source", F.col("digest").alias("subroot"), "root", "siblings")
    proved = _prove(leaves, levels, ["source"], stored(tops, "subroots"))
    return proved.select("doc_id", "source", F.col("digest").alias("leaf"), "found", "subroot", "root", "siblings")
