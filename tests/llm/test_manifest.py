"""The Merkle manifest against a plain version that builds every tree in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from counterpane.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """Root of a list of digests, and the siblings of each one as (left, right) steps."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(owner):
            run = at // 16 * 16
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
            owner[k] = at // 16
        nodes = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper):
        subroot, paths = trees[s]
        out += [(r[0], leaf(r), subroot, root, tuple(path + above)) for r, path in zip(groups[s], paths)]
    return sorted(out, key=repr)


def made_up_rows():
    """Invented rows: sources of 1 to 4,200 rows, nulls in every column and a row that stands three times."""
    sizes = {"a": 1, "b": 16, "c": 17, "é": 273, "big": 4200, "": 2, None: 33, **{f"s{k}": 1 for k in range(20)}}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    rows = [(i * 7 % 99991, s, None if i % 5 == 0 else "en", None if i % 3 == 0 else i, f"Text {i} É", "x", 1) for i, (s, k) in enumerate(rows)]
    odd = [(None, "a", "en", 1, "no id", "x", 1), (5, "c", None, None, None, None, None), (6, "c", "", 0, "", "x", 1)]
    return rows + odd + [rows[40]] * 2


@pytest.mark.parametrize("rows", [made_up_rows(), [(1, "a", "en", 3, "one", "x", 1)], [(i, None, None, None, None, None, None) for i in range(18)]])
def test_proofs_equal_plain_trees(spark, rows):
    got = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert all(r.found == r.leaf for r in got)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in got], key=repr) == expected(rows)


def test_changed_rows_fail(spark):
    rows = made_up_rows()
    df = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))})
    folded = df.withColumns({"folded": manifest.fold_proof(F.col("found"), F.col("siblings")), "proof": manifest.proof_digest(F.col("siblings"))})
    texts = {(r[0], leaf(r)): r[4] for r in rows}
    for r in folded.collect():
        text = texts[r.doc_id, r.leaf]
        assert (r.folded == r.root) == (r.doc_id is None or r.doc_id % 2 == 1 or text in (None, ""))
        assert r.proof == sha(*[x for step in r.siblings for x in step])


def test_empty_table(spark):
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
