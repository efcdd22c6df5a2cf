"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from counterpane.llm import ranking

DOCS = "doc_id long, text string, item_id int, row int, term string, score long"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scores = []
        for i, counts in held:
            m = 100 - 50 + 50 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in words if counts[t])
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(item, at, i, -s) for at, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_tables():
    """Invented documents with common and rare words, copies that tie, and odd rows; queries are parts of them."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]
    chance = [1 / (k + 1) for k in range(400)]
    texts = [" ".join(rng.choices(words, chance, k=rng.randint(1, 200))) for _ in range(300)]
    texts += texts[:5] * 12 + [None, "", "...", "a-b_c 42 É", words[0] * 3, " ".join(words[:3] * 2000)]
    docs = [(5000 - 3 * i, t, 1, 2, "x", 3) for i, t in enumerate(texts)]
    docs += [docs[0], docs[0], (None, texts[1], 1, 2, "x", 3)]
    queries = [(i, " ".join(rng.choice(texts[:300]).split()[:40])) for i in range(25)]
    queries += [(90, None), (91, ""), (92, words[0]), (93, "unknownword"), (94, " ".join(words)), (5, "a b c"), (None, "a b")]
    return docs, queries


@pytest.mark.parametrize("k,cells,at_once", [(50, 1 << 20, 10**6), (3, 600, 100), (10**6, 1000, 10**6)])
def test_search_equals_scoring_everything(spark, monkeypatch, k, cells, at_once):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", at_once)
    docs, queries = made_up_tables()
    found = ranking.search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(queries, "item_id int, text string"), k)
    got = sorted([(r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()], key=lambda r: r[:2])
    assert got == plain_search(docs, queries, k)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranking.search(docs, queries).count() == 0
    some = spark.createDataFrame([(1, "a", 1, 1, "", 1)], DOCS)
    assert ranking.search(some, queries.where("false")).count() == 0
