"""Grouping of similar documents; all texts are random words made up for the tests."""

import random

import numpy as np

from counterpane.llm import similarity


def _text(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def _brute_force(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc, text in texts.items():
        words = text.split()
        sets[doc] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
    group = {doc: doc for doc in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_brute_force_where_many_texts_share_a_passage(spark):
    rng = random.Random(3)
    passage, base, docs = _text(rng, 60), _text(rng, 300), []
    docs += [_text(rng, rng.randrange(20, 90)) + passage + _text(rng, 30) for _ in range(12)]
    for changed in range(2, 26, 2):  # from clearly similar to just not similar
        copy = list(base)
        for k in rng.sample(range(300), changed):
            copy[k] = f"new{rng.randrange(10**6)}"
        docs.append(copy)
    texts = {k: " ".join(words) for k, words in enumerate(docs)}
    rows = similarity.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=5, percent=80)
    assert {r["doc_id"]: r["component_id"] for r in rows.collect()} == _brute_force(texts, 5, 80)


def test_sketches_tell_long_texts_apart(spark):
    rng = random.Random(5)
    docs = [(k, " ".join(_text(rng, 8000))) for k in range(2)]
    a, b = similarity.describe_sets(spark.createDataFrame(docs, "doc_id long, text string"), 5).collect()
    flips = np.bitwise_count(np.array(a["wide"]) ^ np.array(b["wide"])).sum()
    assert 180 * flips > 20 * (a["n_shingles"] + b["n_shingles"])


def test_shingles_of_one_passage_bring_texts_together_once(spark):
    members = [(s, sh, min(sets), sh) for sets, shingles in (((1, 2, 3), range(5)), ((1, 2), range(5, 8))) for s in sets for sh in shingles]
    left = similarity._told_apart(spark.createDataFrame(members, "set_id long, shingle long, low long, place int")).collect()
    assert sorted((r["shingle"], r["set_id"], r["weight"]) for r in left) == [(0, 1, 5), (0, 2, 5), (0, 3, 5), (5, 1, 3), (5, 2, 3)]
