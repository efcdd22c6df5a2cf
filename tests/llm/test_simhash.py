"""SimHash groups against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from counterpane.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component int, part int"


def plain_fingerprint(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k : k + size]).encode(), 42) for k in range(max(len(words) - size + 1, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def made_up_documents():
    """Invented texts: plain ones, copies, copies with one changed word, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 300))) for _ in range(60)]
    for text in texts[:15]:
        parts = text.split(" ")
        for k in range(0, len(parts), 40):
            texts.append(" ".join([*parts[:k], "changed", *parts[k + 1 :]]))
        texts += [text, text.upper(), text.replace(" ", " \n\x0b")]
    return texts + [None, "", " \t\r\n", "one", "One", "one two three", "a b c d e", "x" * 5000, "ab " * 3000]


@pytest.mark.parametrize("size,distance", [(4, 4), (2, 7), (4, 0)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, distance):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 100)
    texts = made_up_documents()
    ids = [1000 - i for i in range(len(texts))]
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in zip(ids, texts)], SCHEMA).repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(df, size, distance).collect()}
    prints = [plain_fingerprint(t, size) for t in texts]
    group = plain_groups(prints, distance)
    smallest = {g: min(i for i, h in zip(ids, group) if h == g) for g in group}
    assert got == {i: (f"{p:016x}", smallest[g]) for i, p, g in zip(ids, prints, group)}


@pytest.mark.parametrize("parts", [1, 2, 3, 4, 5])
def test_clustered_fingerprints(spark, monkeypatch, parts):
    """Correlated bits, large clusters and single ones, with every number of parts."""
    rng = random.Random(parts)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = set(centres)
    for _ in range(150 if parts > 1 else 20):
        p = rng.choice(centres[:3])
        for b in rng.sample(range(0, 64, 4), rng.randint(1, 9)):
            p ^= 1 << b
        prints.add(p)
    prints = sorted(prints)
    distance = 4 if parts > 1 else 1
    monkeypatch.setattr(simhash, "part_count", lambda n, distance: parts)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.fingerprint: r.component for r in simhash.link_fingerprints(df, distance).collect()}
    group = plain_groups(prints, distance)
    assert len(found) == len(prints)
    assert len({(found[p], g) for p, g in zip(signed, group)}) == len(set(group)) == len(set(found.values()))


def test_radii_are_exact_and_cheapest():
    rng = np.random.default_rng(1)
    cost = np.cumsum(rng.random((50, 3, 5)), axis=2)
    radii = simhash.choose_radii(cost)
    assert (radii.sum(1) == 5 - 3).all() and radii.min() == -1
    options = [(a, b, 2 - a - b) for a in range(-1, 5) for b in range(-1, 5) if -1 <= 2 - a - b <= 4]
    for own, chosen in zip(cost, radii):
        total = lambda r: sum(own[k, x] for k, x in enumerate(r) if x >= 0)
        assert total(chosen) == pytest.approx(min(map(total, options)))


def test_empty_and_repeated_rows(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, "a b c d e", "x", 1, 1)] * 3 + [(None, "a b c d e", "x", 1, 1), (None, "z y x w", "x", 1, 1), (7, None, None, None, None)]
    got = sorted([(r.doc_id, r.component_id) for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()], key=repr)
    assert got == [(7, 7)] * 4 + [(None, 7), (None, None)]
