"""Vector search, severity grades, URL rules and dialogue views."""

import random
from itertools import combinations

import numpy as np
import pytest

from counterpane.llm import dialogues, neighbours, toxicity, urls


def test_nearest_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    x[100:140] = x[100]  # copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [float("nan")] * 24, ""), (5003, [1.0] * 3, ""), (None, [1.0] * 24, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node string")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=1100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        got.sort()
        assert [g[0] for g in got] == list(range(1, 11)) and q not in [g[1] for g in got]
        assert [(-s, v) for _, v, s in got] == sorted((-s, v) for _, v, s in got)
        np.testing.assert_allclose([s for *_, s in got], [x[q] @ x[v] for _, v, _ in got], rtol=1e-9)
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len({g[1] for g in got} & set(best.tolist()))
    assert hits / 1500 >= 0.9


def test_nearest_with_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest(df.limit(0), df).count() == 0


def made_up_remarks(rng, n, start):
    """Invented texts; 'zorgish' and 'blatting' stand for insults."""
    common = ["".join(rng.choices("abcde", k=4)) for _ in range(300)]
    for i in range(n):
        words = rng.choices(common, k=rng.randint(20, 120))
        bad = i % 3 == 0
        for _ in range(rng.choice([1, 4, 9]) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgish", "Blatting,", "ZORGISH!"]))
        yield start + i, " ".join(words), int(bad)


def test_severity_on_held_out_texts(spark):
    rng = random.Random(3)
    known, new = list(made_up_remarks(rng, 900, 0)), list(made_up_remarks(rng, 300, 1000))
    docs = spark.createDataFrame([(i, t) for i, t, _ in known] + [(7777, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, b) for i, _, b in known] + [(1, None), (7777, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    test = spark.createDataFrame([(i, t) for i, t, _ in new] + [(1, None), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.grade_severity(test, model).collect()}
    assert np.mean([got[i].toxic == bool(b) for i, _, b in new]) > 0.97
    assert not got[1].toxic and not got[2].toxic
    insults = {i: sum("zorgish" in w.lower() or "blatting" in w.lower() for w in t.split()) for i, t, _ in new}
    mean = [np.mean([got[i].expected_severity for i in insults if insults[i] == k]) for k in (0, 1, 4, 9)]
    assert mean == sorted(mean)


def test_severity_without_labels(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not toxicity.grade_severity(docs, toxicity.fit_severity(docs, labels)).first().toxic


LISTED = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


def test_urls(spark):
    """Hosts and labels are made up for the test."""
    labelled = [(f"https://{'casino' if i % 4 == 0 else 'news'}.example.org/{i}?page={i}", i % 4 == 0) for i in range(400)]
    labelled += [(None, True), ("https://x.example.org", None)]
    rules = urls.mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert [r.tokens for r in rules.collect()] == [["host:casino"]]
    pages = {
        "http://A.Example.NET/en/1?q=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://casino.example.org/9#x": ("casino.example.org", "/9", None, "block"),
        "ftp://a?b://c/d": ("a", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate(pages)] + [(1, "http://example.net/fr", "x")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, tokens string"), LISTED, rules).collect()
    assert sorted((r.page_id, r.host, r.path, str(r.rule), r.verdict) for r in got) == sorted(
        (i, h, p, str(rule), v) for i, u, _ in rows for h, p, rule, v in [pages[u]]
    )


def test_mined_rules_equal_brute_force(spark):
    """Hosts and labels are made up for the test."""
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(300):
        host, word, field = draw.choice(["red", "green", "blue"]), draw.choice(["shop", "blog"]), draw.choice(["", "?ad=1"])
        bad = (host == "red" and word == "shop") or (field and host == "blue" and draw.random() < 0.9) or draw.random() < 0.02
        rows.append((f"http://{host}/{word}{field}", bool(bad)))
    bags = [({f"host:{u[7:].split('/')[0]}", f"path:{u.split('/')[3].split('?')[0]}"} | ({"field:ad"} if "?" in u else set()), bad) for u, bad in rows]
    tokens = sorted(set().union(*(b for b, _ in bags)))
    expected = {}
    for size in (1, 2, 3):
        for rule in map(frozenset, combinations(tokens, size)):
            labels = [bad for bag, bad in bags if rule <= bag]
            if sum(labels) >= 0.02 * len(rows) and sum(labels) >= 0.8 * len(labels):
                confidence = sum(labels) / len(labels)
                if not any(part < rule and known >= confidence for part, known in expected.items()):
                    expected[rule] = confidence
    assert expected
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    rules = urls.mine_rules(labelled, min_support=0.02).cache()
    assert {frozenset(r.tokens): round(r.confidence, 9) for r in rules.collect()} == {k: round(v, 9) for k, v in expected.items()}
    matched = {r.url for r in urls.match_rules(labelled, rules).collect()}
    assert matched == {u for (u, _), (bag, _) in zip(rows, bags) if any(rule <= bag for rule in expected)}


def test_pages_are_labelled_by_visible_text(spark):
    """Pages are made up for the test."""
    pages = {
        "<p>Best CASINO, ever</p>": True,
        "<p>casinos</p>": False,
        "<a href='casino'>x</a><script>casino()</script><!-- casino -->": False,
        "": False,
        None: None,
    }
    rows = spark.createDataFrame([(str(i), h, "x") for i, h in enumerate(pages)], "url string, html string, unwanted string")
    got = {r.url: r.unwanted for r in urls.label_pages(rows, ["Casino"]).collect()}
    assert got == {str(i): label for i, label in enumerate(pages.values())}


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = once.unionByName(once).unionByName(once.where("vec_id = 20"))
    got = neighbours.nearest(twice, twice.where("vec_id = 20"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [29, 28, 27, 26, 25, 24, 23, 22, 21, 19]


def test_urls_without_labels(spark):
    none = spark.createDataFrame([], "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert urls.judge_urls(pages, LISTED, urls.mine_rules(none)).first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0), LISTED, urls.mine_rules(none)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, speaker string"


def test_perspectives(spark):
    """The dialogue is made up for the test."""
    turns = [(1, 2, "bo", "Fine, é.", ""), (1, 0, "system", "Be kind.", ""), (1, 1, "al", "How are you?", ""), (1, 3, "al", None, ""), (1, 3, "al", None, "")]
    got = {r.speaker: r for r in dialogues.rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(got) == {"al", "bo"}
    assert got["al"].text == (
        "<|system|>Be kind.<|end|>\n<|assistant|>How are you?<|end|>\n<|user|>bo: Fine, é.<|end|>\n<|assistant|><|end|>\n"
    )
    own = {s: [r.text[t.start : t.end] for t in r.targets] for s, r in got.items()}
    assert own == {"al": ["How are you?<|end|>\n", "<|end|>\n"], "bo": ["Fine, é.<|end|>\n"]}
    assert (got["al"].n_turns, got["al"].n_targets) == (4, 2)


def test_perspectives_of_odd_rows(spark):
    turns = [(None, None, None, None, None), (2, 0, "system", "alone", ""), (3, 600, "x", "late", ""), (3, 1, "x", "early", "")]
    got = dialogues.rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()
    assert sorted((str(r.conv_id), r.block, r.speaker) for r in got) == [("3", 0, "x"), ("3", 2, "x"), ("None", 0, "unknown")]
    assert dialogues.rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0


def test_perspectives_of_long_dialogues(spark):
    """Everyone sees every block, with the system turns so far. The dialogue is made up for the test."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "al", "Hello."), (1, 2, "bo", "Hi."), (1, 5, "al", "Bye."), (1, 9, "system", "Be brief."), (1, 12, "bo", "Yes.")]
    turns += [(None, *t[1:]) for t in turns] + [(2, 0, "system", "Be kind."), (2, 1, "cy", "Hello.")]
    df = spark.createDataFrame([(*t, "") for t in turns], TURNS)
    got = {(r.conv_id, r.block, r.speaker): r for r in dialogues.rotate_perspectives(df, block=4).collect()}
    assert set(got) == {(c, b, s) for c in (1, None) for b in range(4) for s in ("al", "bo")} | {(2, 0, "cy")}
    for c in (1, None):
        assert got[c, 1, "bo"].text == "<|system|>Be kind.<|end|>\n<|user|>al: Bye.<|end|>\n"
        assert got[c, 2, "al"].text == "<|system|>Be kind.<|end|>\n<|system|>Be brief.<|end|>\n"
        assert got[c, 3, "bo"].text == "<|system|>Be kind.<|end|>\n<|system|>Be brief.<|end|>\n<|assistant|>Yes.<|end|>\n"
        own = got[c, 3, "bo"]
        assert [own.text[t.start : t.end] for t in own.targets] == ["Yes.<|end|>\n"]
        assert [got[c, b, "al"].n_turns for b in range(4)] == [3, 1, 1, 1]
