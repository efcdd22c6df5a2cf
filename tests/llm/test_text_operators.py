"""Each operator against a brute-force version on small rows, odd ones included."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from counterpane.llm import mixing, packing, quality, repeats, similarity, token_store

SCHEMA = "doc_id long, text string, source string, ids int, row string, `order` int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def corpus(seed=1, n=60):
    """Made-up texts: plain ones, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 220))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=110))
    texts += [" ".join([*rng.choices(words, k=30), passage, *rng.choices(words, k=20)]) for _ in range(12)]
    for text in texts[:10]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [text, text.upper(), " ".join(parts)]
    texts += [None, "", " ", "\n\n", "one", "one two", "One  two", "a b c", "x" * 900, "ab " * 500, "a  b \n c\td\x0be", "é" * 450]
    return [(i, t, None if i % 7 == 0 else f"s{min(i % 5, 2)}", i, "r", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer, rows, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer)
    return {r[0]: np.array(t.encode(r[1] or "", add_special_tokens=False).ids + [end], "<u4") for r in rows}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_long_unlike_texts_are_not_sent_to_each_other(spark, monkeypatch):
    # Made-up texts of 1,000 words that share 82 % of them: too few to link at 80 %, though some of the shared ones are looked up.
    texts = [" ".join([f"w{k}" for k in range(820)] + [f"own{i}x{k}" for k in range(180)]) for i in range(6)]
    sent, cut = [], similarity._fragments

    def counted(dealt, size, common):
        sent.append(dealt.count())
        return cut(dealt, size, common)

    monkeypatch.setattr(similarity, "_fragments", counted)
    got = similarity.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(6)}
    assert sum(sent) == 0


@pytest.mark.parametrize("index_bytes", [1 << 20, 600])
def test_remove_repeats(docs, rows, index_bytes, monkeypatch):
    """Also with parts so large for the index that they are split."""
    monkeypatch.setattr(repeats, "INDEX_BYTES", index_bytes)
    length, data = 400, {r[0]: (r[1] or "").encode() for r in rows}
    seen = collections.Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert len(got) == len(rows)
    for i, b in data.items():
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k + 1 : k + 1 + length] = True
        kept = bytes(x for x, g in zip(b, gone[1:]) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), int(gone.sum()), runs, kept), i
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cut_word_runs(docs, rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = collections.Counter(tuple(w[k : k + 51]) for w in words.values() for k in range(len(w) - 50))
    got = {r.doc_id: r for r in repeats.cut_word_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w, gone = words[i], set()
        for k in range(len(w) - 50):
            if seen[tuple(w[k : k + 51])] > 1:
                gone.update(range(k, k + 51))
        assert got[i].n_cut == len(gone), i
        assert got[i].text == text if not gone else WORD.findall(got[i].text) == [x for k, x in enumerate(w) if k not in gone], i


def made_up_words(rng, n):
    """Invented words of up to three letters, so that 51 of them take far less than 400 bytes."""
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 3))) for _ in range(n)]


def test_short_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(5)
    long, short = made_up_words(rng, 51), made_up_words(rng, 50)
    own = [made_up_words(rng, 80) for _ in range(4)]
    texts = [" ".join([*own[k][:40], "<", *(long if k < 2 else short), ">" * (k + 1), *own[k][40:]]) for k in range(4)]
    texts = [t.replace("<", "<" * (k + 1), 1) for k, t in enumerate(texts)]
    df = spark.createDataFrame([(k, t, "a", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, source string, n_chars int")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, df, "").collect()}
    for k in range(4):
        want = texts[k].replace(" ".join(long) + " ", "")
        assert (got[k].text, got[k].n_chars) == (want, len(want))


def test_match_lengths():
    rng = np.random.default_rng(2)
    for text in (rng.integers(97, 99, 60), np.tile(rng.integers(97, 100, 9), 8), np.full(20, 97), rng.integers(0, 2, 50)):
        text = text.astype(np.uint8)
        raw = text.tobytes()
        best = [max(next(k for k in range(len(raw) + 1) if a + k >= len(raw) or b + k >= len(raw) or raw[a + k] != raw[b + k])
                    for b in range(len(raw)) if b != a) for a in range(len(raw))]
        assert repeats.match_lengths(text).tolist() == best


def test_token_files(spark, docs, rows, tokenizer, tmp_path):
    ids, at = encoded(tokenizer, rows, 0), 0
    got = {r.doc_id: r for r in token_store.token_digest(docs, tokenizer).collect()}
    for i in sorted(ids):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids[i]), zlib.crc32(ids[i]))
        at += len(ids[i])
    token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer)
    stored = token_store.read_tokens(spark, str(tmp_path / "t")).where("doc_id = 5")
    assert stored.first().ids == ids[5].tolist()


@pytest.mark.parametrize("targets", [None, {"s0": 0.5, "s1": 0.5}])
def test_pack(docs, rows, tokenizer, targets):
    ids = encoded(tokenizer, rows, 1)
    pieces = packing.pack(docs, tokenizer, window=256, quantum=64, targets=targets).collect()
    windows, found = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append(p)
        found[p.doc_id].append(p)
    for i, x in ids.items():
        at = 0
        for p in sorted(found[i], key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(x[at : at + p.length]), len(x))
            at += p.length
        assert at == len(x)
    for k, held in windows.items():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 256 or k == max(windows) and at < 256
    total = sum(map(len, ids.values()))
    share = {s: sum(len(ids[r[0]]) for r in rows if (r[2] or "") == s) / total for s in ("", "s0", "s1", "s2")}
    for s, want in (targets or share).items():  # after any window, a source is at most two turns off its share
        served = 0
        for k in range(max(windows) // (2 if targets is None else 4)):
            served += sum(p.length for p in windows[k] if p.source == s)
            assert abs(served - want * 256 * (k + 1)) <= 3 * 64


def test_single_windows_follow_many_sources(spark, tokenizer):
    """Each of 20 sources stands in every full window, at most two turns off its share."""
    rows = [(i, "some more words " * 100, f"s{i % 20}") for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer).collect()
    last, served = max(p.sequence_id for p in pieces), collections.Counter()
    for p in pieces:
        served[p.sequence_id, p.source] += p.length
    assert last > 20
    for k in range(last - 1):
        for s in range(20):
            assert abs(served[k, f"s{s}"] - 2048 / 20) <= 2 * 64


def test_quality(docs, rows):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        text = text or ""
        w, seen, lines, places = WORD.findall(text), set(), 0, set()
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        runs = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if runs[tuple(w[k : k + 5])] > 1:
                places.update(range(k, k + 5))
        want = (len(w), sum(map(len, w)), sum(x in "#*$%&|<>" for x in text), lines, len(places))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (len(w) < 10 or 100 * len(places) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_rules_reject_noise_in_any_order(spark):
    """The texts are made up for the test."""
    plain = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)} and" for k in range(60))
    texts = [plain, plain.upper(), plain.replace(" ", "*** "), plain.replace(" ", " | "), "\n".join([plain, plain[:50]] + ["same line"] * 30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = quality.default_rules()
    for order in (rules, rules[::-1]):
        kept = quality.text_measures(df).select("doc_id", quality.first_rejection(order).isNull().alias("kept")).collect()
        assert [r.kept for r in sorted(kept)] == [True, False, False, False, False]


def test_replicate(docs, rows):
    rates = mixing.repetition_rates(docs, epochs=3.0)
    copies = mixing.replicate(docs, rates)
    assert copies.columns == docs.columns
    counts = collections.Counter(r.doc_id for r in copies.collect())
    assert counts == collections.Counter(r.doc_id for r in mixing.replicate(docs.repartition(2), rates).collect())
    assert set(counts) <= {r[0] for r in rows} and sum(counts.values()) > len(rows)
    many = docs.sparkSession.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    rate = docs.sparkSession.createDataFrame([("a", 2.5)], "source string, rate double")
    n = np.zeros(20_000, int)
    for r in mixing.replicate(many, rate).groupBy("doc_id").count().collect():
        n[r.doc_id] = r["count"]
    assert abs(n.mean() - 2.5) < 0.05 and abs(n.var() - 2.5) < 0.12


def test_weights_reach_targets(docs):
    rates = {r.source: (r.n_bytes, r.rate) for r in mixing.repetition_rates(docs, {"s0": 3.0, "s1": 1.0}).collect()}
    assert rates["s0"][0] * rates["s0"][1] == pytest.approx(3 * rates["s1"][0] * rates["s1"][1])
    assert rates["s2"][1] == rates[None][1] == 0


def test_empty_tables(empty, tokenizer):
    for df in (
        similarity.similar_groups(empty),
        repeats.remove_repeats(empty),
        token_store.token_digest(empty, tokenizer),
        packing.pack(empty, tokenizer),
        quality.judge_quality(empty),
        mixing.replicate(empty, mixing.repetition_rates(empty)),
    ):
        assert df.count() == 0


def test_repeated_rows(spark, tokenizer):
    row = (1, "some words " * 60, "a", 1, "r", 1)
    df = spark.createDataFrame([row, row, (None, None, None, None, None, None)], SCHEMA)
    assert similarity.similar_groups(df).count() == 3
    assert sorted(r.n_removed for r in repeats.remove_repeats(df).collect()) == [0, 660, 660]
    assert packing.pack(df, tokenizer).agg(F.sum("length")).first()[0] == token_store.token_digest(df, tokenizer).agg(F.sum("n_tokens")).first()[0]
    assert quality.judge_quality(df).count() == 3


def test_repeated_rows_leave_one_document(spark):
    """Through both stages that look for copies. The texts are made up for the test."""
    rng = random.Random(6)
    a, b, c = (" ".join(made_up_words(rng, 300)) for _ in range(3))
    near = a + " end"
    rows = [(1, a), (1, a), (1, near), (2, a), (1, b), (3, c), (3, c), (None, c)]
    df = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars int")
    one = corpus_pipeline.drop_near_copies(spark, df, "").localCheckpoint()
    left = sorted((r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, one, "").collect())
    assert left in (sorted([(1, x), (1, b), (3, c)]) for x in (a, near))
