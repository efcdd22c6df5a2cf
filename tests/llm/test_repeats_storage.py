"""Tables that the search for repeated passages stores on its way; the texts are random words made up for the test."""

import random

from counterpane.llm import repeats, tables


def test_search_keeps_only_its_spans(spark):
    rng = random.Random(11)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    docs = [(k, " ".join([f"a{rng.randrange(10**6)}", passage, f"b{rng.randrange(10**6)}"])) for k in range(3)]
    before = set(tables._written)
    cut = repeats.cut_word_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert [r["n_cut"] for r in cut.collect()] == [80] * 3
    left = {name.rsplit("-", 1)[0] for name in set(tables._written) - before}
    assert "spans" in left
    assert not left & {"coded", "segments", "shared", "kinds", "parts", "pieces", "marks"}
