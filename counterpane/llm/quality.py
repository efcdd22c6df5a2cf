"""Rules for text quality, run as a cascade that meets cheap and strict rules first."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import let, stored

GAPS = r" \t\n\x0B\f\r"  # what parts words, as in a character class
SYMBOLS = "#*$%&|<>"
RUN = 5  # words in a window that may repeat

# Rows that costs and rejection rates are estimated on, and the tasks they are dealt to.
SAMPLE_ROWS = 2_000
SAMPLE_TASKS = 8


@dataclass(frozen=True)
class Rule:
    """A named condition on the columns of ``text_measures`` under which a document is rejected."""

    name: str
    rejects: Column


def split_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{GAPS}]+"), "")


def symbols(text: Column) -> Column:
    """Characters that stand for markup, tables or noise."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(f"[^{GAPS}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of RUN words found twice or more in the text, the first one included.

    Windows are compared by 64-bit hashes. Texts whose windows all differ are
    done after one hash set; only the others sort their windows.
    """

    def covered(places):
        # each window adds the words that the next one doesn't reach; after the last there is no next one
        steps = F.zip_with(F.slice(places, F.lit(2), F.size(places)), places, lambda b, a: F.least(b - a, F.lit(RUN)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def found(hashes):
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs):
            same = lambda x, k: (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(pairs, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"]))

        places = let(pairs, twice)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(places, covered))

    def windows(w):
        # single words are looked up in place, while a slice would copy the whole array each time
        return F.transform(F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)]))

    return let(words, lambda w: F.when(F.size(w) >= RUN, let(windows(w), found)).otherwise(0))


def default_rules() -> list[Rule]:
    """Rejections of noise, tables, shouting and repeated lines, as shares of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    lines = F.size(F.split(text, "\n"))
    return [
        Rule("symbols", F.col("n_symbols") * 20 > F.col("word_chars")),
        Rule("capitals", capitals * 2 > letters),
        Rule("repeated_lines", F.col("n_dup_lines") * 10 > lines * 3),
        Rule("letters", letters * 2 < F.col("word_chars")),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second, measured on a random sample of about ``rows`` texts.

    The order changes how soon a text is rejected, never whether it is.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = docs.select("doc_id", "text").sample(share, seed=11).repartition(SAMPLE_TASKS)
    sample = stored(text_measures(sample), "sample").cache()
    counts = sample.agg(*[F.count_if(r.rejects).alias(r.name) for r in rules]).first()
    rates = {}
    for rule in rules:
        began = time.perf_counter()
        sample.agg(F.count_if(rule.rejects)).first()
        rates[rule.name] = (counts[rule.name] + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -rates[r.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a text, else null. Later rules are then not evaluated."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.rejects, F.lit(rule.name)).otherwise(found)
    return found


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text to doc_id and text.

    A null text has no words, and neither has one of white space alone.
    """

    def measures(words: Column) -> Column:
        # code points in words are counted on the words strung together
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("c"), repeated_words(words).alias("r"))

    counted = docs.select("doc_id", "text", let(split_words(F.col("text")), measures).alias("_w"))
    return counted.select(
        "doc_id",
        "text",
        F.col("_w.n").cast("long").alias("n_words"),
        F.col("_w.c").cast("long").alias("word_chars"),
        symbols(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.col("_w.r").cast("long").alias("n_repeat_words"),
    )


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts of fewer than 10 words and those with over a fifth
    of their words in repeated windows. The cascade judges the others; ``kept`` is
    true where no rule rejects. Columns other than doc_id are left out.
    """
    ordered = order_rules(docs, rules or default_rules())
    measured = text_measures(docs)
    base = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = measured.withColumn("base_failed", base)
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(first_rejection(ordered).isNull())
    return judged.withColumn("kept", kept).drop("text")
