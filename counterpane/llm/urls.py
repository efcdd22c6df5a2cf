"""Judge URLs by listed rules and by token combinations mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import small_side, stored

# Item that marks a labelled URL as unwanted while rules are mined.
UNWANTED = "label:unwanted"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct marked tokens of a URL: parts of the host, words of the path, names of query fields.

    Numbers count as one token, because they name single pages.
    """
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.split(F.regexp_replace(F.lower(url_path(url)), r"\d+", "0"), r"[^\p{L}\p{N}]+")
    path = F.transform(F.filter(words, lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    query = F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&")
    names = F.filter(F.transform(query, lambda x: F.substring_index(x, "=", 1)), lambda x: x != "")
    fields = F.transform(names, lambda x: F.concat(F.lit("field:"), F.lower(x)))
    return F.coalesce(F.array_distinct(F.concat(host, path, fields)), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that mostly stand in unwanted URLs: columns rule_id, tokens, confidence, support.

    ``labelled`` has url and unwanted (boolean); null labels and null URLs take no
    part. FP-growth counts combinations over all labelled URLs. A combination is
    left out where a part of it is already a rule with as much confidence.
    """
    mark = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.where("url is not null and unwanted is not null")
    baskets = stored(baskets.select(F.concat(url_tokens(F.col("url")), mark).alias("items")), "baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == UNWANTED).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support"
    )
    rules = stored(rules.withColumn("rule_id", F.xxhash64("tokens")), "rules")
    part = rules.select(F.col("tokens").alias("_part"), F.col("confidence").alias("_confidence"), F.explode("tokens").alias("_token"))
    whole = rules.withColumn("_token", F.explode("tokens"))
    implied = (F.size("_part") < F.size("tokens")) & (F.size(F.array_except("_part", "tokens")) == 0)
    implied = whole.join(part, "_token").where(implied & (F.col("_confidence") >= F.col("confidence")))
    return rules.join(implied.select("rule_id").distinct(), "rule_id", "left_anti")


def label_pages(pages: DataFrame, terms: list[str]) -> DataFrame:
    """Label each page of ``pages`` (url, html) by its own visible text: url, unwanted.

    A page is unwanted if one of ``terms`` stands in the text as a whole word, in any case. Markup,
    scripts and styles don't count. Pages without html have a null label, from which nothing is mined.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return pages.select("url", F.arrays_overlap(words, F.array(*[F.lit(t.lower()) for t in terms])).alias("unwanted"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` values that hold all tokens of at least one rule.

    An inverted index lists each rule under one of its tokens, the one that fewest
    rules share, so a URL only meets rules that it may fulfil.
    """
    entries = rules.select("rule_id", "tokens", F.explode("tokens").alias("token"))
    shared = entries.groupBy("token").agg(F.count("*").alias("n"))
    best = entries.join(shared, "token").groupBy("rule_id").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    index = small_side(stored(rules.join(best, "rule_id").select("token", F.col("tokens").alias("needed")), "index"))
    seen = urls.select("url").where("url is not null").distinct().withColumn("tokens", url_tokens(F.col("url")))
    met = seen.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    return met.where(F.size(F.array_except("needed", "tokens")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, listed: list[tuple[str, str]], rules: DataFrame) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``listed`` holds pairs like ``("block", "example.com/de/")``. A listed rule
    fits its host and all subdomains when the URL's path starts with the rule's;
    the longest one wins. Where none fits, ``rule`` is null and mined ``rules``
    block what they match. Null URLs and URLs without ``://`` have an empty host
    and path and are allowed unless a mined rule matches them. Other columns are
    left out, and repeated rows stay.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(listed, key=lambda x: len(x[1])):  # the longest comes last and so is asked first
        host, slash, path = text.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits &= F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select("*", rule.alias("rule"), verdict.alias("listed"))
    mined = match_rules(judged.where("listed is null"), rules).withColumn("mined", F.lit("block"))
    return judged.join(mined, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    )
