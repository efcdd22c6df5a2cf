"""Severity grades of toxic text by cumulative-link ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import small_side, stored
from counterpane.llm.text import slices, utf8, words

# Words are runs of ASCII letters and digits and of all other UTF-8 bytes.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Labelled rows of each class that the fit reads at most.
FIT_ROWS = 8_000
# Words that carry a weight.
FEATURES = 256
# A toxic text has grade 1, 2 or 3 from so many tell-tale words on.
GRADE_WORDS = (0, 3, 6)


@dataclass(frozen=True)
class SeverityModel:
    """One weight for each word, shared by all grades, and an ascending threshold for each grade above 0."""

    vocabulary: np.ndarray  # sorted word hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each grade or a higher one: a column for each grade above 0."""
        return _sigmoid((np.log1p(counts) @ self.weights)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _counts(batch: pa.RecordBatch, vocabulary: np.ndarray) -> np.ndarray:
    """How often each text has each word of the vocabulary."""
    hashes, first = words(*utf8(batch.column("text")), lower=True, gap=GAP)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == hashes)
    text = np.searchsorted(first, hit, "right") - 1
    cells = np.bincount(text * len(vocabulary) + at[hit], minlength=batch.num_rows * len(vocabulary))
    return cells.reshape(batch.num_rows, len(vocabulary)).astype(np.float32)


def fit_ordinal(counts: np.ndarray, grades: np.ndarray, steps: int = 400, ridge: float = 1e-4):
    """Weights and thresholds that make the observed grades likely, by gradient ascent with adaptive steps."""
    x, top = np.log1p(counts), int(grades.max(initial=1))
    # thresholds are a start and positive gaps, which keeps them in order
    p = np.zeros(x.shape[1] + top)
    p[x.shape[1]] = 2.0
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for k in range(1, steps + 1):
        w, first, gaps = p[: x.shape[1]], p[x.shape[1]], np.exp(p[x.shape[1] + 1 :])
        reach = _sigmoid((x @ w)[:, None] - (first + np.concatenate([[0], np.cumsum(gaps)])))
        edges = np.hstack([np.ones((len(x), 1)), reach, np.zeros((len(x), 1))])
        slopes = edges * (1 - edges)
        row = np.arange(len(x))
        likely = np.maximum(edges[row, grades] - edges[row, grades + 1], 1e-9)
        up, down = slopes[row, grades] / likely, slopes[row, grades + 1] / likely
        pull = np.zeros((len(x), top + 2))  # of each threshold's logit
        pull[row, grades] += up
        pull[row, grades + 1] -= down
        pull = pull[:, 1 : top + 1] / len(x)
        later = np.cumsum(pull.sum(0)[::-1])[::-1]
        g = np.concatenate([x.T @ pull.sum(1) - ridge * w, [-later[0]], -later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        p += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    gaps = np.exp(p[x.shape[1] + 1 :])
    return p[: x.shape[1]], p[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> SeverityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The labels only part clean from toxic. Grades of toxic texts come from how
    many tell-tale words they hold: words that toxic texts have far more often
    than clean ones. The fit reads at most ``rows`` labelled texts of each class,
    chosen by a hash of doc_id. Null labels and null texts take no part. Without
    texts of both classes the model finds nothing toxic.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Toxic and clean texts that hold each word."""
        for batch in slices(batches):
            hashes, first = words(*utf8(batch.column("text")), lower=True, gap=GAP)
            bags = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(x) for x in bags])
            known, at = np.unique(np.concatenate(bags), return_inverse=True)
            sums = [np.bincount(at[toxic == k], minlength=len(known)) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), *map(pa.array, sums)], ["word", "bad", "good"])

    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    texts = docs.where("text is not null").select("doc_id", "text")
    chosen = small_side(stored(chosen[0].unionByName(chosen[1]), "chosen"))
    sample = stored(texts.join(chosen, "doc_id").select("toxic", "text"), "sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([40.0]))

    tallied = sample.mapInArrow(tally, "word long, bad long, good long").groupBy("word")
    tallied = tallied.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.ln((F.col("bad") + 0.5) / (n[1] + 1)) - F.ln((F.col("good") + 0.5) / (n[0] + 1))
    best = F.abs(F.col("odds") * F.sqrt(F.col("bad") + F.col("good")))
    picked = tallied.withColumn("odds", odds).orderBy(best.desc(), "word").limit(FEATURES).collect()
    if not picked:
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([40.0]))
    vocabulary = np.array([r["word"] for r in picked], np.int64).view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary = vocabulary[order]
    telling = np.array([r["odds"] > 2 and r["bad"] >= 3 for r in picked])[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [x.tobytes() for x in _counts(batch, vocabulary)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "counts"])

    found = sample.mapInArrow(count, "toxic int, counts binary").toArrow()
    toxic = found.column("toxic").to_numpy()
    counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), np.float32).reshape(len(toxic), -1)
    grades = np.where(toxic == 1, np.searchsorted(GRADE_WORDS, counts[:, telling].sum(1), "right"), 0)
    return SeverityModel(vocabulary, *fit_ordinal(counts, grades))


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, expected_severity (0 to the highest grade), grade (the
    highest that is at least as likely as not) and toxic (grade above 0). Null and
    empty texts are judged as texts without words. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            reach = model.reach(_counts(batch, model.vocabulary))
            grade = (reach >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(reach.sum(1)), pa.array(grade), pa.array(grade > 0)],
                ["doc_id", "expected_severity", "grade", "toxic"],
            )

    schema = "doc_id long, expected_severity double, grade int, toxic boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
