"""SimHash groups of documents, found by the general pigeonhole principle.

Bits that tend to agree are put in the same part of the fingerprint. Each fingerprint gets its own
radius for each part, in such a way that any fingerprint within the full distance
lies within the radius of at least one part: the radii plus one must sum to the distance plus one. Among all
such radii, dynamic programming picks those that promise the fewest probes and candidates,
so a part whose value is very common isn't probed at all. Found candidates are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from counterpane.llm.tables import components, stored
from counterpane.llm.text import slices

BITS = 64
SEED = 42
CELL_BITS = 16  # widest run of bits whose values are counted one by one
SHINGLES_AT_ONCE = 1 << 16
MOST_PROBES = 1 << 17  # rows in one batch of probes

VALUED = "part int, value long, fingerprint long, component long"


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of the runs of ``size`` words, A-Z lower-cased, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = max(len(words) - size + 1, 1)
    starts, stops = [0, *ends[: first - 1].tolist()], (ends[-first:] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    for k in range(0, first, SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + SHINGLES_AT_ONCE], stops[k : k + SHINGLES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > first, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and fingerprint (signed 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint((t.as_py() or "").encode(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each fingerprint, lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _correlations(prints: DataFrame) -> np.ndarray:
    """Correlation of each pair of bits over all distinct fingerprints, from sums of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both += bits.T @ bits
        if both.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(both.ravel())], ["pair", "n"])

    both = np.zeros(BITS * BITS)
    for row in prints.select("fingerprint").mapInArrow(count, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        both[row["pair"]] = row["n"]
    both = both.reshape(BITS, BITS) / max(prints.count(), 1)
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return (both - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlations: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to parts of nearly equal size, each grown by the bit that agrees most with those it has."""
    strength, free, out = np.abs(correlations), list(range(len(correlations))), []
    for k in range(parts, 0, -1):
        part = [max(free, key=lambda b: strength[b, free].sum())]
        free.remove(part[0])
        while len(part) < -(-(len(free) + len(part)) // k):
            part.append(max(free, key=lambda b: strength[b, part].sum()))
            free.remove(part[-1])
        out.append(part)
    return out


def part_count(n: int, distance: int) -> int:
    """How many parts promise the least work for ``n`` fingerprints: few for many, so that parts stay selective."""

    def work(parts: int) -> float:
        width = BITS / parts
        radii = [(distance + 1 + k) // parts - 1 for k in range(parts)]
        probes = sum(comb(round(width), d) for r in radii for d in range(r + 1))
        return probes * (1 + n / 2**width)

    return min(range(1, distance + 2), key=work)


def _values(bits: np.ndarray, chosen: list[int]) -> np.ndarray:
    """The number that the chosen bits of each row spell."""
    return bits[:, chosen].astype(np.int64) @ (1 << np.arange(len(chosen), dtype=np.int64))


def _neighbour_counts(prints: DataFrame, cells: list[list[int]], distance: int) -> list[np.ndarray]:
    """For each cell an array [d, value]: how many fingerprints differ from the value in exactly d of its bits.

    A cell has at most 2**CELL_BITS values, so what the driver holds doesn't grow with the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(1 << len(c), np.int64) for c in cells]
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy())
            for total, cell in zip(totals, cells):
                total += np.bincount(_values(bits, cell), minlength=len(total))
        for k, total in enumerate(totals):
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), k, np.int32)), pa.array(held.astype(np.int32)), pa.array(total[held])], ["cell", "value", "n"]
            )

    out = [np.zeros((distance + 1, 1 << len(c))) for c in cells]
    counts = prints.select("fingerprint").mapInArrow(count, "cell int, value int, n long").groupBy("cell", "value").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    cell, value, n = (found.column(k).to_numpy() for k in range(3))
    for k, (counts, chosen) in enumerate(zip(out, cells)):
        counts[0, value[cell == k]] = n[cell == k]
        for bit in range(len(chosen)):  # bits seen so far either agree or add one to the distance
            flipped = counts[:, np.arange(counts.shape[1]) ^ (1 << bit)]
            counts[1:] += flipped[:-1]
    return out


def choose_radii(promised: np.ndarray) -> np.ndarray:
    """The cheapest radii for each fingerprint, -1 where a part isn't probed.

    ``promised`` [fingerprint, part, radius] is the cost of probing a part within a radius. The radii
    plus one sum to the number of radii, which makes the search exact.
    """
    n, parts, total = promised.shape
    cost = np.concatenate([np.zeros((n, parts, 1)), promised], axis=2)
    best, choice = np.full((n, total + 1), np.inf), np.zeros((n, parts, total + 1), np.int8)
    best[:, 0] = 0
    for part in range(parts):
        options = np.full((n, total + 1, total + 1), np.inf)
        for spent in range(total + 1):
            options[:, spent:, spent] = best[:, : total + 1 - spent] + cost[:, part, spent, None]
        choice[:, part], best = options.argmin(2), options.min(2)
    radii, left = np.zeros((n, parts), np.int8), np.full(n, total)
    for part in range(parts - 1, -1, -1):
        radii[:, part] = choice[np.arange(n), part, left]
        left = left - radii[:, part]
    return radii - 1


def _probes(prints: DataFrame, parts: list[list[int]], cells: list[list[list[int]]], counts: list[np.ndarray], n: int, distance: int) -> DataFrame:
    """The part values at which each fingerprint looks for others."""

    def promised(bits: np.ndarray) -> np.ndarray:
        at, out = 0, np.zeros((len(bits), len(parts), distance + 1))
        for k, (part, own) in enumerate(zip(parts, cells)):
            near = np.zeros((distance + 1, len(bits)))
            near[0] = n
            for cell in own:  # cells of a part are taken as independent of each other
                share = counts[at][:, _values(bits, cell)] / n
                near = np.array([sum(near[a] * share[d - a] for a in range(d + 1)) for d in range(distance + 1)])
                at += 1
            probes = np.array([comb(len(part), d) for d in range(distance + 1)])
            out[:, k] = np.cumsum(near + probes[:, None], axis=0).T
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 12):
                rows = batch.slice(start, 1 << 12).select(["fingerprint", "component"])
                bits = _bits(rows.column(0).to_numpy())
                radii = choose_radii(promised(bits))
                for k, part in enumerate(parts):
                    values = _values(bits, part)
                    for d in range(radii[:, k].max() + 1):
                        flips = np.array([sum(1 << b for b in c) for c in combinations(range(len(part)), d)], np.uint64).view(np.int64)
                        held = np.flatnonzero(radii[:, k] >= d)
                        for group in np.array_split(held, len(held) * len(flips) // MOST_PROBES + 1):
                            found = (values[group, None] ^ flips).ravel()
                            yield _valued(k, found, rows.take(pa.array(np.repeat(group, len(flips)))))

    return prints.mapInArrow(run, VALUED)


def _valued(part: int, values: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(values), part, np.int32)), pa.array(values), *rows.columns]
    return pa.RecordBatch.from_arrays(columns, ["part", "value", "fingerprint", "component"])


def _index(prints: DataFrame, parts: list[list[int]]) -> DataFrame:
    """The value of every part of every fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch.column("fingerprint").to_numpy())
            for k, part in enumerate(parts):
                yield _valued(k, _values(bits, part), batch.select(["fingerprint", "component"]))

    return prints.mapInArrow(run, VALUED)


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Which distinct fingerprints hang together: fingerprint, component (equal for all that chains of near ones connect)."""
    n = prints.count()
    parts = group_bits(_correlations(prints), part_count(n, distance))
    cells = [[c.tolist() for c in np.array_split(p, -(-len(p) // CELL_BITS))] for p in parts]
    counts = _neighbour_counts(prints, [c for own in cells for c in own], distance)

    def named(groups: DataFrame) -> DataFrame:
        found = prints.select("fingerprint").join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
        return found.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))

    # Within each part value, link to the smallest fingerprint first: most large groups then need no pairs.
    index = stored(_index(prints.select("fingerprint", F.col("fingerprint").alias("component")), parts), "index")
    lowest = index.groupBy("part", "value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("high"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= distance
    stars = index.join(lowest.where("b < high").drop("high"), ["part", "value"]).where(near & (F.col("b") < F.col("fingerprint")))
    groups = stored(named(components(stars.select(F.col("fingerprint").alias("a"), "b"))), "groups")

    a, b = _probes(groups, parts, cells, counts, n, distance).alias("a"), _index(groups, parts).alias("b")
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
    apart = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.col("a.component") != F.col("b.component"))
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    ends = [F.col("a.component"), F.col("b.component")]
    links = a.join(b, same & apart & near).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    return named(components(links.unionByName(groups.select(F.col("fingerprint").alias("a"), F.col("component").alias("b")))))


def simhash_groups(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that chains of near fingerprints connect.

    Two documents link when their fingerprints differ in at most ``distance`` bits. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links reach.

    Null texts, and texts without words, have fingerprint zero and link like any others. Each row of a repeated doc_id has its own
    fingerprint. A null doc_id is never the smallest, unless its group has no other. Other columns are left out.
    """
    rows = stored(fingerprints(docs, size), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    groups = stored(link_fingerprints(prints, distance).join(prints, "fingerprint"), "groups")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
