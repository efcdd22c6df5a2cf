"""Exact Jaccard join of documents on word shingles, by vertical partitions of the shingle order.

All shingles share one global order: rare ones first, then by hash. Two similar
sets must share a shingle in the first fragment of that order, so only documents that do
are compared. Their sets are cut into further fragments, the overlap of each
fragment is counted separately, and the counts are summed for each pair.

Groups of similar documents are linked, not paired off: each set is compared
with one partner, then groups with one member of other groups, and only sets of
groups that still differ are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import components, release, small_side, stored
from counterpane.llm.text import mix, shingles, slices, utf8, words

CELLS = 1 << 20  # counters that estimate how common a shingle is
BLOCK = 1 << 12  # counters in one row while they are summed
SKETCH_BITS = 256
WIDE_BITS = 2048  # a power of two, like SKETCH_BITS
SKETCHED = 1000  # sets whose bits are counted at once
FRAGMENTS = 8
HUB_PARTNERS = 2000  # sets that are compared with one hub in one task


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    hashes, first = words(*utf8(batch.column("text")), lower=True)
    return shingles(hashes, first, size)


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(shingles.sum(keepdims=True) + mix(np.bitwise_xor.reduce(shingles, keepdims=True)) + np.uint64(len(shingles)))[0]


def shingle_commonness(docs: DataFrame, size: int) -> np.ndarray:
    """A class from 0 (rare) to 255 for each of CELLS hash ranges, counted over all documents.

    Each task counts into a table of fixed size, and the tables are summed in two
    steps, so neither a task nor the driver holds more as the corpus grows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in slices(batches):
            total += np.bincount((np.concatenate(_sets(batch, size)) >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        if total.any():
            n = CELLS // BLOCK
            salt = pa.array([TaskContext.get().partitionId() % 61] * n, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(n), pa.int32()), salt, pa.array(list(total.reshape(n, BLOCK)))], ["block", "salt", "counts"]
            )

    def add(table: pa.Table) -> pa.Table:
        counts = sum(x.values.to_numpy().reshape(-1, BLOCK).sum(0) for x in (c for c in table["counts"].chunks) if len(x))
        return pa.table({"block": table["block"][:1], "salt": table["salt"][:1], "counts": pa.array([counts])})

    schema = "block int, salt int, counts array<long>"
    sums = docs.select("text").mapInArrow(count, schema).groupBy("block", "salt").applyInArrow(add, schema)
    found = sums.groupBy("block").applyInArrow(add, schema).select("block", "counts").collect()
    counts = np.zeros((CELLS // BLOCK, BLOCK))
    for row in found:
        counts[row["block"]] = row["counts"]
    ratio = np.maximum(counts.ravel(), 1) / max(counts.mean(), 1)
    return np.clip(np.floor(4 * np.log2(ratio)), 0, 255).astype(np.uint8)


def _sketches(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Bits of which every shingle flips one: WIDE_BITS for each set, or the power of two from twice its size on."""
    out = []
    for at in range(0, len(sets), SKETCHED):
        some = sets[at : at + SKETCHED]
        n = np.array([len(x) for x in some])
        width = np.maximum(WIDE_BITS, 1 << np.ceil(np.log2(np.maximum(2 * n, 1))).astype(np.int64))
        ends = np.cumsum(width)
        flips = np.concatenate(some) & np.repeat(width - 1, n).astype(np.uint64)
        flips = flips.astype(np.int64) + np.repeat(ends - width, n)
        bits = np.packbits(np.bincount(flips, minlength=ends[-1]).astype(np.uint8) & 1).view(np.int64)
        out += np.split(bits, ends[:-1] // 64)
    return out


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each row: doc_id, n_shingles, set_id (equal for equal sets), a sketch and a wide one.

    In a sketch every shingle flips one bit, so two sketches never differ in more
    bits than their sets differ in shingles. The wide one grows with its set, so that it tells long texts apart too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, size)
            n = np.array([len(x) for x in sets])
            ids = np.array([_set_id(x) for x in sets], np.uint64)
            wide = _sketches(sets)
            sketch = [np.bitwise_xor.reduce(x.reshape(-1, SKETCH_BITS // 64), 0) for x in wide]
            columns = [pa.array(n.astype(np.int64)), pa.array(ids.view(np.int64)), pa.array(sketch), pa.array(wide)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_id", "sketch", "wide"])

    schema = "doc_id long, n_shingles long, set_id long, sketch array<long>, wide array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _first_fragments(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """The shingles of each set of which a similar set must share one: set_id, shingle, place (from 0, in the global order)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out, owners, places = [], [], []
            for x in _sets(batch, size):
                keep = len(x) - -(-percent * len(x) // 100) + 1
                order = np.lexsort((x, common[(x >> np.uint64(44)).astype(np.int64)]))
                if len(x):
                    out.append(x[order[:keep]])
                    owners.append(np.full(keep, _set_id(x)))
                    places.append(np.arange(keep, dtype=np.int32))
            if out:
                arrays = [pa.array(np.concatenate(c).view(np.int64)) for c in (owners, out)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(np.concatenate(places))], ["set_id", "shingle", "place"])

    return docs.select("text").mapInArrow(run, "set_id long, shingle long, place int")


def _told_apart(members: DataFrame) -> DataFrame:
    """Of all shingles that stand in the same sets, only the first in the global order, with their number as ``weight``.

    A passage that some texts share brings them together once, not once for each of its shingles. Equal lists
    of sets are known by the sums of both halves of their ids.
    """
    halves = F.col("set_id").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("set_id", 32)
    sums = [F.sum(half).alias(name) for half, name in zip(halves, ("x", "y"))]
    lists = members.groupBy("shingle", "low").agg(F.count("*").alias("k"), F.min_by("place", "set_id").alias("place"), *sums)
    first = lists.groupBy("low", "k", "x", "y").agg(F.min_by("shingle", "place").alias("shingle"), F.count("*").alias("weight"))
    return members.join(first.select("shingle", "weight"), "shingle")


def _fragment_of(common: np.ndarray) -> np.ndarray:
    """The fragment of the global order, rare shingles first, that each of CELLS hash ranges falls in."""
    order = np.argsort(common, kind="stable")
    weight = np.cumsum(np.exp2(common[order] / 4))
    out = np.empty(CELLS, np.int64)
    out[order] = np.minimum(weight * FRAGMENTS / weight[-1], FRAGMENTS - 1)
    return out


def _fragments(dealt: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """Sets of ``dealt`` (set_id, hub, turn, text), cut by the global order: set_id, hub, turn, fragment, shingles."""
    fragment_of = _fragment_of(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, size)
            # A doc_id may stand in rows with other texts; only the text of the wanted set counts.
            mine = np.array([_set_id(x) for x in sets], np.uint64).view(np.int64) == batch.column("set_id").to_numpy()
            kept = np.flatnonzero(mine)
            if not len(kept):
                continue
            n = np.array([len(sets[k]) for k in kept])
            values = np.concatenate([sets[k] for k in kept])
            place = np.repeat(np.arange(len(kept)) * FRAGMENTS, n) + fragment_of[(values >> np.uint64(44)).astype(np.int64)]
            ends = np.cumsum(np.bincount(place, minlength=len(kept) * FRAGMENTS))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values[np.argsort(place, kind="stable")].view(np.int64))
            )
            rows = pa.array(np.repeat(kept, FRAGMENTS))
            names = ["set_id", "hub", "turn"]
            fragment = pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(kept)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in names), fragment, lists], [*names, "fragment", "shingles"])

    schema = "set_id long, hub long, turn int, fragment int, shingles array<long>"
    return dealt.select("set_id", "hub", "turn", "text").mapInArrow(run, schema)


def _overlaps(fragments: DataFrame) -> DataFrame:
    """Compare each fragment with that of its hub: a, b, n and m (their sizes), shared.

    The hub's fragment comes first in its group, so a task holds one hub and one batch of others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for whole in batches:
            for at in range(0, whole.num_rows, 10_000):
                batch = whole.slice(at, 10_000)
                sets, hubs = batch.column("set_id").to_numpy(), batch.column("hub").to_numpy()
                lists = batch.column("shingles")
                n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                values = lists.flatten().to_numpy().view(np.uint64)
                leads = sets == hubs
                group = np.cumsum(leads)  # 0 goes on with the hub held from the batch before
                # 14 bits for the group and 50 of the hash: hubs are then in ascending order throughout
                keys = np.repeat(group.astype(np.uint64) << np.uint64(50), n) | values >> np.uint64(14)
                of_hub = np.repeat(leads, n)
                known = np.concatenate([held >> np.uint64(14), keys[of_hub], [np.iinfo(np.uint64).max]])
                hit = ~of_hub & (known[np.searchsorted(known, keys)] == keys)
                ends = np.cumsum(n)
                found = np.concatenate([[0], np.cumsum(hit)])
                shared, m = found[ends] - found[ends - n], np.concatenate([[len(held)], n[leads]])[group]
                if leads.any():
                    last = np.flatnonzero(leads)[-1]
                    held = values[ends[last] - n[last] : ends[last]].copy()
                rest = ~leads
                columns = [pa.array(c[rest]) for c in (sets, hubs, n, m, shared)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n", "m", "shared"])

    keys = ["hub", "turn", "fragment"]
    dealt = fragments.repartition(*keys).sortWithinPartitions(*keys, F.col("set_id") != F.col("hub"))
    return dealt.select("set_id", "hub", "shingles").mapInArrow(run, "a long, b long, n long, m long, shared long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that chains of similar pairs connect.

    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased; a shorter text is one
    shingle. Two documents link when ``100 * shared >= percent * all`` shingles of
    both. Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Null and empty texts have no shingle and stand alone. Rows with equal sets are one set throughout.
    Shingles and sets are compared by 64-bit hashes. Other columns are left out.
    """
    described = stored(describe_sets(docs, size), "sets")
    common = shingle_commonness(docs, size)
    first = _first_fragments(docs, size, percent, common)
    shared = first.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    shared = stored(shared.where("low <> high").select("shingle", "low"), "shared")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide")
    )
    sets = stored(sets, "distinct")
    every = stored(first.join(shared, "shingle").distinct(), "members")
    members = stored(_told_apart(every), "members")
    release(shared, every)

    def halved(sketch: str, other: str) -> Column:
        """A sketch, folded once if it is longer than the other. Sets whose sizes differ more aren't similar."""
        half = (F.size(sketch) / 2).cast("int")
        folded = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), folded).otherwise(F.col(sketch))

    def alike(sketch: str) -> Column:
        """Whether the sketches of a and b differ in no more bits than similar sets can differ in shingles."""
        a, b = f"a.{sketch}", f"b.{sketch}"
        sides = (halved(a, b), halved(b, a)) if sketch == "wide" else (a, b)
        flips = F.zip_with(*sides, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        flips = F.aggregate(flips, F.lit(0), lambda t, x: t + x)
        return flips * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)

    near = (F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent) & alike("sketch")
    ids = [F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")]

    # Every set meets the smallest set under each of its shingles, and keeps the partner it meets most often.
    met = members.where("set_id <> low").groupBy("set_id", "low").agg(F.sum("weight").alias("times"))
    met = met.join(sets.alias("a"), "set_id").join(sets.alias("b"), F.col("low") == F.col("b.set_id")).where(near)
    pairs = stored(met.groupBy(ids[0]).agg(F.max_by("low", F.struct("times", "low")).alias("b")), "pairs")

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs that are similar: overlaps are counted in each fragment and summed.

        Each text travels to its partner b, the hub, once, if their wide sketches don't rule the pair out.
        Hubs with many partners are dealt in turns.
        """
        met = pairs.join(sets.alias("a"), F.col("a") == F.col("a.set_id")).join(sets.alias("b"), F.col("b") == F.col("b.set_id"))
        met = stored(met.where(alike("wide")).select(*ids), "pairs")
        release(pairs)
        pairs = met
        often = pairs.groupBy("b").agg(F.floor(F.count("*") / HUB_PARTNERS + 1).alias("turns"))
        dealt = pairs.join(often, "b").select("a", "b", F.pmod(F.xxhash64("a"), "turns").cast("int").alias("turn"))
        needed = dealt.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), "turn")
        needed = needed.unionByName(dealt.select(F.col("b").alias("set_id"), F.col("b").alias("hub"), "turn").distinct())
        needed = stored(needed.join(sets.select("set_id", "doc_id"), "set_id"), "needed")
        texts = docs.select("doc_id", "text").join(small_side(needed), "doc_id")
        sums = _overlaps(_fragments(texts, size, common)).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "m", "shared")])
        similar = sums.where(F.col("shared") * 100 >= (F.col("n") + F.col("m") - F.col("shared")) * percent).select("a", "b")
        similar = stored(similar, "similar")
        release(needed, pairs)
        return similar

    # Of the shingles that two sets share, the first leaves only what comes after it in both.
    after = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    enough = after * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent

    groups = components(links(pairs))
    for step in ("groups", "sets"):
        open_ = members.select("set_id", "shingle", "place").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
        open_ = open_.withColumn("component", F.coalesce("component", "set_id"))
        split = open_.groupBy("shingle").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
        open_ = open_.join(split.select("shingle", "c"), "shingle").join(sets.drop("doc_id", "wide"), "set_id")
        open_ = stored(open_, "open")
        a, b = open_.alias("a"), open_.alias("b")
        apart = (F.col("a.component") > F.col("b.component")) & near
        if step == "groups":
            one = open_.groupBy("shingle", "component").agg(F.min_by(F.struct("set_id", "n", "sketch", "c"), "set_id").alias("x"))
            one = one.select("shingle", "component", "x.*")
            a, b = one.alias("a"), one.where("component = c").alias("b")
        else:
            apart &= enough
        pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart).select(*ids).distinct()
        pairs = stored(pairs, "pairs")
        release(open_)
        if pairs.isEmpty():
            continue
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links(pairs)))
    release(members, sets)

    named = described.where("n_shingles > 0").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(smallest, "component").select("doc_id", "n_shingles", "component_id").unionByName(alone)
