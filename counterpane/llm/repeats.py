"""Remove long passages that stand more than once, with run-length indexes over a partitioned corpus.

Every passage of ``length`` bytes has an anchor: the stretch of ANCHOR bytes in it
with the smallest hash. Equal passages have equal anchors, so the corpus can be split
by anchor and each part can be searched alone. Consecutive passages with one
anchor form a segment. Segments that are equal as a whole are repeats and
are kept once. The rest go, anchor by anchor, into a run-compressed
Burrows-Wheeler transform. The suffixes sampled at the ends of its runs give the longest
match of every position in one sweep over the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import release, small_side, stored
from counterpane.llm.text import mix, prefix_hashes, slices, span_hashes, utf8, words

ANCHOR = 128
# Bytes of segments that one index holds. Anchors with more are split by what surrounds them.
INDEX_BYTES = 1 << 20
# Passages in a row that share a part after each split; single passages need no index.
SPLITS = (32, 4, 1)
PLACE_BITS = np.uint64(28)
# Bytes that stand for one word where passages are counted in words; they hold 41 bits of its hash.
CODE = 7
WORD = re.compile(rb"[^\t-\r ]+")


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring entries."""
    n = len(x) - width + 1
    blocks = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    """Segments of each text: row, at (first byte), n (passages), lead (bytes before the anchor), anchor, segment.

    ``segment`` is a hash of the bytes and of where the anchor stands in them.
    """
    width = length - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts = utf8(batch.column("text"))
            if len(data) < length:
                continue
            prefix = prefix_hashes(data)
            place = np.arange(len(data) - ANCHOR + 1)
            hashes = span_hashes(prefix, place, place + ANCHOR)
            least = _sliding_min((hashes >> PLACE_BITS << PLACE_BITS) | place.astype(np.uint64), width)
            anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
            inside = np.zeros(len(data) + 1, np.int64)  # passages that lie in one text
            long = np.flatnonzero(np.diff(starts) >= length)
            np.add.at(inside, starts[long], 1)
            np.add.at(inside, starts[long + 1] - length + 1, -1)
            inside = np.cumsum(inside)[: len(anchor)] > 0
            edge = np.ones(len(anchor), bool)
            edge[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
            edge[starts[long]] = True
            begin = np.flatnonzero(edge & inside)
            stop = np.zeros(len(anchor) + 1, bool)
            stop[:-1] = edge | ~inside
            stop[-1] = True
            ends = np.flatnonzero(stop)
            end = ends[np.searchsorted(ends, begin, "right")]
            lead = anchor[begin] - begin
            segment = mix(span_hashes(prefix, begin, end + length - 1) + lead.astype(np.uint64))
            text = np.searchsorted(starts, begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text)),
                    pa.array(begin - starts[text], pa.int64()),
                    pa.array((end - begin).astype(np.int32)),
                    pa.array(lead.astype(np.int32)),
                    pa.array(hashes[anchor[begin]].view(np.int64)),
                    pa.array(segment.view(np.int64)),
                ],
                ["row", "at", "n", "lead", "anchor", "segment"],
            )

    return docs.select("row", "text").mapInArrow(run, "row long, at long, n int, lead int, anchor long, segment long")


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared length, from seven bytes on."""
    n, step = len(text), 7
    padded = np.concatenate([text, np.zeros(step, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(step):
        key = key << np.uint64(8) | padded[k : k + n]
    # a suffix that ends within the step comes before its continuations, also where these are zero bytes
    key = key << np.uint64(8) | np.minimum(np.arange(n, 0, -1), step).astype(np.uint64)
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.zeros(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[:-step] += rank[step:]
        step *= 2


def _common(prefix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at a and b, by halving steps over span hashes."""
    n = len(prefix) - 1
    most = n - np.maximum(a, b)
    reached = np.zeros(len(a), np.int64)
    for k in range(int(n).bit_length(), -1, -1):
        further = np.minimum(reached + (1 << k), most)
        same = span_hashes(prefix, a, a + further) == span_hashes(prefix, b, b + further)
        reached = np.where(same, further, reached)
    return reached


def match_lengths(text: np.ndarray) -> np.ndarray:
    """For every position, the longest stretch from there that also starts somewhere else in ``text``.

    Within a run of the transform, neighbours in suffix order move on together from
    one text position to the next. So the neighbours and match lengths sampled at
    the run ends hold for all positions up to the next sample, less the distance.
    """
    order = _suffixes(text)
    transform = text[order - 1]
    new = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    prefix, out = prefix_hashes(text), np.zeros(len(text), np.int64)
    place = np.arange(len(text))
    first, last = np.argmin(order), len(text) - 1
    for mine, other in ((new, -1), (new - 1, 1)):
        mine = np.union1d(mine, [first, first - other])  # where the text begins, no earlier position moves on
        mine = mine[(np.minimum(mine, mine + other) >= 0) & (np.maximum(mine, mine + other) <= last)]
        edge = 0 if other < 0 else last  # the outermost suffix has no neighbour on this side
        at = np.concatenate([order[mine], [order[edge]]])
        size = np.concatenate([_common(prefix, order[mine], order[mine + other]), [0]])
        sort = np.argsort(at)
        at, size = at[sort], size[sort]
        near = np.searchsorted(at, place, "right") - 1
        out = np.maximum(out, np.where(near >= 0, size[near] - (place - at[near]), 0))
    return out


def _index(parts: DataFrame, length: int) -> DataFrame:
    """Passages of ``parts`` (part, segment, skip, bytes) that stand twice under one part: segment, start, end."""

    def marks(rows: list[tuple]) -> Iterator[tuple]:
        ends = np.cumsum([len(r[3]) + 1 for r in rows])
        matched = match_lengths(np.frombuffer(b"\xff".join(r[3] for r in rows) + b"\xff", np.uint8))
        for (_, segment, skip, text), end in zip(rows, ends):
            begin = end - len(text) - 1
            twice = np.zeros(len(text) - length + 3, np.int8)
            twice[1:-1] = matched[begin : begin + len(text) - length + 1] >= length
            turns = np.flatnonzero(np.diff(twice))
            yield from ((segment, skip + a, skip + b) for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            """Whole parts; small ones together, so that an index holds little more than one large part."""
            held, size, current = [], 0, None
            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    if row[0] != current and size > INDEX_BYTES // 4:
                        yield held
                        held, size = [], 0
                    current = row[0]
                    held.append(row)
                    size += len(row[3])
            if held:
                yield held

        for rows in groups():
            found = list(marks(rows))
            if found:
                columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "start", "end"])

    dealt = parts.select("part", "segment", "skip", "bytes").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "segment long, start int, end int")


def _split(parts: DataFrame, length: int, most: int) -> DataFrame:
    """Cut segments into runs of at most ``most`` passages and name each by the bytes all its passages share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part, segment, skip, lead, text in zip(*[c.to_pylist() for c in batch.columns]):
                n, at = len(text) - length + 1, 0
                while at < n:
                    before = lead - at  # bytes between the passage's start and the anchor
                    end = min(n, at + before % most + 1)
                    low, high = before // most * most, before // most * most + most - 1
                    # every passage of this run, here or in another segment, holds these bytes around the anchor
                    shared = text[max(lead - low, 0) : lead - high + length]
                    name = hashlib.blake2b(b"%d %d " % (part, low) + shared, digest_size=8).digest()
                    out.append((int.from_bytes(name, "little", signed=True), segment, skip + at, before, text[at : end + length - 1]))
                    at = end
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            for k in range(0, len(out), 5000):
                columns = [pa.array(c, t) for c, t in zip(zip(*out[k : k + 5000]), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "skip", "lead", "bytes"])

    columns = parts.select("part", "segment", "skip", "lead", "bytes")
    return columns.mapInArrow(run, "part long, segment long, skip int, lead int, bytes binary")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of ``docs`` (row, text) made of passages that also start elsewhere: row, spans of (start, end)."""
    segments = stored(find_segments(docs, length), "segments")
    shared = segments.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    shared = stored(segments.join(stored(shared, "anchors"), "anchor"), "shared")
    release(segments)
    where = F.struct("row", "at", "n", "lead")
    kinds = shared.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(where).alias("one"))
    kinds = stored(kinds.select("anchor", "segment", "copies", "one.*"), "kinds")
    # Anchors need an index where segments differ and one of them has no copy.
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    varied = varied.where("kinds > 1 and least = 1").select("anchor")
    wanted = kinds.join(varied, "anchor").groupBy("row").agg(F.collect_list(F.struct("anchor", "segment", "at", "n", "lead")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "segment", "skip", "lead", "bytes"]
            )

        rows = []
        for batch in batches:
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                data = text.as_py().encode()
                for c in cuts.as_py():
                    rows.append((c["anchor"], c["segment"], 0, c["lead"], data[c["at"] : c["at"] + c["n"] + length - 1]))
                if len(rows) > 5000:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    chosen = docs.join(small_side(stored(wanted, "wanted")), "row").select("text", "cuts")
    parts = stored(chosen.mapInArrow(cut, "part long, segment long, skip int, lead int, bytes binary"), "parts")
    read = [kinds, parts]  # until the marks are stored

    whole = kinds.where("copies > 1").select("segment", F.lit(0).alias("start"), F.col("n").alias("end"))
    found = [whole]
    for most in SPLITS:
        sizes = parts.groupBy("part").agg(F.sum(F.length("bytes")).alias("size"))
        large = stored(sizes.where(F.col("size") > INDEX_BYTES).select("part"), "large")
        if large.isEmpty():
            break
        found.append(_index(parts.join(large, "part", "left_anti"), length))
        pieces = stored(_split(parts.join(large, "part"), length, most), "pieces")
        again = pieces.groupBy("part").agg(F.count("*").alias("times")).where("times > 1").select("part")
        parts = stored(pieces.join(again, "part"), "parts")
        release(pieces)
        read.append(parts)
    else:
        # Now each part is one passage, and it stands at least twice.
        found.append(parts.select("segment", F.col("skip").alias("start"), (F.col("skip") + 1).alias("end")))
        parts = parts.limit(0)
    found.append(_index(parts, length))
    marks = found[0]
    for more in found[1:]:
        marks = marks.unionByName(more)
    marks = stored(marks, "marks")
    release(*read)
    placed = shared.join(marks, "segment")
    span = F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end") + length - 1).alias("end"))
    spans = stored(placed.groupBy("row").agg(F.collect_set(span).alias("spans")), "spans")
    release(shared, marks)
    return spans


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts anywhere else.

    ``docs`` has doc_id and text. All texts are judged as they came, as UTF-8; a passage may
    repeat in its own document and may overlap its copy, but never crosses documents. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the
    remaining bytes. Null texts are empty. Repeated rows are copies of each other, so they lose what
    is long enough. Other columns are left out.
    """
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(named.where(F.octet_length("text") >= length), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*[batch.column(c) for c in ("doc_id", "text", "spans")]):
                data, kept, runs, last = (text.as_py() or "").encode(), [], 0, None
                at = 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if last is None or start > last:
                        kept.append(data[at:start])
                        runs += 1
                    last = at = max(end, at)
                rest = b"".join([*kept, data[at:]])
                out.append((doc_id.as_py(), len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
            for k in range(0, len(out), 1000):
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*out[k : k + 1000]), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return named.join(small_side(spans), "row", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)


def _word_codes(docs: DataFrame) -> DataFrame:
    """``docs`` (row, text) with CODE bytes in place of each word.

    Only the first byte of a code is above 64, so equal stretches have their words at the same places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = words(*utf8(batch.column("text")))
            codes = np.empty((len(hashes), CODE), np.uint8)
            codes[:, 0] = (hashes & np.uint64(31)) + np.uint64(65)
            for k in range(1, CODE):
                codes[:, k] = (hashes >> np.uint64(6 * k - 1) & np.uint64(63)) + np.uint64(1)
            places = pa.py_buffer((first * CODE).astype(np.int64))
            text = pa.LargeStringArray.from_buffers(batch.num_rows, places, pa.py_buffer(codes.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), text.cast(pa.string())], ["row", "text"])

    return docs.select("row", "text").mapInArrow(run, "row long, text string")


def cut_word_runs(docs: DataFrame, longest: int = 50) -> DataFrame:
    """``docs`` without the passages of more than ``longest`` words that stand more than once.

    A passage may have any length in bytes. Words are parted by ASCII white space, whose kind and amount
    don't matter, and a passage never crosses documents. All places of a passage go, each with the
    white space after it. ``docs`` has doc_id and text; other columns stay as they are. The added
    column n_cut counts the words removed. Repeated rows are copies of each other.
    """
    size, names = longest + 1, docs.columns
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    coded = _word_codes(named.select(F.col("_row").alias("row"), "text")).where(F.octet_length("text") >= size * CODE)
    coded = stored(coded, "coded")  # read twice, and a task then needs one Python worker, not two
    spans = repeated_spans(coded, size * CODE).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    release(coded)

    def cut(text: str, spans: list[dict]) -> tuple[str, int]:
        data, gone = text.encode(), []
        for s in sorted(spans, key=lambda s: s["start"]):
            # of the repeated stretches, only those that begin with a whole word are passages
            first, last = -(-s["start"] // CODE), s["end"] // CODE - size
            if first <= last:
                if gone and first <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], last + size)
                else:
                    gone.append([first, last + size])
        begins = [m.start() for m in WORD.finditer(data)] + [len(data)]
        kept, at = [], 0
        for first, end in gone:
            kept.append(data[at : begins[first]])
            at = begins[end]
        return b"".join([*kept, data[at:]]).decode(), sum(end - first for first, end in gone)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
            for k, found in enumerate(batch.column("_spans").to_pylist()):
                if found:
                    texts[k], counts[k] = cut(texts[k], found)
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string()), "n_cut": pa.array(counts)}
            yield pa.RecordBatch.from_pydict(columns)

    joined = named.join(small_side(spans), "_row", "left").select(*names, "_spans")
    return joined.mapInArrow(run, docs.withColumn("n_cut", F.lit(0).cast("long")).schema)
