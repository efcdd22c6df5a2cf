"""Pack documents into training windows that follow a source mixture.

Deficit round-robin serves one queue of tokens for each source. On every round a
source earns credit in proportion to its target share, and it spends a turn of
``quantum`` tokens as soon as it has earned them; what is left over stays on its
account. Turn ``k`` of a source is therefore due when its share of the clock
reaches ``(k + 1) * quantum``. That needs no loop: running totals give each
document's place in its queue, and sorting the turns by due time gives the windows.
The accounts carry over from window to window and from task to task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.llm.encoding import encoder
from counterpane.llm.tables import running_total, small_side, stored

ENCODED = "doc_id long, queue string, task int, before long, n_tokens long, ids array<int>"
PIECES = "doc_id long, queue string, turn long, at long, start long, length long, ids_crc32 long, doc_tokens long"


def _encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each document and ``before``: the tokens of its source that the same task met earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        task, met = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder(tokenizer).encode(x) + end for x in part.column("text").to_pylist()]
                sizes = [len(x) // 4 for x in ids]
                before = []
                for queue, n in zip(part.column("queue").to_pylist(), sizes):
                    before.append(met[queue])
                    met[queue] += n
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("queue"),
                        pa.array([task] * len(ids), pa.int32()),
                        pa.array(before, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        lists,
                    ],
                    ["doc_id", "queue", "task", "before", "n_tokens", "ids"],
                )

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"), "text")
    return stored(rows.mapInArrow(run, ENCODED), "encoded")


def _cut(placed: DataFrame, quantum: int) -> DataFrame:
    """Cut documents where turns end, and last turns where a window ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "queue", "place", "last_cut")]
            out = []
            for doc_id, queue, place, last_cut, a, b in zip(*columns, offsets[:-1], offsets[1:]):
                n = int(b - a)
                cuts = {place, place + n, *range(-(-place // quantum) * quantum, place + n, quantum)}
                if place < last_cut < place + n:
                    cuts.add(last_cut)
                cuts = sorted(cuts)
                for x, y in zip(cuts[:-1], cuts[1:]):
                    crc = zlib.crc32(values[a + x - place : a + y - place])
                    out.append((doc_id, queue, x // quantum, x % quantum, x - place, y - x, crc, n))
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 6]
            names = ["doc_id", "queue", "turn", "at", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return placed.select("doc_id", "queue", "place", "last_cut", "ids").mapInArrow(run, PIECES)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    window: int = 2048,
    quantum: int = 64,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """Place every token of ``docs`` (doc_id, source, text) in one window.

    ``targets`` gives token proportions by source; a source without a positive
    one comes after all others. By default each source keeps its own share of
    all tokens. ``quantum`` divides ``window`` and is the longest stretch of one
    source served at a time. Proportions hold over several windows. A single
    window has ``window / quantum`` turns, so it follows them only as closely as
    so few turns can, and sources with a smaller share than one turn are missing from some.

    Returns a row for each piece: doc_id, source, start (ids of its document
    before it), length, ids_crc32, doc_tokens, sequence_id, offset. All windows
    but the last are full. A null or empty text has the end id alone. Null
    sources share one queue, named by an empty string. Other columns are left
    out; rows with the same doc_id are packed separately.
    """
    if window % quantum:
        raise ValueError("quantum must divide window")
    encoded = _encode(docs, tokenizer, end_id)
    sums = stored(encoded.groupBy("queue", "task").agg(F.sum("n_tokens").alias("n")), "sums")
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("queue", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))

    queues = sums.groupBy("queue").agg(F.sum("n").alias("total"))
    queues = queues.withColumn("rest", F.col("total") % quantum).withColumn("full", F.col("total") - F.col("rest"))
    queues = stored(running_total(queues, [], ["queue"], "rest", "rests"), "queues")
    served = queues.agg(F.sum("full")).first()[0] or 0  # where the short last turns begin
    last = (F.lit(served) + F.col("rests")).alias("last")
    queues = queues.select("queue", "total", "full", last)
    bounds = carried.join(queues, "queue").select(
        "queue", "task", "carried", (F.col("full") + window - F.col("last") % window).alias("last_cut")
    )
    placed = encoded.join(small_side(stored(bounds, "bounds")), ["queue", "task"])
    pieces = stored(_cut(placed.withColumn("place", F.col("carried") + F.col("before")), quantum), "pieces")

    share = F.col("total").cast("double")
    if targets is not None:
        known = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(known[F.col("queue")].cast("double"), F.lit(0.0)) if targets else F.lit(0.0)
    queues = small_side(queues.withColumn("share", share))
    turns = pieces.groupBy("queue", "turn").agg(F.sum("length").alias("size")).join(queues, "queue")
    due = F.when(F.col("share") > 0, (F.col("turn") + 1) * quantum / F.col("share")).otherwise(F.lit(float("inf")))
    whole = turns.where(F.col("turn") * quantum < F.col("full")).select("queue", "turn", "size", due.alias("due"))
    first = running_total(whole, [], ["due", "queue", "turn"], "size", "first").select("queue", "turn", "first")
    short = turns.where(F.col("turn") * quantum >= F.col("full")).select("queue", "turn", F.col("last").alias("first"))
    place = F.col("first") + F.col("at")
    return pieces.join(first.unionByName(short), ["queue", "turn"]).select(
        "doc_id",
        F.col("queue").alias("source"),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.floor(place / window).alias("sequence_id"),
        (place % window).alias("offset"),
    )
