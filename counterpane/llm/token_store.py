"""Token ids of documents in ORC: integer run-length encoding, row indexes and Bloom filters.

The files are ordinary ORC. Each stripe can be read by its own task. The row
index and the Bloom filter on ``doc_id`` let a reader skip the parts that can't
hold the ids it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.functions.sizing import work_dir
from counterpane.llm.encoding import encoder
from counterpane.llm.tables import running_total

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, partitions: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write doc_id and its ids, ascending in doc_id, to the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text has that id alone.
    Texts are sorted before they are encoded, because they are smaller than ids.
    File names ascend with doc_id. Null doc_ids come first. Other columns of
    ``docs`` are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder(tokenizer).encode(x) + end for x in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    n = [partitions] if partitions else []
    rows = docs.select("doc_id", "text").repartitionByRange(*n, "doc_id").sortWithinPartitions("doc_id")
    (
        rows.mapInArrow(encode, "doc_id long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Columns doc_id and ids of a folder that ``write_tokens`` made. Filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def digest(tokens: DataFrame) -> DataFrame:
    """For each document: start (ids of all documents before it), n_tokens and ids_crc32."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            values = ids.values.to_numpy().astype("<u4")
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"],
            )

    sizes = tokens.mapInArrow(sums, "doc_id long, n_tokens long, ids_crc32 long")
    return running_total(sizes, [], ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def token_digest(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` to a new folder in the shared checkpoint directory, read it back and describe each document."""
    spark = docs.sparkSession
    path = work_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer, end_id)
    return digest(read_tokens(spark, path))
