"""Token ids in compressed files: bit-plane shuffled blocks with an index.

Documents are laid out in ascending ``doc_id`` order over numbered shards.  Each
row of a file is a chunk of whole documents.  Its ids are cut into blocks of a
fixed number of ids; a block's 32-bit ids are transposed into four byte planes
(all lowest bytes, then all second bytes, ...), and each plane is compressed on
its own with zstandard, so the nearly constant high bytes cost almost nothing.

Columns of a chunk:

* ``shard``, ``chunk``: position of the chunk in the whole order,
* ``start``: ids of the shard before this chunk,
* ``doc_ids``, ``n_tokens``: the documents of the chunk in order,
* ``plane_ends``: where each compressed plane ends in ``planes``,
* ``planes``: the compressed planes, four for each block.

The rows are kept in uncompressed Parquet, so that Spark commits, finds and reads
them on any store it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.encoding import TextEncoder, library_encoder, tokenizer_file
from payledger.llm.text import read_table, slices
from payledger.session import new_run_dir

BLOCK_IDS = 1 << 16
PLANES = 4
CHUNK_SCHEMA = "shard int, chunk int, start long, doc_ids array<long>, n_tokens array<long>, plane_ends array<long>, planes binary"


def compress(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[bytes, np.ndarray]:
    """Compressed byte planes of all blocks, and the end of each plane."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=1)
    planes = []
    for start in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[start : start + block_ids], "<u4").view(np.uint8).reshape(-1, PLANES)
        planes += [packer.compress(np.ascontiguousarray(plane)) for plane in block.T]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64)


def decompress(planes: bytes, ends: np.ndarray) -> np.ndarray:
    """The ids that ``compress`` was given."""
    import zstandard

    unpacker, view, starts = zstandard.ZstdDecompressor(), memoryview(planes), [0, *ends[:-1]]
    plain = [np.frombuffer(unpacker.decompress(view[a:b]), np.uint8) for a, b in zip(starts, ends)]
    blocks = [np.column_stack(plain[i : i + PLANES]).ravel().view("<u4") for i in range(0, len(plain), PLANES)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int | None = 2) -> None:
    """Encode every whole text, append ``end_id`` to each document and write the files to ``path``.

    A null text is an empty one.  Documents without an id come first; rows with
    the same id are all written, next to each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = TextEncoder(library_encoder(definition)), TaskContext.get().partitionId(), 0
        for chunk, batch in enumerate(slices(batches)):
            ids, starts = encoder.encode(batch.column("text"))
            if end_id is not None:
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
            planes, ends = compress(ids)
            row = [shard, chunk, start, batch.column("doc_id").to_pylist(), np.diff(starts), ends, planes]
            start += len(ids)
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            yield pa.record_batch([pa.array([x], k) for x, k in zip(row, kinds)], [c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its id, ``start`` (ids of all documents before it), and its packed token ids."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each file written

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, doc_ids, counts, ends, planes = (batch.column(i)[row] for i in range(6))
                ids = decompress(planes.as_py(), ends.values.to_numpy())
                counts = counts.values.to_numpy()
                starts = np.concatenate(([0], np.cumsum(counts)))
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [pa.array(np.full(len(counts), shard.as_py(), np.int32)), doc_ids.values, pa.array(start.as_py() + starts[:-1]), packed],
                    ["shard", "doc_id", "offset", "ids"],
                )

    documents = chunks.select("shard", "start", "doc_ids", "n_tokens", "plane_ends", "planes").mapInArrow(
        run, "shard int, doc_id long, offset long, ids binary"
    )
    return documents.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "ids")


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(tokenizer))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
