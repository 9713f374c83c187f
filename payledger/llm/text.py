"""Vectorised helpers for whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.session import new_run_dir

SLICE_BYTES = 8 << 20
#: The same for work that keeps many numbers for each letter or word.
SMALL_SLICE = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Where written() notes the folders it makes, if anybody wants to delete them later.
_notes: ContextVar[list[str] | None] = ContextVar("notes", default=None)


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Meanwhile, add every folder made by ``written`` to ``folders``."""
    before = _notes.set(folders)
    try:
        yield
    finally:
        _notes.reset(before)


def delete_written(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders noted by ``noting`` and forget them; nothing may read from them any more."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while folders:
        path = jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(conf).delete(path, True)


#: Lets Spark delete a query's shuffle files as soon as the query has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back; its shuffle files go."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    if _notes.get() is not None:
        _notes.get().append(path)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bit_table(rows: DataFrame, number: Column, bits: int) -> np.ndarray:
    """A packed table of ``bits`` bits in which the bit of each number, modulo ``bits``, is set; nulls set none."""
    bit = F.pmod(number, F.lit(bits))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    found = rows.where(number.isNotNull()).groupBy((bit / 64).cast("int").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(bits // 64, "<i8")
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint8)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space: distinct words, a code per word, first word of each text.

    The last array has one more entry than there are texts; null is an empty text.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    coded = words.dictionary_encode()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    firsts = np.concatenate(([0], np.cumsum(full)))[lists.offsets.to_numpy()]
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[full], firsts


class Ragged:
    """Growing table of number rows of different lengths, kept in one flat array."""

    def __init__(self, dtype: type = np.uint32) -> None:
        self.flat, self.ends = np.empty(0, dtype), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def append(self, flat: np.ndarray, counts: np.ndarray) -> None:
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
        self.flat = np.concatenate((self.flat, flat.astype(self.flat.dtype, copy=False)))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen rows one after another, and where each begins (with the end as last entry)."""
        counts = self.ends[rows + 1] - self.ends[rows]
        starts = np.concatenate(([0], np.cumsum(counts)))
        index = np.repeat(self.ends[rows] - starts[:-1], counts)
        index += np.arange(starts[-1])
        return self.flat[index], starts
