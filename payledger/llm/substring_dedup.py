"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.repeats import PART_BYTES, Windows, covered, repeated, with_key
from payledger.llm.text import read_table, slices

#: A random number for each byte value.
BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, firsts = text_bytes(texts)
    return BYTE_HASHES[data], firsts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes, and the first of each text (with the end as last entry); null is an empty text."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def without_repeated_bytes(documents: DataFrame, length: int = 200, core: int = 96) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in
    the same text or another one.  Every copy goes, the first included.  Cuts may fall inside
    a character, so ``kept`` is binary.  Null texts are empty; identical rows count as copies.
    """
    keyed = with_key(documents)
    spans = repeated(keyed, Windows(byte_units, length, core), earlier=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 * PART_BYTES):
            data, firsts = text_bytes(batch.column("text"))
            gone = covered(firsts, batch.column("spans"), length)
            before = np.concatenate(([0], np.cumsum(gone)))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = firsts[:-1][np.diff(firsts) > 0]
            begins[inner] = gone[inner]
            runs = np.concatenate(([0], np.cumsum(begins)))
            removed = np.diff(before[firsts])
            ends = (firsts - before[firsts]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(firsts)), pa.array(removed), pa.array(np.diff(runs[firsts])), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return keyed.join(spans, "doc_key", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    kept = without_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
