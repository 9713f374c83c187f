"""Remove passages of words that occurred earlier in a corpus.

Runs of words are found again by sampled anchors (see ``repeats``), and the first place of
each, in order of ``doc_id``, stays.  Where a passage ends and texts go on differently, it is
checked window by window how far the match reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.hashing import word_hashes
from payledger.llm.repeats import PART_BYTES, Windows, covered, repeated, with_key
from payledger.llm.text import read_table, slices, split_words


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    distinct, codes, firsts = split_words(texts)
    return word_hashes(distinct)[codes], firsts


def without_repeated_passages(documents: DataFrame, length: int = 20, core: int = 8) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the ``kept`` words joined by one space.

    A word goes if it lies in ``length`` consecutive words that also start earlier: in a document
    with a smaller ``doc_id``, or sooner in the same one.  Words are what stands between ASCII
    white space.  Null texts have none; a null id is smaller than any other, and rows with
    the same id do not precede each other.
    """
    keyed = with_key(documents)
    spans = repeated(keyed, Windows(word_units, length, core), earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 * PART_BYTES):
            distinct, codes, firsts = split_words(batch.column("text"))
            gone = covered(firsts, batch.column("spans"), length)
            before = np.concatenate(([0], np.cumsum(gone)))[firsts]
            words = pa.ListArray.from_arrays(pa.array((firsts - before).astype(np.int32)), distinct.take(pa.array(codes[~gone])))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(firsts)), pa.array(np.diff(before)), pc.binary_join(words, " ")],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return keyed.join(spans, "doc_key", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
