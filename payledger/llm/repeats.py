"""Find every window of a fixed length that occurs more than once in a corpus.

A text is a row of units (bytes or words).  Indexing each window would take many times
the size of the corpus, so only sampled suffixes are indexed.  Inside every window, the
``core`` (a shorter run of units) with the smallest hash is its anchor.  Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so a text falls into segments:
runs of windows with one anchor.

* A core that occurs once rules out all windows of its segment.
* Segments that agree as a whole repeat with all their windows.
* Only where a core repeats but segments differ, at the ends of a repeat, are single
  windows compared.

Each task first sums up what repeats among its own texts and passes on one row for it,
so that a passage found in a third of all texts stays a small group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.hashing import mixed_pair, window_hashes
from payledger.llm.text import slices, written

#: From texts to hashed units, and the first unit of each text (with the end as last entry).
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: Bytes of text handled at once; arrays of 8 bytes for each byte are made from it.
PART_BYTES = 1 << 20
LOW = np.uint64(0xFFFFFFFF)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many for each, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units with anchors of ``core`` units."""

    units: Units
    length: int
    core: int

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Text, first and last window start within it, core hash and segment hash of all segments."""
        items, firsts = self.units(texts)
        counts = np.maximum(np.diff(firsts) - self.length + 1, 0)
        if not counts.any():
            return tuple(np.empty(0, np.int64) for _ in range(5))
        cores, whole = window_hashes(items, self.core, self.length)
        places = np.arange(len(cores), dtype=np.uint64)
        anchors = sliding_minimum((cores & ~LOW) | places, self.length - self.core + 1) & LOW
        starts, text = ranges(firsts[:-1], counts), np.repeat(np.arange(len(counts)), counts)
        anchors = anchors[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(starts)) - 1
        first, last, text = starts[begin], starts[end], text[begin]
        segment = mixed_pair(mixed_pair(whole[first], whole[last]), (last - first).astype(np.uint64))
        return text, first - firsts[text], last - firsts[text], cores[anchors[begin]].view(np.int64), segment.view(np.int64)

    def single(self, texts: pa.Array, of_text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and hash of each window in the given ranges of starts."""
        items, firsts = self.units(texts)
        whole, counts = window_hashes(items, self.length)[0], last - first + 1
        starts, text = ranges(first, counts), np.repeat(of_text, counts)
        return text, starts, whole[starts + firsts[text]].view(np.int64)


def summed(keys: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum up equal keys: for the first place of each the number of its places, and which rows come later.

    Rows at the same place as the first one (of repeated ids) count for themselves.
    """
    order = np.lexsort((start, text, keys))
    keys, text, start = keys[order], text[order], start[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    firsts = np.flatnonzero(new)
    leader = firsts[np.cumsum(new) - 1]
    later = (text != text[leader]) | (start != start[leader])
    counts = np.where(later, 0, 1)
    counts[firsts] += np.add.reduceat(later.astype(np.int64), firsts) if len(firsts) else 0
    out = np.empty(len(keys), np.int32), np.empty(len(keys), bool)
    out[0][order], out[1][order] = counts, later
    return out


def repeated(documents: DataFrame, windows: Windows, earlier: bool) -> DataFrame:
    """``doc_key`` and ``spans`` of the texts with repeated windows.

    ``documents`` has ``doc_id``, ``doc_key`` (one value for each different row) and ``text``.
    A span is the first and last start of neighbouring repeated windows.  With ``earlier``, only
    those count that also start at a smaller (doc_id, start); a null id is smallest.
    """
    ids = ["doc_id", "doc_key"] if earlier else ["doc_key"]
    id_types = ", ".join(f"{name} long" for name in ids)

    def rows(batch: pa.RecordBatch, text: np.ndarray, keys: dict[str, np.ndarray], **places: np.ndarray) -> pa.RecordBatch:
        """One row for each place, those that come later under keys of their own."""
        rank = pc.rank(pc.fill_null(batch.column(ids[0]), -(1 << 63)), tiebreaker="dense").to_numpy().astype(np.int64)
        start = next(iter(places.values()))
        n, later = summed(list(keys.values())[-1], rank[text], start)
        own = mixed_pair(list(keys.values())[-1].view(np.uint64), np.arange(len(text), dtype=np.uint64)).view(np.int64)
        columns = {name: batch.column(name).take(pa.array(text)) for name in ids}
        columns |= {name: pa.array(x.astype(np.int32)) for name, x in places.items()}
        columns |= {name: pa.array(np.where(later, own, x)) for name, x in keys.items()}
        return pa.record_batch(columns | {"n": pa.array(n), "later": pa.array(later)})

    def place(start: str) -> Column:
        return F.struct(ids[0], start)

    def over(value: Column, key: str) -> Column:
        return value.over(Window.partitionBy(key))

    def repeats(start: str) -> Column:
        return F.col("later") | (place(start) > F.col("first_place") if earlier else F.col("n_places") > 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PART_BYTES):
            text, first, last, core, segment = windows.segments(batch.column("text"))
            yield rows(batch, text, {"core": core, "segment": segment}, first=first, last=last)

    segments = documents.mapInArrow(find, f"{id_types}, first int, last int, core long, segment long, n int, later boolean")
    cores = segments.select(
        "*", over(F.sum("n"), "core").alias("n_cores"), (over(F.min("segment"), "core") != over(F.max("segment"), "core")).alias("mixed")
    )
    again = cores.where("later or n_cores > 1").select(
        "*", over(F.sum("n"), "segment").alias("n_places"), over(F.min(place("first")), "segment").alias("first_place")
    )
    # Where a core has several kinds of segment, each kind is looked at once more, window by window.
    is_open = F.col("mixed") & ~F.col("later") & (place("first") == F.col("first_place"))
    again = written(again.select("doc_key", "first", "last", repeats("first").alias("repeats"), is_open.alias("open")), "repeats")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PART_BYTES):
            lists = batch.column("ranges")
            of_text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            first, last = (c.to_numpy().astype(np.int64) for c in lists.flatten().flatten())
            text, start, hashes = windows.single(batch.column("text"), of_text, first, last)
            yield rows(batch, text, {"window": hashes}, start=start)

    ranges_ = again.where("open").groupBy("doc_key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    single = documents.join(ranges_, "doc_key").mapInArrow(compare, f"{id_types}, start int, window long, n int, later boolean")
    single = single.select("*", over(F.sum("n"), "window").alias("n_places"), over(F.min(place("start")), "window").alias("first_place"))
    ends = written(single.where(repeats("start")).select("doc_key", F.col("start").alias("first"), F.col("start").alias("last")), "repeats")
    spans = again.where("repeats").select("doc_key", "first", "last").unionByName(ends)
    return spans.groupBy("doc_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def covered(firsts: np.ndarray, spans: pa.Array, length: int) -> np.ndarray:
    """Marks the units of the given texts that lie in a window of their spans."""
    change = np.zeros(firsts[-1] + 1, np.int32)
    text = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    first, last = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in spans.flatten().flatten())
    np.add.at(change, firsts[text] + first, 1)
    np.add.at(change, firsts[text] + last + length, -1)
    return np.cumsum(change[:-1]) > 0


def with_key(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
