"""Exact similarity join of documents on word n-grams, down to connected components.

A document is the set of its distinct shingles, ordered by hash with the frequent ones last.  Two sets that are
similar enough agree on two neighbouring shingles near the front of that order, so an
index on the neighbour pairs of that front part finds every link, while documents that
merely share a passage hardly ever meet in it.  For lower thresholds, where neighbours may
all be parted, single shingles are indexed instead.  Sets that meet are gathered into groups
and compared there.  Two relations between sets save most comparisons:

* lists are skipped by position: the front block of a set shows whether enough of it can
  be shared, and only then is the rest counted;
* a set that links to an earlier one takes over that one's answers: everything linked to
  the earlier set is reachable already and not compared again.

Equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.hashing import mixed_pair, window_hashes, word_hashes
from payledger.llm.text import bit_table, read_table, slices, split_words, written
from payledger.operators.graph import connected_components

#: Bytes of sets compared in one task; a larger group is compared block by block.
BLOCK_BYTES = 32 << 20
#: Set digests a task remembers, to index a repeated set once.
REMEMBERED = 1_000_000
#: A shingle in more than one of so many documents is frequent; there can be so many times a mean set's size of them.
FREQUENT = 2000
#: From this similarity in percent on, linked sets always have a pair of neighbours in common.
PAIRED = 67
#: Bits of the table that rules out documents without company; one that shares a bit with another is at worst read needlessly.
ID_BITS = 1 << 25
#: Shingles counted together in a task.
COUNTED = 4_000_000


def shingle_sets(texts: pa.Array, words: int, frequent: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``words`` words each, or all of a shorter text.

    Hashes listed in ``frequent`` (sorted) get the highest bit, which puts them last.
    """
    distinct, codes, firsts = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    shingles = window_hashes(hashes, words)[0] >> np.uint64(1)
    if frequent is not None and len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        shingles |= (frequent[at] == shingles).astype(np.uint64) << np.uint64(63)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - start >= words:
            yield np.unique(shingles[start : end - words + 1])
        elif end > start:
            yield window_hashes(hashes[start:end], end - start)[0] ^ np.uint64(end - start)
        else:
            yield hashes[:0]


def set_digest(shingles: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


class SetLinks:
    """Links among sets of one group, enough of them to connect all that are linked."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        sizes = np.array([len(s) for s in sets])
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.percent = sizes[self.order], percent
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        at = np.concatenate(([0], np.cumsum(sizes)))
        self.sets = [codes[at[i] : at[i + 1]] for i in self.order]
        self.marked = np.zeros(int(codes.max()) + 1, bool)
        self.front = np.maximum(1, self.sizes * 3 // 10)
        self.fronts = np.concatenate([s[:n] for s, n in zip(self.sets, self.front)])
        self.front_at = np.concatenate(([0], np.cumsum(self.front)))

    def linked(self, i: int, j: int) -> bool:
        """Whether set ``j`` is similar enough to set ``i``, whose shingles are marked."""
        shared = int(np.count_nonzero(self.marked[self.sets[j]]))
        return 100 * shared >= self.percent * int(self.sizes[i] + self.sizes[j] - shared)

    def candidates(self, i: int, label: np.ndarray) -> np.ndarray:
        """Earlier sets not yet connected to ``i`` whose size and front block allow a link."""
        first = int(np.searchsorted(100 * self.sizes[:i], self.percent * self.sizes[i]))
        if first == i or (label[first:i] == label[i]).all():
            return np.empty(0, int)
        at = self.front_at[first : i + 1]
        shared = np.add.reduceat(self.marked[self.fronts[at[0] : at[-1]]], at[:-1] - at[0], dtype=np.int64)
        sizes = self.sizes[first:i]
        needed = -(-self.percent * (sizes + self.sizes[i]) // (100 + self.percent))
        possible = (self.front[first:i] - shared <= sizes - needed) & (label[first:i] != label[i])
        return first + np.flatnonzero(possible)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        label, similar = np.arange(len(self.sets)), 0
        for i in range(1, len(self.sets)):
            self.marked[self.sets[i]] = True
            for candidates in ([similar], None):
                for j in self.candidates(i, label) if candidates is None else candidates:
                    if label[j] != label[i] and self.linked(i, j):
                        yield int(self.order[i]), int(self.order[j])
                        label[label == label[i]] = label[j]
                        similar = int(j)
            self.marked[self.sets[i]] = False


def frequent_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles in more than one of ``FREQUENT`` documents.

    Such a shingle is as frequent in some part of the documents, so each task reports those
    of its own parts, and only these are added up.  They serve to order shingles; the links
    found are the same for any order.
    """

    def frequent_in(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > max(3, len(sets) // FREQUENT)
        return pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in slices(batches):
            for shingles in shingle_sets(batch.column("text"), words):
                sets.append(shingles)
                size += len(shingles)
            if size > COUNTED:
                yield frequent_in(sets)
                sets, size = [], 0
        if sets:
            yield frequent_in(sets)

    counts = documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.where(F.col("n") > documents.count() / FREQUENT).select("shingle").toArrow()
    return np.sort(often.column("shingle").to_numpy().view(np.uint64))


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set; two different sets that are similar enough have one in common.

    If two sets differ in D shingles, at most D of the gaps between neighbouring common
    shingles hold one.  Above a similarity of two thirds there are more than D gaps, so a clean
    one comes early: within the first ``2 * (1 - similarity) * size + 2`` shingles of either set.
    At any similarity, fewer than ``(1 - similarity) * size + 1`` shingles of a set are missing in
    the other, so the first common one is among so many.
    """
    n = len(shingles)
    if percent < PAIRED:
        return shingles[: (100 - percent) * n // 100 + 1]
    front = shingles[: 2 * (100 - percent) * n // 100 + 2]
    return mixed_pair(front[:-1], front[1:])


def signatures(documents: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document its set's size and digest, and the index keys of a set new to the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), words, frequent):
                n, digest = len(shingles), set_digest(shingles)
                # A smaller set is linked with equal ones only.
                indexed = n * (100 - percent) >= percent and digest not in seen
                sizes.append(n)
                digests.append(digest)
                keys.append(index_keys(shingles if indexed else shingles[:0], percent).view(np.int64))
                seen.add(digest)
            if len(seen) > REMEMBERED:
                seen.clear()
            ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "keys"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest long, keys array<long>")


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: each set beside the first one with the same key."""
    key, leader = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, digests = (batch.column(i).to_numpy() for i in range(2))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        leaders = digests[starts]
        if keys[0] == key:
            leaders[0] = leader
        key, leader = keys[-1], leaders[-1]
        leaders = np.repeat(leaders, np.diff(np.append(starts, len(keys))))
        met = np.unique(np.column_stack((leaders, digests))[leaders != digests], axis=0)
        yield pa.record_batch([pa.array(met[:, 0]), pa.array(met[:, 1])], ["src", "dst"])


def sets_of(documents: DataFrame, members: DataFrame, words: int, frequent: np.ndarray) -> DataFrame:
    """The members, each with its set.  Texts are not shuffled, only the sets of documents that may be members."""
    table = bit_table(members, F.col("doc_id"), ID_BITS)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("doc_id")))
            bit = batch.column("doc_id").to_numpy() % ID_BITS
            yield batch.filter(pa.array((table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).view(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(possible(batches)):
            sets = list(shingle_sets(batch.column("text"), words, frequent))
            digests, found = pa.array([set_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), digests, found], ["doc_id", "digest", "shingles"])

    sets = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, digest long, shingles binary")
    # Merged at every size: members grow with the documents, so they are never broadcast.  Another text may have the same id.
    return sets.join(members.select("doc_id", "digest", "of", "blocks").hint("merge"), ["doc_id", "digest"])


def beside(sets: DataFrame, apart: int) -> DataFrame:
    """Deal out each pair of blocks of a group that are ``apart`` steps from each other, going round, as one ``pair``.

    With steps up to half the number of blocks, every two blocks meet once, and no step copies a set more than twice.
    """
    own = F.pmod("digest", "blocks").cast("int")
    pairs = F.explode(F.array_distinct(F.array(own, F.pmod(own - apart, "blocks")))).alias("pair")
    dealt = sets.where(F.col("blocks") >= 2 * apart).select("of", "blocks", "digest", "shingles", pairs)
    # Halfway round, both blocks of a pair would begin one.
    return dealt.where((F.col("blocks") > 2 * apart) | (F.col("pair") < apart))


def compare(group: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one group or pair of blocks."""
    digests = group.column("digest").to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    found = [(digests[i], digests[j]) for i, j in SetLinks(sets, percent)] if len(sets) > 1 else []
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(2)], ["src", "dst"])


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents are linked if the intersection of their shingle sets has at least ``percent``
    percent (1 to 100) of the shingles of their union.  Case is ignored for A-Z.  Null and blank texts
    have no shingles and are linked with nothing.  Sets are told apart by 64-bit hashes.
    Rows with a null id are linked only through equal sets of rows that have one.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    frequent = frequent_shingles(documents, words)
    signed = signatures(documents, words, percent, frequent)
    found = written(signed.drop("keys"), "jaccard")
    keyed = signed.select(F.explode("keys").alias("key"), "digest")  # worked out again: stored keys take half the space of the texts
    met = keyed.repartition("key").sortWithinPartitions("key", "digest").mapInArrow(meetings, "src long, dst long")
    groups = connected_components(written(met.distinct(), "jaccard"))

    sets = found.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = sets.join(groups.select(F.col("node").alias("digest"), F.col("component").alias("of")), "digest")
    blocks = members.groupBy("of").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    members = written(members.join(blocks, "of"), "jaccard")

    members = written(sets_of(documents, members, words, frequent), "jaccard")
    links = []
    for apart in range((members.agg(F.max("blocks")).first()[0] or 1) // 2 + 1):
        tasks = beside(members, apart).select("of", "pair", "digest", "shingles").groupBy("of", "pair")
        links.append(written(tasks.applyInArrow(lambda group: compare(group, percent), "src long, dst long"), "jaccard"))
    linked = connected_components(reduce(DataFrame.unionByName, links))

    # One row for each set that has company; all other documents are components of their own.
    label = F.coalesce("component", "digest")
    labelled = sets.join(linked.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "doc_id", label.alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    places = labelled.join(smallest, "label").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.join(places, "digest", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles agree to 85 percent."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
