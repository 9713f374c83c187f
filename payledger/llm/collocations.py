"""Mine collocations: phrases whose words meet far more often than their parts would by chance.

Every place in the corpus where a phrase may begin is a suffix of up to ``WORDS`` words.  Suffixes
are routed by their leading words into sorted ranges, so a range holds all phrases that begin alike.  Inside
a range, pointers to the suffixes are sorted by three-way quicksort, one word deeper each time: the part
equal to the pivot is a phrase and its size is the phrase's count.  Parts too small to hold a frequent phrase
are abandoned at once.  A phrase cut by the edge of a range is counted in each part and summed up afterwards.

A phrase with a rare word or pair of words is rare itself.  So words are counted first, then pairs of
frequent words, and only suffixes of three or more words without a rare pair are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.repeats import ranges
from payledger.llm.text import bit_table, read_table, slices, split_words, written

#: Words of the longest phrase.
WORDS = 5
#: No phrase goes across one of these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bits of the tables that rule out rare words and pairs; what shares a bit with another is at worst kept needlessly.
RARE_BITS = 1 << 25
#: Bytes of text handled at once, and suffixes sorted in one task.
PART_BYTES = 4 << 20
SORTED = 1_000_000


class Words:
    """The words of some texts in order, as codes that sort like the words, and the piece between breaks that each is in."""

    def __init__(self, texts: pa.Array) -> None:
        change = np.arange(256, dtype=np.uint8)
        change[65:91] += 32
        change[list(BREAKS)] = 10
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.fill_null(texts, "")), "\n")
        data = change[np.frombuffer(joined[0].as_buffer(), np.uint8)]
        names, codes, _ = split_words(pa.StringArray.from_buffers(1, pa.array([0, len(data)], pa.int32()).buffers()[1], pa.py_buffer(data)))
        order = pc.sort_indices(names)
        self.names, self.codes = names.take(order), np.argsort(order.to_numpy())[codes]
        space = (data == 32) | (data == 9) | (data == 10)
        first = ~space
        first[1:] &= space[:-1]
        self.piece = np.cumsum(data == 10, dtype=np.int32)[first]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in slices(batches, limit=PART_BYTES):
        for lang in batch.column("lang").unique():
            yield lang.as_py(), Words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))


def count_words(documents: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``a``, how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            counts = pa.array(np.bincount(words.codes, minlength=len(words.names)))
            yield pa.record_batch([pa.repeat(lang, len(counts)), words.names, counts], ["lang", "phrase", "a"]).filter(pc.greater(counts, 0))

    return documents.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def frequent_bits(phrases: DataFrame) -> np.ndarray:
    """A packed table of ``RARE_BITS`` bits in which the bit of each of these words or pairs is set."""
    number = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), lambda all, word: all * 31 + F.crc32(F.concat("lang", F.lit(" "), word).cast("binary")))
    return bit_table(phrases, number, RARE_BITS)


def suffixes(documents: DataFrame, common: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces) and ``a``; equal suffixes are summed up within slices of text.

    Without ``pairs``, suffixes are the pairs of common words.  With it, they have three words
    or more, as far as each pair of neighbours is common.
    """
    shortest, longest = (2, 2) if pairs is None else (3, WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_bits, pair_bits = (x if x is None else np.unpackbits(x, bitorder="little").view(bool) for x in (common, pairs))
        for lang, words in by_language(batches):
            begun = zlib.crc32(lang.encode() + b" ")
            numbers = np.fromiter((zlib.crc32(w.encode(), begun) for w in words.names.to_pylist()), np.int64, len(words.names))
            good, number = common_bits[numbers % RARE_BITS][words.codes], numbers[words.codes]
            linked = good[1:] & good[:-1] & (words.piece[1:] == words.piece[:-1])
            if pair_bits is not None:
                linked[linked] = pair_bits[(number[:-1][linked] * 31 + number[1:][linked]) % RARE_BITS]
            runs = np.diff(np.concatenate(([0], np.flatnonzero(~linked) + 1, [len(good)])))
            left = np.repeat(np.cumsum(runs), runs) - np.arange(len(good))  # words up to the end of the run
            at = np.flatnonzero(left >= shortest)
            if not len(at):
                continue
            size = np.minimum(left[at], longest)
            codes = np.append(words.codes, np.zeros(longest, words.codes.dtype)).astype(np.int64) + 1
            labels, n = np.zeros(len(at), np.int64), 1
            for k in range(longest):  # numbers that sort like the suffixes up to their next word
                labels, seen = pd.factorize(labels * (len(words.names) + 1) + np.where(size > k, codes[at + k], 0), sort=True)
                n = len(seen)
            one = np.empty(n, np.int64)
            one[labels] = np.arange(len(labels))
            size = size[one]
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(size))).astype(np.int32), words.names.take(pa.array(words.codes[ranges(at[one], size)])))
            yield pa.record_batch([pa.repeat(lang, n), pc.binary_join(lists, " "), pa.array(np.bincount(labels, minlength=n))], ["lang", "phrase", "a"])

    return documents.mapInArrow(run, "lang string, phrase string, a long")


def equal_parts(columns: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Three-way quicksort of pointers to suffixes: each phrase of three words or more with at least that weight.

    ``columns`` holds the words of all suffixes by depth, -1 behind the last.  A phrase is given as a suffix
    that begins with it, its number of words and its weight.
    """
    parts = [(np.arange(len(weights)), 0)]
    while parts:
        pointers, depth = parts.pop()
        words = columns[depth][pointers]
        pivot = words[len(words) // 2]
        for same, chosen in ((False, words < pivot), (False, words > pivot), (True, words == pivot)):
            part = pointers[chosen]
            total = int(weights[part].sum())
            if total < least or same and pivot < 0:
                continue
            if same and depth > 1:
                yield int(part[0]), depth + 1, total
            if not same or depth + 1 < WORDS:
                parts.append((part, depth + same))


def edge_parts(edge: str, columns: np.ndarray, weights: np.ndarray, codes: dict[str, int]) -> Iterator[tuple[int, int, int]]:
    """The phrases that the end of a range may cut in two: those whose text begins the first or last suffix."""
    rows = np.arange(len(weights))
    for depth, word in enumerate(edge.split(" ")):
        for code in (i for name, i in codes.items() if depth > 1 and word.startswith(name)):
            part = rows[columns[depth][rows] == code]
            if len(part):
                yield int(part[0]), depth + 1, int(weights[part].sum())
        rows = rows[columns[depth][rows] == codes[word]]


def count_phrases(rows: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` (three words or more) and ``a`` of all phrases that occur at least so often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches) or [pa.record_batch([pa.array([], t) for t in (pa.string(), pa.string(), pa.int64())], ["lang", "phrase", "a"])])
        for lang in table.column("lang").unique():
            own = table.filter(pc.equal(table.column("lang"), lang))
            texts, weights = own.column("phrase").combine_chunks(), own.column("a").to_numpy()
            lists = pc.split_pattern(texts, " ")
            names = lists.flatten().dictionary_encode()
            begins, size = lists.offsets.to_numpy()[:-1], np.diff(lists.offsets.to_numpy())
            flat = np.append(names.indices.to_numpy(), np.zeros(WORDS, np.int32))
            columns = np.array([np.where(size > k, flat[begins + k], -1) for k in range(WORDS)], np.int32)
            codes = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
            found = list(equal_parts(columns, weights, least))
            for edge in pc.min_max(texts).as_py().values():
                found += edge_parts(edge, columns, weights, codes)
            phrases = {" ".join(texts[at].as_py().split(" ")[:n]): total for at, n, total in found}
            yield pa.record_batch([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.string()), pa.array(phrases.values(), pa.int64())], ["lang", "phrase", "a"])

    ranged = rows.repartitionByRange(-(-rows.count() // SORTED) or 1, "lang", "phrase")
    counted = ranged.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= least)


def words_of_phrase(first: str, length: str) -> Column:
    """Some neighbouring words of the phrase whose words are in ``words``."""
    return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")


def scored(phrases: DataFrame, common: DataFrame, totals: DataFrame) -> DataFrame:
    """Add to each phrase the cut with the lowest score: ``l``, ``r``, ``n`` and ``score``."""
    known = phrases.select("lang", "phrase", "a").unionByName(common.select("lang", "phrase", "a"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": words_of_phrase("1", "k"), "right": words_of_phrase("k + 1", "size(words) - k")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n")}
    cuts = cuts.join(totals, "lang").withColumns({f"_{c}": x for c, x in exact.items()})
    cuts = cuts.withColumn("score", F.expr("(_a * _n * 1000) div (_l * _r)"))
    best = F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("best")
    return cuts.groupBy("lang", "phrase").agg(best).select("lang", "phrase", "best.*")


def within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the highest count of a longer phrase that holds the phrase."""
    lengths = phrases.where("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length"))
    starts = lengths.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start"))
    return starts.groupBy("lang", words_of_phrase("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much more often they occur than their parts suggest.

    A phrase counts if it occurs at least ``least`` times (``a``).  It is cut in two where that gives the lowest
    ``score``, 1000 * a * n / (l * r) rounded down: l and r are the counts of both parts, n all words of the language.
    Ties go to the first cut.  Phrases inside a longer one that occurs as often are left out.  Upper-case A-Z
    counts as lower case.  Null and empty texts hold no words; a null language is ``und``.  Repeated rows count each time.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = written(count_words(texts), "collocations")
    common = words.where(F.col("a") >= least)
    common_bits = frequent_bits(common)
    pairs = suffixes(texts, common_bits).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    pairs = written(pairs.where(F.col("a") >= least), "collocations")
    longer = written(suffixes(texts, common_bits, frequent_bits(pairs)), "collocations")
    phrases = written(pairs.unionByName(count_phrases(longer, least)), "collocations")

    split = phrases.withColumn("words", F.split("phrase", " "))
    found = scored(split, common, words.groupBy("lang").agg(F.sum("a").alias("n")))
    whole = found.join(within_longer(split), ["lang", "phrase"], "left").where("longer is null or longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return whole.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(read_table(spark, folder, "documents"))
