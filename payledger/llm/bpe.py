"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

The encoding of every prefix of a word has one possible last token.  A word is
scanned once by an automaton that reports, for each position, the vocabulary
tokens ending there.  A token is the last one of the prefix exactly when byte-pair
encoding leaves it and the last token of the text before it unmerged side by side.
Following the stored tokens backwards gives the ids, the same as merging pairs in
order of rank would.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.encoding import TextEncoder, WordEncoder, tokenizer_file
from payledger.llm.text import SMALL_SLICE, read_table, slices

#: Stands for the mark of a word's end while a word is scanned; the byte alphabet has no such character.
END = "\x00"


class PrefixEncoder:
    """Encode words with the vocabulary and merges of a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        import ahocorasick
        from tokenizers import Tokenizer

        model = json.loads(definition)["model"]
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        mark, ids = model["end_of_word_suffix"], model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            self.parts.setdefault(whole, (rank, *pair))
        self.matches = ahocorasick.Automaton()
        for token, number in ids.items():
            text = token[: -len(mark)] + END if token.endswith(mark) and token != mark else token
            self.matches.add_word(text, (number, len(text)))
        self.matches.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        Their merges are undone from the latest to the earliest.  If the two
        tokens that touch at the seam could at any time have merged before the
        next step of either side, encoding would have merged across the seam.
        """
        known = self.fits.get((left, right))
        if known is None:
            a, b, limit, known = left, right, len(self.rank), True
            while known:
                across = self.rank.get((a, b), limit)
                if across < limit:
                    known = False
                    break
                undo_a, undo_b = self.parts.get(a, (-1,)), self.parts.get(b, (-1,))
                if undo_a[0] < 0 and undo_b[0] < 0:
                    break
                if undo_a[0] > undo_b[0]:
                    limit, a = undo_a[0], undo_a[2]
                else:
                    limit, b = undo_b[0] + 1, undo_b[1]
            self.fits[left, right] = known
        return known

    def word(self, piece: str) -> list[int]:
        """Ids of one word in the byte alphabet."""
        size = len(piece) + 1
        last: list[tuple[int, int] | None] = [None] * (size + 1)
        fits, compatible = self.fits, self.compatible
        for end, match in self.matches.iter(piece + END):
            end += 1
            if last[end] is None:
                before = end - match[1]
                if before:
                    if last[before] is None:
                        continue
                    pair = (last[before][0], match[0])
                    if not (fits[pair] if pair in fits else compatible(*pair)):
                        continue
                last[end] = match
        ids = []
        while size:
            token, length = last[size]
            ids.append(token)
            size -= length
        return ids[::-1]

    def stem(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha():
            return self.word(text)
        return [i for piece, _ in self.pieces(self.normalize(text)) for i in self.word(piece)]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        import re

        special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        ids, counts = [], []
        for text in words:
            before = len(ids)
            if "<|" in text:
                at = 0
                for found in special.finditer(text):
                    ids += self.stem(text[at : found.start()])
                    ids.append(self.special[found[0]])
                    at = found.end()
                text = text[at:]
            ids += self.stem(text)
            counts.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(counts, np.int64)


def token_texts(definition: str) -> pa.Array:
    """The text of every token id; decoding joins them by one space."""
    content = json.loads(definition)
    known = {i: t for t, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return pa.array([known.get(i, "") for i in range(max(known) + 1)])


def decode(ids: np.ndarray, starts: np.ndarray, texts: pa.Array) -> pa.Array:
    """The decoded text of each run of ids."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), texts.take(pa.array(ids))), " ")


def packed(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each run of ids as little-endian unsigned 32-bit integers."""
    ends = pa.py_buffer(np.ascontiguousarray(starts * 4, np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


def encode_and_decode(documents: DataFrame, definition: str, encoder: type[WordEncoder] = PrefixEncoder) -> DataFrame:
    """Per document: its id, number of tokens, packed token ids and the text decoded from them.

    ``definition`` is the text of a tokenizer definition.  A null text is an empty
    one and has no tokens; repeated ids and null ids give one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, texts = TextEncoder(encoder(definition)), token_texts(definition)
        for batch in slices(batches, limit=SMALL_SLICE):
            ids, starts = text_encoder.encode(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(starts)), packed(ids, starts), decode(ids, starts, texts)],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def run_encoding_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file(tokenizer))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
