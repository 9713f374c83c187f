"""Token ids of whole texts, put together from the ids of their distinct words."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payledger.llm.text import Ragged, split_words

#: A word and the ASCII punctuation behind its last letter or digit: no token spans the two.
STEM_AND_TAIL = r"^(?P<stem>.*[\p{L}\p{N}])(?P<tail>[!-/:-@\[-`{-~]+)$"
#: Words encoded whole: those with the mark of special tokens, which are recognised in the text as it stands, and
#: with the one letter that lower-casing ends in a combining dot, which joins the punctuation behind it.
WHOLE = r"<\||\x{130}"

WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """Content of the tokenizer definition at ``path``, by default ``name`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encode texts for a lower-casing tokenizer whose tokens never cross white space.

    ``encode_words`` returns the ids of many words, one after another, and the
    number of ids of each.  Every distinct word is encoded once; the memory for
    that is emptied whenever it holds more than ``limit`` words.
    """

    def __init__(self, encode_words: WordEncoder, limit: int = 1 << 20) -> None:
        self.encode_words, self.limit = encode_words, limit
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.stems: dict[str, int] = {}
        self.word_ids, self.stem_ids = Ragged(), Ragged()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (with the end as last entry)."""
        distinct, codes, firsts = split_words(texts)
        ids, starts = self.word_ids.take(self._rows(distinct)[codes]) if len(codes) else (np.empty(0, np.uint32), np.zeros(1, np.int64))
        return ids, starts[firsts]

    def _rows(self, distinct: pa.Array) -> np.ndarray:
        if len(self.words) > self.limit:
            self.forget()
        names = distinct.to_pylist()
        rows = np.fromiter(map(self.words.get, names, repeat(-1)), np.int64, len(names))
        fresh = np.flatnonzero(rows < 0)
        if len(fresh):
            new = distinct.take(pa.array(fresh))
            raw = pc.match_substring_regex(new, WHOLE)
            lower = pc.if_else(raw, new, pc.ascii_lower(new))
            parts = pc.extract_regex(pc.if_else(raw, "", lower), STEM_AND_TAIL)
            whole = pc.is_null(parts)
            stems = pc.if_else(whole, lower, pc.struct_field(parts, "stem"))
            tails = pc.if_else(whole, "", pc.struct_field(parts, "tail"))
            pairs = np.column_stack((self._stem_rows(stems), self._stem_rows(tails)))
            ids, starts = self.stem_ids.take(pairs.ravel())
            at = len(self.word_ids)
            rows[fresh] = np.arange(at, at + len(fresh))
            self.word_ids.append(ids, np.diff(starts[::2]))
            self.words.update(zip(map(names.__getitem__, fresh.tolist()), range(at, at + len(fresh))))
        return rows

    def _stem_rows(self, stems: pa.Array) -> np.ndarray:
        coded = stems.dictionary_encode()
        names = coded.dictionary.to_pylist()
        fresh = [x for x in names if x not in self.stems]
        if fresh:
            at = len(self.stem_ids)
            self.stem_ids.append(*self.encode_words(fresh))
            self.stems.update(zip(fresh, range(at, at + len(fresh))))
        return np.fromiter(map(self.stems.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]


def is_plain(word: str) -> bool:
    """Whether a word is one run of letters that lower-casing and composing leave as it is."""
    return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and word == word.lower()


def library_encoder(definition: str) -> WordEncoder:
    """Words encoded by the tokenizers library from a definition's text.

    Plain words, nearly all there are, skip normalising and splitting; each ends
    in the one token that carries the mark of a word's end.
    """
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer, plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    plain.normalizer = normalizers.Sequence([])
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for each in (tokenizer, plain):
        each.no_truncation()
        each.no_padding()
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_plain(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [words[i : i + 2000] for i in range(0, len(words), 2000)]
        done = plain.encode_batch_fast(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in done])
        return ids, np.diff(np.flatnonzero(ends[ids]), prepend=-1)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        simple = np.fromiter(map(is_plain, words), bool, len(words))
        if simple.all():
            return encode_plain(words)
        ids = Ragged()
        if simple.any():
            ids.append(*encode_plain([w for w, s in zip(words, simple) if s]))
        others = [w for w, s in zip(words, simple) if not s]
        done = tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(done.ids, np.uint32), np.bincount(np.array(done.word_ids, np.int64), minlength=len(others)))
        flat, starts = ids.take(np.argsort(np.argsort(~simple, kind="stable")))
        return flat, np.diff(starts)

    return encode
