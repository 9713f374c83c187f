"""Collocations, language identification, the tree of hashes, and awkward tables in stages of preparation."""

import collections
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from payledger.llm import collocations, exact_dedup, hash_tree, language, mixing, quality
from payledger.llm.bpe import PrefixEncoder
from payledger.llm.encoding import TextEncoder, library_encoder, tokenizer_file

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


def every_phrase(rows, least, top):
    """Collocations by counting every phrase there is."""
    counts, totals, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        found = []
        for p, a in known.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_count_of_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SORTED", 500)  # many ranges, so that phrases are cut by their edges
    draw = random.Random(3)
    words = ["a", "ab", "A", "a\x01b", "é", "to", "be", "or", "not", "x" * 300, "日本"]
    texts = ["to be or not to be, " * 9, "", None, " \t\n", "a a a a a a a a"]
    texts += ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", "\n"]) for _ in range(60)) for _ in range(80)]
    rows = [(draw.choice(["en", "de", None]), t) for t in texts]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    assert sorted(map(tuple, collocations.collocations(table, least=4, top=150).collect())) == every_phrase(rows, 4, 150)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_word_probability_sums_over_all_segmentations():
    names = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    vocabulary, chances = language.Vocabulary(names), np.random.default_rng(0).random((8, 2)) * 0.3

    def total(word, lang):
        if not word:
            return 1.0
        steps = [(p, chances[i, lang]) for i, p in enumerate(names) if word.startswith(p)]
        if word[0] not in names:
            steps.append((word[0], chances[-1, lang]))
        return sum(c * total(word[len(p) :], lang) for p, c in steps)

    words = ["▁ababa", "", "▁abxab", "▁b"]
    got = language.Lattice(vocabulary, words).log_chances(chances, len(words))
    want = [[np.log(total(w, lang)) - len(w) * np.log(language.LIFT) for lang in range(2)] for w in words]
    assert np.allclose(got, want)
    assert np.isfinite(language.Lattice(vocabulary, ["▁" + "ab" * 5000]).log_chances(chances, 1)).all()


def test_languages_held_out_are_told_apart(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    model = language.learn(table.where(~language.held_out()))
    found = language.predict(table, model).join(table.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 7 !"), (None, "the "), (5, "x" * 200_000)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[None][0] == "en" and 0 <= got[5][1] <= 1
    nothing = language.learn(table.limit(0))
    assert {r["lang_pred"] for r in language.predict(odd, nothing).collect()} == {"und"}


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 4096])
def test_every_node_has_an_address_of_its_own(leaves):
    levels = hash_tree.addresses(leaves, hash_tree.depth(leaves))
    assert sorted(np.concatenate(levels)) == list(range(sum(map(len, levels)))) and len(levels[-1]) == leaves


def climb(nodes):
    """The root of a tree, and for each leaf its siblings to the left and right on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for a in runs:
            for k in range(a, min(a + 16, len(nodes))):
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[a:k]), "".join(nodes[k + 1 : a + 16])))
        below = [sum(below[a : a + 16], []) for a in runs]
        nodes = [sha256("".join(nodes[a : a + 16]).encode()).hexdigest() for a in runs]
    return nodes[0], paths


def test_proofs_equal_a_tree_built_by_hand_and_show_changes(spark):
    def leaf(row):
        return sha256("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row).encode()).hexdigest()

    rows = [(i, "big", "en", 3, f"text {i}") for i in range(600)] + [(7, None, None, None, None), (8, "", "é", 0, ""), (9, "one", "de", 1, "ü")]
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s or ""))
    trees = [climb([leaf(r) for r in rows if r[1] == s]) for s in sources]
    root, tops = climb([t[0] for t in trees])
    want = {}
    for source, (subroot, paths), top in zip(sources, trees, tops):
        for row, path in zip([r for r in rows if r[1] == source], paths):
            proof = sha256("".join(a + b for a, b in path + top).encode()).hexdigest()
            want[source, row[0]] = (leaf(row), subroot, root, proof)
    stored = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    tree = hash_tree.build(stored)
    changed = [(i, s, lang, n, t + "!" if i == 300 else t) for i, s, lang, n, t in rows] + [(1000, "big", "en", 1, "new")]
    by_leaf = {r["leaf"]: r for r in hash_tree.verify(tree, spark.createDataFrame(changed, DOCUMENT)).collect()}
    for key, (own, subroot, top, proof) in want.items():
        r = by_leaf[own]
        assert (r["subroot"], r["root"], r["proof_sha256"]) == (subroot, top, proof), key
        assert r["verified"] == (key[1] != 300) == (r["folded_root"] == root)
    assert not by_leaf[None]["verified"]
    assert hash_tree.verify(hash_tree.build(stored.limit(0)), stored.limit(0)).count() == 0


@pytest.mark.parametrize("encoder", [PrefixEncoder, library_encoder])
def test_token_ids_of_many_scripts_equal_the_library(encoder):
    from tokenizers import Tokenizer

    definition, draw = tokenizer_file(None), random.Random(1)
    letters = [*"abzİIıßΣςéñ日本한กา123.,!?'\"-<>|()@# \t\n", "́", "̇", "TARİHİ.", "<|endoftext|>", *map(chr, draw.sample(range(0x80, 0x3000), 300))]
    texts = ["İ!", "İ'", "İ-x", "aİ<", ""] + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    ids, starts = TextEncoder(encoder(definition)).encode(pa.array(texts))
    library = Tokenizer.from_str(definition)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_distinct_documents_keep_one_whole_row_of_each_group(spark):
    rows = [(i, None if i % 7 == 0 else "same text" + " " * (i % 3), i, i, i) for i in range(200)] + [(None, "other", 1, 1, 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, row int, digest int, place int")
    for parts in (1, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        kept = exact_dedup.distinct_documents(table.repartition(7))
        assert kept.columns == table.columns
        assert sorted((r["text"] or "", r["row"]) for r in kept.collect()) == [("", 0), ("other", 1), ("same text  ", 2)]
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert exact_dedup.distinct_documents(table.limit(0)).count() == 0


def test_quality_learns_from_long_texts_and_without_labels_rejects_nothing(spark):
    bad, good = "!!! $$$ BUY 99 !!!\n", "A quiet line of plain words.\n"
    texts = spark.createDataFrame([(i, (good if i % 2 else bad) * 1500, "x") for i in range(8)] + [(9, None, "x")], "doc_id long, text string, row string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    model = quality.train(texts, labels)
    assert {r["doc_id"] for r in quality.good_documents(texts.where("text is not null"), model).collect()} == {1, 3, 5, 7}
    assert quality.good_documents(texts, quality.train(texts, labels.limit(0))).count() == 9


def test_mixture_takes_any_column_names(spark):
    row = "doc_id long, text string, source string, lang string, _rate int, _source int, row int, drawn int, topic string"
    table = spark.createDataFrame([(i, "some words here", "ab"[i % 2], None, 1, 2, 3, 4, "t") for i in range(50)], row)
    sample = mixing.mixture(table)
    assert sample.columns == table.columns and 0 < sample.count() < 50
    assert mixing.mixture(table.limit(0)).count() == 0
    assert zlib.crc32(b"1") % 4 == spark.range(1).selectExpr("crc32('1') % 4").first()[0]  # ids are held out alike everywhere
