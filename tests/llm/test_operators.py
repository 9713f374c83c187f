"""Training-data operators against brute force, on small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payledger.llm import bpe, encoding, exact_dedup, jaccard, mixing, passage_dedup, quality
from payledger.llm import substring_dedup, token_counts, token_files, topk

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, core long, digest string"


def made_up_texts():
    """Invented words: unique texts, copies, near copies, shared passages, and odd ones."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 7))) for _ in range(3000)]

    def text(n):
        return " ".join(pick.choices(words, k=n))

    passage, base = text(60), text(150).split()
    near = [" ".join(base[:i] + ["x" * i] + base[i + 1 :]) for i in range(0, 140, 17)]
    shared = [f"{text(30)} {passage}\n{text(20)}" for _ in range(6)]
    odd = [None, "", " \n\t", "one", "One", "two words", "a b c d", "Zeile\x0b\x0czwei", "ab " * 400, "!!", "Don't <|endoftext|> 12 你好 ́x", "a\x1cb\xa0c"]
    return [text(n) for n in (5, 50, 300, 4000)] + near + shared + odd + near[:2] + [near[0].replace(" ", "  ")] + [text(100)] * 3


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(items, length, repeated):
    gone, end = [], 0
    for i in range(len(items)):
        if i + length <= len(items) and repeated(i):
            end = i + length
        gone.append(i < end)
    return gone


def test_repeated_strings_go_everywhere(documents, texts, empty):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 50] for b in data for i in range(len(b) - 49))
    expected = []
    for i, b in enumerate(data):
        gone = covered(b, 50, lambda j, b=b: seen[b[j : j + 50]] > 1)
        runs = sum(g and (j == 0 or not gone[j - 1]) for j, g in enumerate(gone))
        expected.append((i, len(b), sum(gone), runs, bytearray(x for x, g in zip(b, gone) if not g)))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert rows(substring_dedup.without_repeated_bytes(documents, length=50, core=24), *columns) == expected
    assert rows(substring_dedup.without_repeated_bytes(empty), *columns) == []


def test_repeated_passages_go_after_the_first(documents, texts, empty):
    seen, expected = set(), []
    for i, t in enumerate(texts):
        words = split(t)

        def repeated(j, words=words):
            key = tuple(words[j : j + 9])
            known = key in seen
            seen.add(key)
            return known

        gone = covered(words, 9, repeated)
        expected.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    columns = ["doc_id", "n_words", "n_removed", "kept"]
    assert rows(passage_dedup.without_repeated_passages(documents, length=9, core=4), *columns) == expected
    assert rows(passage_dedup.without_repeated_passages(empty), *columns) == []


@pytest.mark.parametrize("words, percent", [(4, 85), (2, 60)])
def test_similar_sets_form_components(documents, texts, words, percent):
    sets = []
    for t in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = rows(jaccard.similar_documents(documents, words, percent), "doc_id", "n_shingles", "component_id")
    assert found == [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_similar_sets_of_groups_in_many_blocks(documents, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 400)
    test_similar_sets_form_components(documents, texts, 2, 60)


def test_blocks_meet_once_and_sets_are_copied_twice_at_most(spark):
    sets = spark.range(60).selectExpr("id div 10 as of", "int(id div 10 + 1) as blocks", "id % 10 as digest", "'' as shingles")
    met = Counter()
    for apart in range(4):
        dealt = jaccard.beside(sets, apart).collect()
        assert max(Counter((r.of, r.digest) for r in dealt).values()) <= 2
        pairs = {(r.of, r.pair): set() for r in dealt}
        for r in dealt:
            pairs[r.of, r.pair].add(r.digest % r.blocks)
        met.update((of, *sorted(blocks)) for (of, _), blocks in pairs.items())
    assert met == Counter((n - 1, *sorted({a, b})) for n in range(1, 7) for a in range(n) for b in range(a, n))


def test_similar_sets_without_common_neighbours(spark):
    """Three of five words are shared, but no two that are neighbours in the order of hashes."""
    a, b, c, d, e = sorted("abcde", key=lambda w: int(next(jaccard.shingle_sets(pa.array([w]), 1))[0]))
    table = spark.createDataFrame([(1, f"{a} {b} {c} {e}"), (2, f"{a} {c} {d} {e}")], "doc_id long, text string")
    assert rows(jaccard.similar_documents(table, words=1, percent=60), "doc_id", "component_id") == [(1, 1), (2, 1)]


def test_similar_sets_of_no_documents(empty):
    assert jaccard.similar_documents(empty).count() == 0


def test_longest_of_equal_texts_stays(documents, texts, empty):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    keep = {p: min((-len(texts[i] or ""), i) for i, q in enumerate(plain) if q == p)[1] for p in plain}
    expected = [(i, keep[p], plain.count(p), keep[p] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(plain)]
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows(exact_dedup.exact_duplicates(documents), *columns) == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.fixture(scope="module")
def definition():
    return encoding.tokenizer_file(None)


def library_ids(definition, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_prefix_encoding_equals_the_library(documents, texts, empty, definition):
    found = sorted(bpe.encode_and_decode(documents, definition).collect())
    ids, decoded = library_ids(definition, texts)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == ids
    assert [r.decoded for r in found] == decoded and [r.n_tokens for r in found] == list(map(len, ids))
    assert bpe.encode_and_decode(empty, definition).count() == 0


def test_token_files_round_trip(spark, documents, texts, empty, definition, scratch_dir):
    token_files.write_token_files(documents, f"{scratch_dir}/some", definition)
    found = sorted(token_files.read_token_files(spark, f"{scratch_dir}/some").collect())
    ids = [i + [2] for i in library_ids(definition, texts)[0]]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == ids
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    token_files.write_token_files(empty, f"{scratch_dir}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_shared_prefixes_give_the_best_segmentation(documents, texts):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.2, "▁ab": -4.0, "cde": -3.0, "c": -4.0, "d": -4.0, "e": -4.5, "▁a": -3.5}
    missing = min(scores.values()) - 10

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + size * missing, best[end - 1][1] + size)]
            options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    expected = [(i, len(split(t)), sum(count("▁" + w) for w in split(t))) for i, t in enumerate(texts)]
    assert rows(token_counts.token_counts(documents, scores), "doc_id", "n_words", "n_tokens") == expected


def test_counts_equal_those_of_a_unigram_model(spark, scratch_dir):
    """The model is made up for the test: all letters and some longer pieces, with scores of no meaning."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    pick = random.Random(5)
    letters = "▁abcdé"
    longer = {"".join(pick.choices(letters[1:], k=pick.randint(2, 4))) for _ in range(40)}
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece in [*letters, *sorted(longer), *sorted("▁" + x for x in longer)[::2]]:
        model.pieces.add(piece=piece, score=-pick.uniform(2, 6) * len(piece) ** 0.5)
    path = f"{scratch_dir}/unigram.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    texts = [" ".join("".join(pick.choices(letters[1:], k=pick.randint(1, 12))) for _ in range(pick.randint(0, 30))) for _ in range(50)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=path)
    expected = [(i, len(t.split()), len(library.encode(t))) for i, t in enumerate(texts)]
    assert rows(token_counts.token_counts(table, token_counts.piece_scores(path)), "doc_id", "n_words", "n_tokens") == expected


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (50, 30)], ids=["one block", "many blocks"])
def test_top_products_with_ties_and_bad_vectors(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "CANDIDATES", blocks[0])
    monkeypatch.setattr(topk, "QUERIES", blocks[1])
    pick = np.random.default_rng(1)
    vectors = [[float(x) for x in pick.integers(-3, 4, 6) / 4] for _ in range(300)] + [None, [1.0, None], [math.nan] * 6, [0.0] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = table.select("vec_id", topk.integer_vector("embedding").alias("vector"))
    expected = []
    good = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors) if v and None not in v and not math.isnan(v[0])}
    for q in (i for i in good if i % 3 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:5]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert rows(topk.top_products(whole, whole.where("vec_id % 3 = 0")), "query_id", "rank", "vec_id", "score") == sorted(expected)
    assert topk.top_products(whole.limit(0), whole).count() == 0


def test_mixing_meets_the_targets(documents, empty):
    found = mixing.mixed(documents, topic=F.lit("one"), flatten=0.0, keep=0.1).toPandas()
    assert len(found) == documents.count() and (found.probability[found.n_tokens == 0] == 0).all()
    share = (found.n_tokens * found.probability * found.weight).groupby(found.source).sum()
    assert np.allclose(share / share.sum(), 1 / 3, atol=0.01)
    assert mixing.mixed(empty).count() == 0


def test_mixing_takes_target_shares(spark, documents):
    targets = {"source": spark.createDataFrame([("s0", 0.3), ("s1", 0.0), ("not there", 0.1)], "source string, share double")}
    found = mixing.mixed(documents.fillna("en", "lang"), topic=F.lit("one"), keep=0.1, targets=targets).toPandas()
    share = (found.n_tokens * found.probability * found.weight).groupby(found.source).sum()
    assert np.allclose(share / share.sum(), [0.3, 0, 0.7], atol=0.01) and abs(share.sum() / found.n_tokens.sum() - 0.1) < 0.001


def test_mixed_rows_have_the_target_shares(spark):
    """A source with 100 of 8,200 equally long texts is due a tenth of the sample: more than it has."""
    import corpus_pipeline

    source = F.when(F.col("id") < 100, "small").otherwise("large").alias("source")
    table = spark.range(8200).select(F.col("id").alias("doc_id"), F.lit("three short words").alias("text"), F.lit("en").alias("lang"), source)
    found = corpus_pipeline.mix_sources(spark, table, "")
    assert found.columns == table.columns
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert abs(counts["small"] / sum(counts.values()) - 0.1) < 0.01 and abs(sum(counts.values()) - 4100) < 200


def test_stages_decide_row_by_row(spark):
    """Made-up deliveries loaded twice, and texts without ids."""
    import corpus_pipeline

    words = [f"w{i}" for i in range(60)]
    near, other = " ".join(words), " ".join(reversed(words))
    texts = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (None, "no id either"), (3, "other  text"), (2, "other  text"), (2, "same id")]
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in texts], "doc_id long, text string, lang string, source string").repartition(3)
    found = corpus_pipeline.drop_exact_duplicates(spark, table, "")
    assert found.columns == table.columns
    assert sorted(map(str, found.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, "twice"), (None, "no id"), (None, "no id either"), (2, "other  text"), (2, "same id")]
    )

    texts = [(None, near), (None, near + " x"), (None, other), (9, other + " x"), (8, other + " y"), (8, "far from all of these"), (None, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert len(found) == 4 and {(8, other + " y"), (8, "far from all of these"), (None, None)} < set(map(tuple, found))

    table = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    assert abs(corpus_pipeline.mix_sources(spark, table, "").count() - 1000) < 150


def test_quality_separates_held_out_texts(spark):
    """Made-up good lines against shouted and repeated ones."""
    pick = random.Random(2)

    def line(bad):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(12)]
        return " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."

    made = [(i, "\n".join(line(i % 3 == 0) for _ in range(1 + i % 5)), int(i % 3 > 0)) for i in range(240)]
    table = spark.createDataFrame([*made, (None, None, None), (999, "", None)], "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id < 150"))
    scores = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(q) for i, _, q in made) and 0 <= scores[999] <= 1


def test_line_probabilities_equal_enumeration():
    model = quality.LineModel(np.array([1.5, -0.5]), np.array([[0.3, -1.0], [0.2, 0.7]]))
    features, firsts = np.random.default_rng(3).normal(size=(7, 2)), np.array([0, 4, 4, 7])
    good, _ = model.marginals(features, firsts)
    for a, b in ((0, 4), (4, 7)):
        total, ones = 0.0, np.zeros(b - a)
        for labels in np.ndindex(*(2,) * (b - a)):
            p = math.exp(sum(features[a + i] @ model.weights * y for i, y in enumerate(labels)) + sum(model.pairs[x, y] for x, y in zip(labels, labels[1:])))
            total, ones = total + p, ones + p * np.array(labels)
        assert np.allclose(good[a:b], ones / total)


def test_pipeline_runs_over_its_stages(spark):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert 0 < tokens.count() < 200 and tokens.where("n_tokens <> length(ids) / 4").count() == 0
