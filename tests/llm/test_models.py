import itertools
import os

import numpy as np
import pytest
from corpus import documents
from pyspark.sql import functions as F

from leadflow.llm.jobs import identify_languages, score_document_quality
from leadflow.llm.language_id import UNKNOWN, Pieces, learn_languages, vocabulary, with_language
from leadflow.llm.quality import fit_quality, learn_quality, marginals, with_quality

PIECES = ["▁", "▁a", "a", "ab", "b", "▁ab", "ba", "c"]


def segmentations(word):
    """All ways to cut a marked word into pieces or single letters that no piece covers."""
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if word[:i] in PIECES:
            yield from ([PIECES.index(word[:i]), *rest] for rest in segmentations(word[i:]))
        if i == 1:
            yield from ([-1, *rest] for rest in segmentations(word[i:]))


@pytest.fixture(scope="module")
def chance():
    x = np.random.default_rng(0).random((len(PIECES), 2))
    return x / x.sum(axis=0)


def test_forward_sums_all_segmentations(chance):
    words = ["a", "abba", "bab", "xab", "cab", "zzz"]
    tree, known = Pieces(PIECES), np.vstack([chance, [UNKNOWN] * 2])
    want = [np.log(sum(known[s].prod(axis=0) for s in segmentations("▁" + w))) for w in words]
    assert np.allclose(tree.log_probability(words, chance), want)


def test_expected_pieces_over_all_segmentations(chance):
    words, counts = ["abba", "xab", "a"], np.array([[2.0, 0], [1, 3], [0, 5]])
    known, want = np.vstack([chance, [UNKNOWN] * 2]), np.zeros((len(PIECES) + 1, 2))
    for word, n in zip(words, counts):
        ways = list(segmentations("▁" + word))
        each = np.array([known[s].prod(axis=0) for s in ways])
        for s, p in zip(ways, n * each / each.sum(axis=0)):
            np.add.at(want, s, p)
    assert np.allclose(Pieces(PIECES).expected(words, counts, chance), want[:-1])


def test_long_words_are_scored_whole(chance):
    """200 letters have more segmentations than can be listed, so they are summed letter by letter in logarithms."""
    r = np.random.default_rng(4)
    words = ["".join(r.choice(list("abcx"), n)) for n in (7, 8, 9, 31, 200, 200, 1000)] + ["x" * 300]
    for word, got in zip(words, Pieces(PIECES).log_probability(words, chance)):
        marked = "▁" + word
        total = np.full((len(marked) + 1, 2), -np.inf)
        total[0] = 0
        for end in range(1, len(marked) + 1):
            ways = [total[end - 1] + np.log(UNKNOWN)] + [total[end - len(p)] + np.log(chance[i]) for i, p in enumerate(PIECES) if marked[:end].endswith(p)]
            total[end] = np.logaddexp.reduce(ways)
        assert np.allclose(got, total[-1])


def test_long_words_count_pieces_as_short_ones_do(chance):
    """Expected uses are how fast the logarithm of the probability grows with that of a piece's probability."""
    word, step = "abbaxcab" * 20, 1e-6
    uses = Pieces(PIECES).expected([word], np.ones((1, 2)), chance)
    for i in range(len(PIECES)):
        more = chance.copy()
        more[i] *= 1 + step
        low, high = (Pieces(PIECES).log_probability([word], c)[0] for c in (chance, more))
        assert np.allclose(uses[i], (high - low) / step, atol=1e-3)


def test_languages_of_odd_texts(spark):
    docs, rows = documents(spark)
    model = learn_languages(docs, vocabulary(), rounds=2)
    got = with_language(docs, model, name="id_").collect()
    assert len(got) == len(rows) and set(docs.columns) < set(got[0].asDict())
    for r in got:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["id_"]["lang_pred"] == "und") == (not letters)
        assert 0 <= r["id_"]["score"] <= 1
    known = [r for r in got if r["lang"] and len(r["text"] or "") > 200 and " " in r["text"].strip()]
    assert np.mean([r["lang"] == r["id_"]["lang_pred"] for r in known]) > 0.95
    nothing = learn_languages(docs.where("false"), vocabulary())
    assert {r["x"]["lang_pred"] for r in with_language(docs, nothing, name="x").collect()} == {"und"}


def test_held_out_languages(spark, medium):
    got = identify_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    right = got.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_marginals_match_all_labellings():
    r = np.random.default_rng(3)
    count, moves = np.array([3, 0, 1, 4]), r.normal(size=(2, 2))
    odds = r.normal(size=8)
    got, seen, total = marginals(odds, moves, count)
    want, pairs, logs, at = [], np.zeros((2, 2)), 0.0, 0
    for n in count[count > 0]:
        ways = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.array([np.exp(np.dot(w, odds[at : at + n]) + sum(moves[a, b] for a, b in zip(w, w[1:]))) for w in ways])
        share = weight / weight.sum()
        want += list(share @ np.array(ways))
        for w, p in zip(ways, share):
            for a, b in zip(w, w[1:]):
                pairs[a, b] += p
        logs, at = logs + np.log(weight.sum()), at + n
    assert np.allclose(got, want) and np.allclose(seen, pairs) and np.isclose(total, logs)


def test_held_out_quality(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    got = score_document_quality(spark, medium).join(labels, "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.95


def test_quality_of_odd_texts(spark):
    docs, rows = documents(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 3).alias("quality"), "text")  # 2 is no label
    got = with_quality(docs, learn_quality(docs, labels), name="x").collect()
    assert len(got) == len(rows) and all(0 <= r["x"] <= 1 for r in got)
    nothing = learn_quality(docs, labels.where("false"))
    assert {r["x"] for r in with_quality(docs, nothing, name="x").collect()} == {0.5}
    assert with_quality(docs.where("false"), nothing).collect() == []


def test_one_kind_of_label():
    model = fit_quality(np.ones((4, 30)), np.ones(4), np.array([2, 2]), np.ones(2))
    assert (model.scores(np.ones((4, 30)), np.ones(4), np.array([2, 2])) > 0.5).all()


def test_vocabulary_is_found_by_path_or_folder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert vocabulary(path) == vocabulary() and "▁the" in vocabulary()


def test_fit_on_documents_with_very_many_lines(spark):
    """Made-up texts of 100,000 lines: good ones are prose, bad ones are numbers."""
    rows = [(i, ("The sun is out, and all is well.\n" if i % 2 else "77 88 99 %% 12\n") * 100_000, i % 2) for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    labels = table.select("doc_id", "quality").union(spark.createDataFrame([(0, 1)], "doc_id long, quality int"))  # contradicts a label
    model = learn_quality(table, labels)
    scored = with_quality(table.withColumn("text", F.substring("text", 1, 5000)), model).collect()
    assert all((r["score"] > 0.5) == bool(r["quality"]) for r in scored)
