import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import documents
from pyspark.sql import functions as F

from leadflow.llm.mixing import mix_sources, mixed_documents
from leadflow.llm.packing import best_buckets, pack
from leadflow.llm.running_totals import running_totals
from leadflow.sources.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def size(text):
    return len(WORD.findall(text or ""))


def plain_targets(sizes):
    """Share by weight, set what is above three times its size to that, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in above} or share
        free = free - above if above else set()
    return target


@pytest.fixture(params=["3", "60"])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mix_meets_the_targets(spark, partitions):
    docs, rows = documents(spark)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += size(r[1])
    targets = plain_targets(sizes)
    got = mix_sources(docs.select("source", *[c for c in docs.columns if c != "source"])).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((r[0], size(r[1])) for r in rows)
    source = {r[0]: r[3] for r in rows if r[0] is not None}
    taken = Counter()
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        if r["doc_id"] is not None:
            s = source[r["doc_id"]]
            assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(targets[s])
    for r in mix_sources(docs.withColumn("doc_id", F.col("source"))).collect():  # ids that tell the source
        taken[r["doc_id"]] += r["taken"]
    assert taken == {s: round(t) for s, t in targets.items() if round(t)}
    assert Counter(got) == Counter(mix_sources(docs.repartition(3)).collect())


def test_mixed_texts_have_the_words_of_the_plan(spark):
    docs, rows = documents(spark)
    taken = defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r["doc_id"]] += r["taken"]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got, texts = defaultdict(int), defaultdict(set)
    for r in rows:
        texts[r[0]].add(r[1])
    for r in mixed.collect():
        got[r["doc_id"]] += size(r["text"])
        assert any(r["text"] == t or None not in (r["text"], t) and t.startswith(r["text"]) for t in texts[r["doc_id"]])
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in taken.items() if v}


def test_best_buckets_match_all_choices():
    r = np.random.default_rng(5)
    for _ in range(30):
        lengths = np.sort(r.choice(40, r.integers(1, 9), replace=False) + 1)
        counts, k = r.integers(1, 50, len(lengths)), int(r.integers(1, 5))

        def padded(ends):
            return sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))

        best = min(padded([*c, lengths[-1]]) for n in range(k) for c in itertools.combinations(lengths[:-1], n))
        found = best_buckets(lengths, counts, k)
        assert len(found) <= k and padded(found) == best


def test_batches_hold_every_word_within_the_budget(spark, partitions):
    docs, rows = documents(spark)
    got = pack(docs, max_length=100, buckets=4, batch_words=500).collect()
    words = Counter()
    for r in got:
        words[r["doc_id"]] += r["length"]
    want = Counter()
    for r in rows:
        want[r[0]] += size(r[1])
    assert words == want and words.keys() == want.keys()
    batches = defaultdict(list)
    for r in got:
        assert (r["batch"] is None) == (r["length"] == 0)
        if r["length"]:
            assert r["start"] == r["piece"] * 100 and r["length"] <= r["bucket_length"] <= 100
            batches[r["bucket_length"], r["batch"]].append(r)
    assert len({b for b, _ in batches}) <= 4
    assert all(len(rs) * b <= 500 for (b, _), rs in batches.items())
    assert sum(len(rs) < 500 // b for (b, _), rs in batches.items()) <= 4  # only the last batch of a bucket isn't full


def test_token_counts_replace_words(spark):
    # made-up texts of one word each, with a count as a tokenizer would give it
    docs = spark.createDataFrame([(1, "中" * 250, 250), (2, "QUJD" * 30, 90), (3, "", 0), (4, None, None)], "doc_id long, text string, tokens int")
    got = pack(docs, tokens_col="tokens", max_length=100, buckets=2, batch_words=200).collect()
    assert sorted((r["doc_id"], r["start"], r["length"]) for r in got) == [(1, 0, 100), (1, 100, 100), (1, 200, 50), (2, 0, 90), (3, 0, 0), (4, 0, 0)]
    batches = Counter((r["bucket_length"], r["batch"]) for r in got if r["length"])
    assert all(n * length <= 200 for (length, _), n in batches.items())


def test_running_totals(spark, partitions):
    scratch = Scratch(spark, "totals")
    rows = scratch.save(spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("v")), "rows")
    got = running_totals(rows, group="g", key="k", value="v", name="t", scratch=scratch).collect()
    assert len(got) == 5000
    total = Counter()
    for r in sorted(got, key=lambda r: r["k"]):
        assert r["t"] == total[r["g"]]
        total[r["g"]] += r["v"]


def test_empty_tables(spark):
    docs = documents(spark)[0].where("false")
    for job in (mix_sources, mixed_documents, pack):
        assert job(docs).collect() == []
    blank = documents(spark)[0].where("text is null")
    assert {r["taken"] for r in mix_sources(blank).collect()} == {0}
    assert {r["batch"] for r in pack(blank).collect()} == {None}
