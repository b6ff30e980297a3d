import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from corpus import documents, groups
from hypothesis import given, settings, strategies as st

from leadflow.llm import tiles
from leadflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from leadflow.llm.simhash import block_masks, drop_near_duplicates, fingerprint_text, linked_sets, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_text(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def smallest(ids):
    known = [i for i in ids if i is not None]
    return min(known) if known else None


def test_fingerprints_and_groups_match_all_pairs(spark):
    docs, rows = documents(spark)
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = groups(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    members = defaultdict(list)
    for r, g in zip(rows, root):
        members[g].append(r[0])
    want = Counter((r[0], f"{p:016x}", smallest(members[g])) for r, p, g in zip(rows, prints, root))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(smallest(m) for m in members.values())


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 3), st.lists(st.tuples(st.integers(0, 3), st.sets(st.integers(0, 63), max_size=5)), max_size=200))
def test_bit_planes_find_the_links_of_all_pairs(distance, items):
    items = sorted(items, key=lambda x: x[0])
    prints = np.array([sum(1 << b for b in bits) for _, bits in items], np.uint64)
    group = np.array([g for g, _ in items], np.int64)
    links = [(i, j) for i in range(len(items)) for j in range(i) if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= distance]
    found = linked_sets(prints.view(np.int64), group, distance, words_at_once=7)
    assert groups(len(items), enumerate(found.tolist())) == groups(len(items), links)


@pytest.mark.parametrize("distance", range(7))
def test_close_fingerprints_share_a_table_key(distance):
    r = np.random.default_rng(distance)
    for _ in range(200):
        changed = sum(1 << int(b) for b in r.choice(64, distance, replace=False))
        assert any(changed & m % 2**64 == 0 for m in block_masks(distance))


def test_one_large_group_is_cut_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE", 5)
    docs, _ = documents(spark)
    small = sorted(map(str, near_duplicates(docs).collect()))
    monkeypatch.undo()
    assert small == sorted(map(str, near_duplicates(docs).collect()))


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(i % 97) for i in range(5000))
    whole = fingerprint_text(text, 3)
    monkeypatch.setattr("leadflow.llm.simhash.SHINGLES_AT_ONCE", 11)
    assert fingerprint_text(text, 3) == whole
    assert whole % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_equal_texts(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs, rows = documents(spark)
        ids = defaultdict(list)
        for r in rows:
            ids[plain_text(r[1])].append(r[0])
        found = exact_duplicates(docs).collect()
        want = Counter((r[0], smallest(ids[t]), len(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for r in rows for t in [plain_text(r[1])])
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
        kept = [r for r in found if r["kept"]]
        assert Counter(r["text_sha256"] for r in kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in ids})
        assert all(r["doc_id"] == r["keep_id"] for r in kept)
        left = drop_exact_duplicates(docs)
        assert left.columns == docs.columns
        texts = {(r[0], r[1]) for r in rows}
        got = left.collect()
        assert sorted(plain_text(r["text"]) for r in got) == sorted(ids)
        assert all((r["doc_id"], r["text"]) in texts and r["doc_id"] == smallest(ids[plain_text(r["text"])]) for r in got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_empty_tables(spark):
    docs = documents(spark)[0].where("false")
    for job in (near_duplicates, exact_duplicates, drop_near_duplicates, drop_exact_duplicates):
        assert job(docs).collect() == []
