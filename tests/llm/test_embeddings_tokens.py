from collections import Counter

import numpy as np
import pytest
from corpus import groups

from leadflow.llm import embedding_dedup
from leadflow.llm.embedding_dedup import close_pairs, near_duplicate_vectors
from leadflow.llm.token_files import library_address, document_lengths, token_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, point string, size string"


def plain(rows, threshold):
    ok = [v is not None and label is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label, *_ in rows]
    links = []
    for i, (_, a, la, *_) in enumerate(rows):
        for j, (_, b, lb, *_) in enumerate(rows[:i]):
            if ok[i] and ok[j] and la == lb and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links.append((i, j))
    n = Counter(x for link in links for x in link)
    root = groups(len(rows), links)
    low = {}
    for r, g in zip(rows, root):
        low[g] = min((x for x in (low.get(g), r[0]) if x is not None), default=None)
    return Counter((r[0], n[i], low[g], r[0] == low[g]) for i, (r, g) in enumerate(zip(rows, root)))


@pytest.mark.parametrize("tile, at_once", [(4, 512), (40, 7), (4096, 512)])
def test_vectors_match_all_pairs(spark, monkeypatch, tile, at_once):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    monkeypatch.setattr(embedding_dedup, "AT_ONCE", at_once)
    r = np.random.default_rng(1)
    base = r.normal(size=(12, 40))
    vectors = [(base[r.integers(12)] + r.normal(size=40) * r.choice([0.02, 0.1, 0.14, 0.5])).tolist() for _ in range(300)]
    vectors += vectors[:9] + [[2 * x for x in vectors[0]]] + [vectors[1]] * 30
    vectors += [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf")] + [1.0] * 39, [None] + [1.0] * 39, [1.0], [2.0], [-1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, None if i % 50 == 49 else int(i % 7 > 4), "p", "s") for i, v in enumerate(vectors)]
    rows += [rows[3], (None, *rows[4][1:])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == plain(rows, 0.98)


@pytest.mark.parametrize("last", [1, 0.01, 1e-6])
def test_bounds_drop_no_pair(last):
    r = np.random.default_rng(2)
    x = r.normal(size=(200, 64)) * np.geomspace(1, last, 64)
    x[::3] = x[0] + 0.05 * x[::3]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = close_pairs(x, x, 0.9)
    assert set(zip(a, b)) == set(zip(*np.nonzero(x @ x.T >= 0.9)))


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("block_bytes", [1, 8, 64, 1 << 20])
def test_documents_across_blocks(spark, tmp_path, block_bytes):
    r, end, want = np.random.default_rng(4), 9, set()
    for name, closed in (("a b.bin", True), ("b.bin", False), ("c.bin", True)):
        lengths = [0, 0, *r.integers(0, 60, 40).tolist(), 0, 5]
        tokens, start = [], 0
        for i, n in enumerate(lengths):
            tokens += [*r.integers(0, 9, n), end]
            want.add((name, i, start, n, closed or i + 1 < len(lengths)))
            start = len(tokens)
        np.array(tokens if closed else tokens[:-1], "<u2").tofile(tmp_path / name)
    (tmp_path / "empty.bin").touch()
    np.array([1, 2], "<u2").tofile(tmp_path / "open.bin")
    with open(tmp_path / "open.bin", "ab") as f:
        f.write(b"\x01")  # half a token
    want.add(("open.bin", 0, 0, 2, False))
    got = document_lengths(token_blocks(spark, str(tmp_path), block_bytes=block_bytes), separator=end).collect()
    assert len(got) == len(want)
    assert {(r["file"].rpartition("/")[2].replace("%20", " "), *r[1:]) for r in got} == want


def test_no_files(spark, tmp_path):
    (tmp_path / "empty.bin").touch()
    assert document_lengths(token_blocks(spark, str(tmp_path)), separator=0).collect() == []


def test_store_names_of_spark_and_the_file_library():
    """Made-up addresses."""
    known = {
        "s3a://bucket/a b/part@1.bin": "s3://bucket/a%20b/part%401.bin",
        "wasbs://box@account.blob.core.windows.net/x.bin": "abfss://box@account.dfs.core.windows.net/x.bin",
        "gs://bucket/x.bin": "gs://bucket/x.bin",
        "file:///tmp/x.bin": "file:///tmp/x.bin",
        "file:/tmp/x y.bin": "file:/tmp/x%20y.bin",
    }
    assert {path: library_address(path) for path in known} == known
