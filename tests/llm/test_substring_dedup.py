"""Repeated passages against a count of all word sequences."""

import random
import re
from collections import Counter

import pytest
from corpus import documents, sentence

from leadflow.llm.substring_dedup import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def shared_passages(spark):
    """Made-up texts that share passages of many lengths, overlapping and adjacent ones included."""
    r = random.Random(8)
    common = sentence(r, "en", 400).split()
    rows = []
    for i in range(120):
        parts = []
        for _ in range(r.randint(0, 4)):
            start = r.randrange(300)
            parts += [*sentence(r, "de", r.randint(0, 30)).split(), *common[start : start + r.choice([3, 34, 35, 36, 50, 90])]]
        rows.append((i, r.choice([" ", "\n", "  "]).join(parts)))
    rows += [(200, "ha " * 90), (201, "ho " * 35), (202, "ho " * 36), (203, "a b " * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5), rows


@pytest.mark.parametrize("window, chunk_chars", [(35, 10**7), (35, 9000), (8, 20_000), (1, 30_000)])
def test_removed_words_match_a_full_count(spark, window, chunk_chars):
    for docs, rows in (shared_passages(spark), documents(spark)):
        want = Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], window)))
        got = without_repeated_passages(docs, window=window, chunk_chars=chunk_chars).collect()
        assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == want
        assert all(sum(b - a for a, b in r["spans"]) == r["n_removed"] for r in got)


def test_empty_table(spark):
    assert without_repeated_passages(documents(spark)[0].where("false")).collect() == []
