"""Passages that repeat anywhere in a corpus, found as repeated edges of a De Bruijn graph.

Every sequence of ``window`` words is an edge from its first to its last ``window`` - 1
words. An edge that occurs twice is a repeated passage; where repeated edges follow each
other in a text, they are one path and are compacted into one span.

A row per edge would shuffle several times the texts' size, so edges travel in lists:

1. Texts are dealt out in chunks of about equal size. Each chunk hashes its edges and
   sends them in one sorted list per range of hashes. An edge comes twice at most in a
   list, so a passage with very many copies costs a chunk no more than any other.
2. For each range of hashes, the lists of all chunks are merged. What occurs more than once
   goes back to the chunks that have it.
3. A join by chunk brings texts and their repeated edges together, and every text's spans
   follow from them.

Edges are compared by 64-bit hashes: among n edges, one that is unique is taken for a
repeated one with a chance of n / 2^64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 35
CHUNK_CHARS = 24_000_000  # at most, apart from longer texts
LIST_CHARS = 6_000  # of text for each list, on average: some 1000 edges
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
KNOWN_WORDS = 1_000_000  # per Python worker


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen last."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def edges(words: list[str], window: int, known: WordHashes) -> np.ndarray:
    """A hash for every sequence of ``window`` words, in order."""
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    part = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    out, done, size, factor = np.zeros(count, np.uint64), 0, 1, 0x9E3779B97F4A7C15
    while size <= window:  # sequences of 1, 2, 4, ... words make up one of any length
        if window & size:
            out = out * np.uint64(factor) + part[done : done + count]
            done += size
        if 2 * size <= window:
            part = part[:-size] * np.uint64(factor) + part[size:]
        factor, size = factor * factor % 2**64, 2 * size
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def spans(repeated: np.ndarray, window: int) -> np.ndarray:
    """First and end word of each stretch that repeated edges cover; ``repeated`` has a flag per edge."""
    at = np.flatnonzero(repeated)
    apart = np.flatnonzero(np.diff(at) > window)
    return np.column_stack([at[np.r_[0, apart + 1]], at[np.r_[apart, len(at) - 1]] + window]) if len(at) else np.zeros((0, 2), int)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _edge_lists(window: int, ranges: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for chunk, texts in batch.groupby("chunk")["text"]:
                found = np.sort(np.concatenate([edges(WORDS.findall(t), window, known) for t in texts]))
                found = found[np.r_[True, True, found[2:] != found[:-2]][: len(found)]]  # two of each at most
                cuts = np.searchsorted(found, np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64))
                lists = [(i, part.tobytes()) for i, part in enumerate(np.split(found, cuts)) if len(part)]
                yield pd.DataFrame({"range": [i for i, _ in lists], "chunk": chunk, "edges": [b for _, b in lists]})

    return send


def _repeated(lists: pd.DataFrame) -> pd.DataFrame:
    """For each chunk the edges of one range that occur more than once in all lists."""
    each = [np.frombuffer(b, np.uint64) for b in lists["edges"]]
    every = np.sort(np.concatenate(each), kind="stable")  # merges the sorted lists
    twice = every[1:][every[1:] == every[:-1]]
    back = [e[among(e, twice)] for e in each]
    return pd.DataFrame({"chunk": lists["chunk"], "edges": [b.tobytes() for b in back]})[[len(b) > 0 for b in back]]


def without_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``spans`` and ``kept_text``.

    A word is removed if it lies in a sequence of ``window`` words that also begins
    anywhere else, in this document or another. ``spans`` has the first and the end word of
    each stretch removed, and ``kept_text`` the other words with a space between them. Null
    texts count as empty. Repeated rows are copies like any other, and rows without an id
    get a result too. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    chunks = int(max(size / chunk_chars, (size / LIST_CHARS) ** 0.5)) + 1  # every chunk sends as many lists
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int")).repartition(chunks, "chunk")
    lists = dealt.mapInPandas(_edge_lists(window, chunks), "range int, chunk int, edges binary")
    repeated = lists.groupBy("range").applyInPandas(_repeated, "chunk int, edges binary")

    def resolve(texts: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        twice = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(b, np.uint64) for b in back["edges"])]), kind="stable")
        known, out = WordHashes(), []
        for text in texts["text"]:
            words = WORDS.findall(text)
            found = spans(among(edges(words, window, known), twice), window)
            kept = words
            if len(found):
                gaps = zip([0, *found[:, 1].tolist()], [*found[:, 0].tolist(), len(words)])
                kept = [w for start, end in gaps for w in words[start:end]]
            out.append((len(words), len(words) - len(kept), found.tolist(), " ".join(kept)))
        columns = dict(zip(("n_words", "n_removed", "spans", "kept_text"), zip(*out)))
        return pd.DataFrame({"id": texts["id"], **columns})

    shape = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, spans array<array<long>>, kept_text string"
    return dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInPandas(resolve, shape).withColumnRenamed("id", id_col)
