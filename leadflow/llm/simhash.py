"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

A fingerprint has one bit per hash bit: set if it is set in over half the hashes of
the text's word shingles. Texts are linked when their fingerprints differ in at most
``max_distance`` bits, and grouped with everything reachable over links.

Candidates: the 64 bits are cut in ``max_distance + 2`` blocks. Two fingerprints
within the distance agree in at least two whole blocks, so each pair of blocks makes
one lookup table, and only fingerprints with equal blocks meet. Within a group the
fingerprints are stored as vertical bit planes, 64 to a machine word. One fingerprint
is compared with 64 others at a time: carry-save counters add up the differing bits,
and a word is abandoned once every fingerprint in it is beyond the distance.

Only spanning links leave a group, never all pairs, and large groups are cut in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.scratch import Scratch
from .tiles import join_sets, tiled, whole_tiles

SEED = 42
SHINGLES_AT_ONCE = 100_000
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for null and for texts without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []  # on bytes, both know ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(start, min(n, start + SHINGLES_AT_ONCE))),
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text)))


# ---- candidates -------------------------------------------------------------

def block_masks(max_distance: int) -> list[int]:
    """One mask per pair of blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def candidates(prints: DataFrame, max_distance: int) -> DataFrame:
    """(tbl, key, fp): fingerprints within the distance share at least one (tbl, key)."""
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(max_distance)])
    return prints.select("fp", F.posexplode(keys).alias("tbl", "key"))


# ---- comparison -------------------------------------------------------------

def over_distance(counters: list[np.ndarray], over: np.ndarray, max_distance: int) -> np.ndarray:
    """Per lane: is the vertically stored count above max_distance?"""
    greater, equal = over.copy(), np.full_like(over, ONES)
    for bit in reversed(range(len(counters))):
        if max_distance >> bit & 1:
            equal &= counters[bit]
        else:
            greater |= equal & counters[bit]
            equal &= ~counters[bit]
    return greater


def linked_sets(prints: np.ndarray, group: np.ndarray, max_distance: int, words_at_once: int = 50_000) -> np.ndarray:
    """For each row the first row of its set; sets are joined by links within the groups.

    ``group`` numbers the groups; its equal values stand next to each other.
    """
    n = len(prints)
    label = np.arange(n)
    if not n:
        return label
    fp = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    in_group = np.arange(n) - np.repeat(starts, sizes)
    lane = (in_group % 64).astype(np.uint64)
    first = np.flatnonzero(lane == 0)  # the first row of each word
    word = np.cumsum(lane == 0) - 1
    planes = np.stack([np.bitwise_or.reduceat((fp >> np.uint64(b) & np.uint64(1)) << lane, first) for b in range(64)])
    taken = np.bitwise_or.reduceat(np.uint64(1) << lane, first)
    # each row meets the later lanes of its own word and all later words of its group
    last = np.repeat(word[starts + sizes - 1], sizes)
    meets = last - word + 1
    ends = np.cumsum(meets)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + words_at_once, "right")))
        rows = np.repeat(np.arange(at, to), meets[at:to])
        w = word[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(meets[at:to]) - meets[at:to], meets[at:to])
        later = np.where(w == word[rows], ~((np.uint64(2) << lane[rows]) - np.uint64(1)), ONES)
        later[(w == word[rows]) & (lane[rows] == 63)] = 0
        live = taken[w] & later
        counters = [np.zeros(len(rows), np.uint64) for _ in range(max(1, max_distance.bit_length()))]
        over = np.zeros(len(rows), np.uint64)
        for b in range(64):
            if b % 8 == 0:  # abandon words in which every fingerprint is too far
                live &= ~over_distance(counters, over, max_distance)
                keep = live != 0
                if not keep.all():
                    rows, w, live, over = rows[keep], w[keep], live[keep], over[keep]
                    counters = [c[keep] for c in counters]
                if not len(rows):
                    break
            carry = planes[b][w] ^ (np.uint64(0) - (fp[rows] >> np.uint64(b) & np.uint64(1)))
            for c in counters:
                c ^= carry
                carry &= ~c
            over |= carry
        live &= ~over_distance(counters, over, max_distance)
        entry, other = np.nonzero(np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        join_sets(label, rows[entry], first[w[entry]] + other)
        at = to
    return label


def fingerprint_links(prints: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints of ``prints`` (column fp) as all links would."""
    keys = ["tbl", "key"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df, tile in whole_tiles(batches, keys):
            fp = df["fp"].to_numpy()
            label = linked_sets(fp, tile, max_distance)
            linked = label != np.arange(len(fp))
            yield pd.DataFrame({"a": fp[linked], "b": fp[label[linked]]})

    return tiled(candidates(prints, max_distance), keys, F.col("fp"), scratch).mapInPandas(compare, "a long, b long")


# ---- results ----------------------------------------------------------------

def group_fingerprints(marks: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """(fp, lowest) for each distinct fingerprint of ``marks`` (id, fp): the smallest id of its group."""
    prints = scratch.save(marks.groupBy("fp").agg(F.min("id").alias("id")), "fingerprints")
    parts = connected_components(fingerprint_links(prints.select("fp"), max_distance, scratch), scratch)
    rooted = scratch.save(
        prints.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp")), "rooted"
    )
    lowest = rooted.groupBy("component").agg(F.min("id").alias("lowest"))
    return rooted.join(lowest, "component").select("fp", "lowest")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows give repeated results; rows with a NULL id take part, and a group
    of only such rows has a NULL ``component_id``. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = scratch.save(with_fingerprint(narrow, "text", shingle, "fp").select("id", "fp"), "marks")
    groups = group_fingerprints(marks, max_distance, scratch)
    return marks.join(groups, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("lowest").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Columns stay as they are. Where several rows share that id, or none has an id,
    one of them stays. The rows are numbered in a written copy, so the choice holds
    when tasks are repeated.
    """
    scratch = Scratch(docs.sparkSession, "simhash-filter")
    row = "_row" + "_" * max(map(len, docs.columns))  # longer than any column, so it can't clash
    numbered = scratch.save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    narrow = numbered.select(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(row)).alias("id"), F.col(text_col).alias("text"))
    marks = scratch.save(with_fingerprint(narrow, "text", shingle, "fp").select("id", "fp"), "marks")
    kept = group_fingerprints(marks, max_distance, scratch).select(F.col(f"lowest.{row}").alias(row)).distinct()
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
