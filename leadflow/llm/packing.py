"""Packing documents of similar length into training batches.

Lengths are token counts, if a tokenizer has given them, or else words. Texts longer
than ``max_length`` are cut into pieces of that length. The counts
of all lengths, at most ``max_length`` numbers, go to the driver, where dynamic
programming finds the bucket lengths with the least padding. Within a bucket every
piece is padded to the bucket's length, and a batch holds as many pieces as its
budget allows. Running totals number the pieces of a bucket, however large it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .running_totals import running_totals, words


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, at most ``buckets`` of the given ascending lengths, that need the least padding."""
    lengths, n = np.asarray(lengths, np.float64), len(lengths)
    if not n:
        return []
    upto = np.r_[0.0, np.cumsum(counts, dtype=np.float64)]
    # padded words if the first j lengths fill k buckets; the lengths themselves add the same to every choice
    cost = np.r_[0.0, lengths * upto[1:]]
    cuts = []
    for _ in range(min(buckets, n) - 1):
        new, cut = cost.copy(), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            options = cost[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            cut[j] = options.argmin()
            new[j] = options[cut[j]]
        cuts.append(cut)
        cost = new
    ends, j = [n], n
    for cut in reversed(cuts):
        j = int(cut[j])
        if j:
            ends.append(j)
    return [int(lengths[e - 1]) for e in sorted(set(ends))]


def pack(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokens_col: str | None = None, max_length: int = 2048, buckets: int = 16, batch_words: int = 65_536) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``bucket_length`` and ``batch``.

    ``piece`` counts from 0 within the document and ``start`` is its first word, also
    from 0. A batch is named by (bucket_length, batch) and holds at most
    ``batch_words`` words, padding included. Null and empty texts give one row of
    length 0 without bucket and batch. Repeated rows are packed as often as they come;
    rows without an id too. Other columns are ignored.

    ``tokens_col`` names a column with the token count of each text. ``start`` and all
    lengths and limits then count these tokens instead of words, which texts without
    white space, such as Chinese or base64, need: they are a single word.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    size = F.coalesce(F.col(tokens_col).cast("long"), F.lit(0)) if tokens_col else words(F.col(text_col))
    sized = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"))
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / max_length) - 1)
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "id",
        "piece",
        (F.col("piece") * max_length).alias("start"),
        F.least(F.lit(max_length), F.col("size") - F.col("piece") * max_length).alias("length"),
        F.xxhash64("hash", "piece").alias("key"),
    )
    pieces = scratch.save(pieces, "pieces")
    histogram = sorted((r["length"], r["count"]) for r in pieces.where("length > 0").groupBy("length").count().collect())
    chosen = best_buckets(np.array([x for x, _ in histogram]), np.array([n for _, n in histogram]), buckets)
    bucket = F.array_min(F.filter(F.array(*[F.lit(b) for b in chosen]).cast("array<long>"), lambda b: b >= F.col("length")))
    placed = scratch.save(pieces.where("length > 0").withColumn("bucket_length", bucket).withColumn("one", F.lit(1).cast("long")), "placed")
    numbered = running_totals(placed, group="bucket_length", key="key", value="one", name="before", scratch=scratch)
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_words) / F.col("bucket_length")))
    columns = [F.col("id").alias(id_col), "piece", "start", "length"]
    packed = numbered.select(*columns, "bucket_length", F.floor(F.col("before") / per_batch).alias("batch"))
    empty = pieces.where("length = 0").select(*columns, F.lit(None).cast("long").alias("bucket_length"), F.lit(None).cast("long").alias("batch"))
    return packed.union(empty)
