"""Comparing the rows of groups with each other when a group may hold a large share of all rows.

A group above ``TILE`` rows is cut in blocks by hash, and each pair of blocks is one
unit of work, a tile. So no key can fill a task, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch, small_side

TILE = 512
ROWS_AT_ONCE = 100_000


def tiled(rows: DataFrame, keys: Sequence[str], item: Column, scratch: Scratch, tile: int | None = None) -> DataFrame:
    """``rows`` with ``own``, ``i`` and ``j``, sorted by tile: (keys, i, j).

    ``own``, a row's block, is i or j; two rows of a group share the tile of their
    blocks, and those of one block meet in each tile of it. Rows alone in their group
    are left out. A group of n rows is sent out n / ``tile`` times, so larger tiles
    shuffle less and take more memory.
    """
    tile = tile or TILE
    sizes = scratch.save(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "group-sizes")
    large = small_side(scratch.save(sizes.where(F.col("n") > tile), "large-groups"))
    met = rows.join(sizes.select(*keys), list(keys), "left_semi").join(large, list(keys), "left")
    return (
        met.withColumn("blocks", F.coalesce(F.ceil(F.col("n") / tile), F.lit(1)).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .drop("n", "blocks", "other")
        .repartition(*keys, "i", "j")
        .sortWithinPartitions(*keys, "i", "j")
    )


def whole_tiles(batches: Iterator[pd.DataFrame], keys: Sequence[str], rows: int = ROWS_AT_ONCE) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup the batches of sorted rows so that no tile is cut, with a tile number for each row."""

    def numbered(df: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(df), bool)
        for k in (*keys, "i", "j"):
            values = df[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.cumsum(new)

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            df = pd.concat(held, ignore_index=True)
            tile = numbered(df)
            cut = int(np.searchsorted(tile, tile[-1]))
            held = [df.iloc[cut:]]
            if cut:
                yield df.iloc[:cut], tile[:cut]
    if sum(map(len, held)):
        df = pd.concat(held, ignore_index=True)
        yield df, numbered(df)


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of a[k] and b[k]; label[x] is a smaller member of x's set, or x at its root."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label[:] = up
