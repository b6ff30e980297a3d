"""Near-duplicate vectors by cosine, compared in tiles along principal components.

Vectors are scaled to length 1 and turned so that the leading coordinates carry most
of their spread. Two vectors with cosine t or more are at most sqrt(2 - 2t) apart, in
each coordinate too. So a grid over the first two coordinates, with cells of that
width, holds all partners of a vector in its own cell and the eight around it. Within
a tile the products of the leading coordinates are summed first. What the rest can
still add is at most the product of the remaining lengths; pairs that can't reach the
threshold with it are dropped before the other coordinates.

Equal vectors are compared once and counted as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.scratch import Scratch
from .tiles import join_sets, tiled, whole_tiles

LEADING = 16  # coordinates summed before the bound is checked
TILE = 4096  # vectors per block of a dense cell
AT_ONCE = 512  # vectors compared with a block at a time: at most AT_ONCE x TILE products in memory
SLACK = 1e-9  # rounding of turned coordinates; closer calls are decided by the vectors themselves
# Half of the eight neighbouring cells, so that two cells meet once.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _principal(points: DataFrame) -> dict[int, np.ndarray]:
    """For the most frequent vector size, the axes by falling spread. Other sizes are compared unturned."""
    common = points.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return {}
    size = common["size"]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = unit(np.stack(batch["vector"]).astype(float))
                total += x.T @ x
        yield pd.DataFrame({"at": np.arange(size * size), "value": total.ravel()})

    sums = points.where(F.col("size") == size).select("vector").mapInPandas(products, "at int, value double")
    table = sums.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")  # size x size numbers
    return {size: np.linalg.eigh(table["value"].to_numpy().reshape(size, size))[1][:, ::-1]}


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b``, unit vectors with their main coordinates first, with cosine ``threshold`` or more."""
    need = threshold - SLACK
    total = a[:, :LEADING] @ b[:, :LEADING].T
    able = total + np.outer(np.linalg.norm(a[:, LEADING:], axis=1), np.linalg.norm(b[:, LEADING:], axis=1)) >= need
    i, j = np.nonzero(able)
    if len(i) > able.size / 16:  # among near copies most pairs go on, and whole products are faster
        return np.nonzero(total + a[:, LEADING:] @ b[:, LEADING:].T >= need)
    close = total[i, j] + np.einsum("ij,ij->i", a[i, LEADING:], b[j, LEADING:]) >= need
    return i[close], j[close]


def _links(points: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """(point, links, root) per tile: how many vectors a point is linked with there, and a point of its set."""
    axes = points.sparkSession.sparkContext.broadcast(_principal(points))
    width = float(np.sqrt(2 - 2 * threshold)) + SLACK

    def turned(vectors: pd.Series) -> np.ndarray:
        x = unit(np.stack(vectors).astype(float))
        turn = axes.value.get(x.shape[1])
        return x if turn is None else x @ turn

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("size"):
                x = np.floor(turned(same["vector"])[:, :2] / width).astype(int)
                yield same.assign(x=x[:, 0], y=x[:, -1])

    fields = {f.name: f.dataType.simpleString() for f in points.schema}
    cells = points.mapInPandas(place, ", ".join(f"{k} {v}" for k, v in fields.items()) + ", x int, y int")
    offers = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), *NEIGHBOURS)]
    offered = (
        cells.withColumn("to", F.explode(F.array(*offers)))
        .withColumn("home", (F.col("to.dx") == 0) & (F.col("to.dy") == 0))
        .withColumns({"x": F.col("x") + F.col("to.dx"), "y": F.col("y") + F.col("to.dy")})
        .drop("to")
    )
    keys = ["label", "size", "x", "y"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df, tile in whole_tiles(batches, keys, rows=20_000):
            ends = np.r_[np.flatnonzero(np.diff(tile)) + 1, len(df)]
            for start, end in zip(np.r_[0, ends[:-1]], ends):
                yield tile_links(df.iloc[start:end])

    def tile_links(df: pd.DataFrame) -> pd.DataFrame:
        x, home, own = turned(df["vector"]), df["home"].to_numpy(), df["own"].to_numpy()
        i, j = df["i"].iat[0], df["j"].iat[0]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        parts = [left[at : at + AT_ONCE] for at in range(0, len(left), AT_ONCE)]
        found = [(part[a], right[b]) for part in parts for a, b in [close_pairs(x[part], x[right], threshold)]]
        a, b = (np.concatenate([np.zeros(0, int), *side]) for side in zip(*found)) if found else (np.zeros(0, int),) * 2
        once = (home[a] | home[b]) & ((a < b) | (i != j))
        a, b = a[once], b[once]
        near = np.abs(np.einsum("ij,ij->i", x[a], x[b]) - threshold) <= SLACK
        if near.any():
            plain = np.stack(df["vector"]).astype(float)
            p, q = plain[a[near]], plain[b[near]]
            cosine = np.einsum("ij,ij->i", p, q) / (np.linalg.norm(p, axis=1) * np.linalg.norm(q, axis=1))
            near[near] = cosine < threshold
            a, b = a[~near], b[~near]
        label, copies = np.arange(len(df)), df["copies"].to_numpy()
        join_sets(label, a, b)
        links = np.bincount(a, copies[b], len(df)) + np.bincount(b, copies[a], len(df))
        some, point = links > 0, df["point"].to_numpy()
        return pd.DataFrame({"point": point[some], "links": links[some].astype(int), "root": point[label[some]]})

    return tiled(offered, keys, F.col("point"), scratch, TILE).mapInPandas(compare, "point long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, *, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", threshold: float = 0.98) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if they have the same label, the same size and a cosine of at
    least ``threshold``. ``n_links`` counts the other vectors linked directly, equal
    ones included; ``component_id`` is the smallest id reachable over links. Vectors
    with a NULL label, and those that are NULL, empty, zero or hold NULL or non-finite
    numbers, are linked with nothing and stay. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-dedup")
    vector = F.col("vector")
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))  # NaN counts as above infinity
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumns({"h1": F.xxhash64("label", "vector"), "h2": F.xxhash64(F.lit(1), "vector", "label")})
    distinct = rows.where("usable").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    points = scratch.save(distinct.withColumn("point", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "points")
    links = scratch.save(_links(points.select("point", "label", "size", "copies", "vector"), threshold, scratch), "links")
    parts = connected_components(links.select("point", "root"), scratch)
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    placed = (
        points.select("h1", "h2", "point", "id", "copies")
        .join(counts, "point", "left")
        .join(parts.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    placed = scratch.save(placed, "placed")
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    found = placed.join(lowest, "component").select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where("not usable").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = rows.where("usable").select("id", "h1", "h2").join(found, ["h1", "h2"]).select(F.col("id").alias(id_col), "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
