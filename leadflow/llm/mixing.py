"""Mixing text sources to target weights.

The target of a source is its weighted share of all words, but at most
``max_epochs`` times its own size; what is cut off is shared again by weight among
the others. Each document gets a random key by hashing. In key order within its
source, running totals of words place every document, and the source is cut at
exactly its target: whole epochs first, then documents up to the cut, the one at the
cut in part. The same input always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch, small_side
from .running_totals import running_totals, words

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def _weighted(sources: DataFrame, weights: Sequence[float], scratch: Scratch) -> DataFrame:
    """Each source with its weight; weights repeat along the sources by code point, NULL last."""
    order = F.col("source").asc_nulls_last()
    parts = scratch.save(sources.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "source-parts")
    counts = parts.groupBy(F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_of", before.alias("_before"))  # one row per partition
    place = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1 + F.col("_before")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = parts.join(starts, F.col("_part") == F.col("_of"))
    return ranked.select("source", "source_size", F.get(cycle, F.pmod(place, F.lit(len(weights))).cast("int")).alias("weight"))


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int, scratch: Scratch) -> DataFrame:
    """``sources`` (source, source_size) with ``target``; the targets add up to all words."""
    table = scratch.save(_weighted(sources, weights, scratch), "weighted-sources")
    cap = F.col("source_size") * max_epochs
    level, full = None, None  # words per unit of weight; number of sources at their cap
    while True:
        at_cap = F.lit(False) if level is None else cap <= F.col("weight") * level
        capped, left, weight, size = table.agg(
            F.count_if(at_cap),
            F.sum("source_size") - F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0)),
            F.sum(F.when(~at_cap, F.col("weight"))),
            F.sum("source_size"),
        ).first()
        if capped == full or not weight:
            break
        level, full = left / weight, capped
    return table.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level or 0))).alias("target"))


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], max_epochs: int, scratch: Scratch) -> DataFrame:
    """One narrow row per document: id, key, size, source, source_size, target, whole epochs and words beyond them."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words(text).alias("size"), _key(id_col, text_col).alias("key"))
    rows = scratch.save(rows, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = small_side(scratch.save(source_targets(sources, weights, max_epochs, scratch), "targets").withColumnRenamed("source", "_source"))
    placed = running_totals(rows, group="source", key="key", value="size", name="before", scratch=scratch)
    budget = F.round("target").cast("long")
    size = F.greatest(F.col("source_size"), F.lit(1))
    return (
        placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", F.floor(budget / size))
        .withColumn("beyond", F.least(F.col("size"), F.greatest(F.lit(0), budget - F.col("epochs") * size - F.col("before"))))
        .drop("_source")
    )


def _key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def mix_sources(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``taken``.

    Sizes are words. ``taken`` counts the words that the mix takes from the document,
    repeats included: at most ``max_epochs`` times its size. Per source, ``taken`` adds
    up to the rounded target. A NULL source is a source; null and empty texts have size
    0 and give nothing. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    plan = _plan(docs, id_col, text_col, source_col, weights, max_epochs, scratch)
    taken = F.col("epochs") * F.col("size") + F.col("beyond")
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to its word number ``count``, white space as it is."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), F.lit(1), count), "")


def mixed_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated for each epoch, with the columns of ``docs``.

    The document at a source's cut ends with its last word taken. Documents without
    words come once for each whole epoch. Identical rows at the cut share its words
    evenly. Each source's cut is one row, so texts aren't shuffled.
    """
    scratch = Scratch(docs.sparkSession, "mixing-filter")
    plan = scratch.save(_plan(docs, id_col, text_col, source_col, weights, max_epochs, scratch), "plan")
    ends = plan.groupBy(F.col("source").alias("_source")).agg(F.first("epochs").alias("_epochs"), F.max(F.when(F.col("beyond") > 0, F.col("key"))).alias("_cut"))
    ends = small_side(scratch.save(ends, "cut-keys"))
    at_cut = plan.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("key") == F.col("_cut")))
    parts = at_cut.groupBy(F.col("source").alias("_of")).agg(F.floor(F.sum("beyond") / F.count(F.lit(1))).alias("_part"))
    cuts = scratch.save(ends.join(parts, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"), "cuts")
    # names longer than any column can't clash with those of the input
    mark = "_" * (1 + max(map(len, docs.columns)))
    cuts = small_side(cuts.toDF(*[mark + c for c in cuts.columns]))
    source, epochs, cut, part = (F.col(mark + c) for c in ("_source", "_epochs", "_cut", "_part"))
    key, size = F.col(mark + "key"), words(F.col(text_col))
    last = F.when(key < cut, True).when(key == cut, part > 0).otherwise(False)
    epoch = F.col(mark + "epoch")
    # only the row at the cut, in its last epoch, has its text shortened
    text = F.when((key == cut) & (epoch > epochs) & (part < size), first_words(F.col(text_col), part.cast("int"))).otherwise(F.col(text_col))
    copies = (epochs + last.cast("long")).cast("int")
    return (
        docs.withColumn(mark + "key", _key(id_col, text_col))
        .join(cuts, F.col(source_col).eqNullSafe(source))
        .where(copies > 0)
        .withColumn(mark + "epoch", F.explode(F.sequence(F.lit(1), copies)))
        .select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
    )
