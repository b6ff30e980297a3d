"""Exact duplicate texts by sorting the content.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Spark samples splitters and range-partitions the rows by the
start of the normalised text, its SHA-256 and the id, and sorts each partition, on
disk where memory is short. Equal texts are then neighbours; each text is compared in
full with the one before it. The id belongs to the sort key, so a text with very many
copies is spread over partitions; runs cut by a partition's edge are rejoined through
a table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.scratch import Scratch, small_side

PREFIX = 32  # characters of the text in the sort key; splitters pass the driver, so they must be short


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space, null becomes empty. Single spaces match nothing and stay."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _content_sorted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with _start, _sha and _norm, range-partitioned and sorted so that equal texts are neighbours."""
    norm = normalised(F.col(text_col))
    keyed = docs.withColumn("_start", F.substring(norm, 1, PREFIX)).withColumn("_sha", F.sha2(norm, 256))
    order = [F.col("_start"), F.col("_sha"), F.col(id_col).asc_nulls_last()]
    # the normalised text is made anew after the sort, so that each text is shuffled once
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_norm", norm)


def _with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with a flag per row: does its text differ from the text before it in the partition?"""
    last = None
    for batch in batches:
        if batch.num_rows:
            text = batch.column("_norm")
            new = np.ones(len(text), bool)
            new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or text[0].as_py() != last
            last = text[len(text) - 1].as_py()
            yield batch, new


def _measure_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and digests of a partition with the first id and the length of their run. Texts aren't held."""
    ids, shas, starts = [], [], []
    for batch, new in _with_starts(batches):
        ids.append(batch.column("_id"))
        shas.append(batch.column("_sha"))
        starts.append(new)
    if not starts:
        return
    lead = np.concatenate(starts)
    id_column = pa.chunked_array(ids)
    first = np.flatnonzero(lead)
    length = np.diff(np.r_[first, len(lead)])
    run = np.cumsum(lead) - 1
    table = pa.table(
        {
            "_id": id_column,
            "_sha": pa.chunked_array(shas),
            "_keep": id_column.take(pa.array(first[run])),
            "_n": length[run],
            "_lead": lead,
            "_part": np.full(len(lead), TaskContext.get().partitionId()),
            "_edge": (run == 0) | (run == run[-1]),
        }
    )
    yield from table.to_batches(max_chunksize=10_000)


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays, and ``keep_id`` is its id. Null
    texts count as empty. Where several rows share the smallest id, or no row of the
    group has an id (``keep_id`` is then NULL), exactly one of them stays. Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    narrow = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = narrow.schema["_id"].dataType.simpleString()
    shape = f"_id {id_type}, _sha string, _keep {id_type}, _n long, _lead boolean, _part long, _edge boolean"
    rows = scratch.save(_content_sorted(narrow, "_id", "_text").select("_id", "_sha", "_norm").mapInArrow(_measure_runs, shape), "rows")
    cut = rows.where("_edge and _lead").groupBy("_sha").agg(
        F.min("_keep").alias("_all_keep"), F.sum("_n").alias("_all_n"), F.min("_part").alias("_first_part")
    )
    joined = rows.join(small_side(scratch.save(cut, "cut-runs")), "_sha", "left")
    return joined.select(
        F.col("_id").alias(id_col),
        F.coalesce("_all_keep", "_keep").alias("keep_id"),
        F.coalesce("_all_n", "_n").alias("group_size"),
        (F.col("_lead") & (F.col("_part") == F.coalesce("_first_part", "_part"))).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_duplicates`.

    Columns and their values stay as they are, whatever their names.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup-filter")
    plain = [f"c{i}" for i in range(len(docs.columns))]  # own names can't clash with those of the input
    renamed = docs.toDF(*plain)
    own = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    out = T.StructType([*renamed.schema.fields, T.StructField("_sha", T.StringType()), T.StructField("_part", T.LongType()), T.StructField("_run", T.LongType())])
    shape = to_arrow_schema(out)

    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs = TaskContext.get().partitionId(), 0
        for batch, new in _with_starts(batches):
            lead = batch.filter(pa.array(new))
            if n := lead.num_rows:
                extra = {"_part": pa.array(np.full(n, part)), "_run": pa.array(np.arange(runs, runs + n))}
                runs += n
                yield pa.RecordBatch.from_arrays([extra[f.name] if f.name in extra else lead.column(f.name).cast(f.type) for f in shape], schema=shape)

    rows = _content_sorted(renamed, own[id_col], own[text_col]).drop("_start")
    leads = scratch.save(rows.mapInArrow(first_rows, out), "leads")
    edges = leads.groupBy("_part").agg(F.array(F.min_by("_sha", "_run"), F.max_by("_sha", "_run")).alias("ends"))
    cut = edges.select("_part", F.explode(F.array_distinct("ends")).alias("_sha")).groupBy("_sha").agg(F.min("_part").alias("_first_part"), F.count(F.lit(1)).alias("parts"))
    cut = small_side(scratch.save(cut.where("parts > 1").drop("parts"), "cut-runs"))
    kept = leads.join(cut, "_sha", "left").where("_part = coalesce(_first_part, _part)")
    return kept.select(*[F.col(p).alias(c) for p, c in zip(plain, docs.columns)])
