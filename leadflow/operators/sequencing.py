"""Numbering rows within a key when one key may hold a large share of the data.

A plain ``row_number().over(Window.partitionBy(key))`` sorts every row of a key
inside a single task. Here each key's rows are cut into slots along their order, for
instance one per hour. The rows of a slot are numbered on their own, and a running
total over the slots' row counts gives each slot its first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_key(df: DataFrame, key: str, slot: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` (non-NULL) following ``slot``, NULL last, and then ``order``."""
    slotted = df.withColumn("_slot", slot)
    counts = slotted.groupBy(F.col(key).alias("_key"), F.col("_slot").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_key").orderBy(F.col("_of").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_key", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_slot").orderBy(*order))
    return (
        slotted.withColumn("_within", within)
        .join(starts, (F.col(key) == F.col("_key")) & F.col("_slot").eqNullSafe(F.col("_of")))
        .withColumn(out, F.col("_before") + F.col("_within"))
        .select(*df.columns, out)
    )
