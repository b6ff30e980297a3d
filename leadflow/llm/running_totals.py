"""Running totals within groups of any size, with DataFrame operations only.

The rows of a group are put in the order of a random key. Since the keys are uniform,
cutting their range evenly gives slices of about equal size, as range partitioning
after sampling would: a group with a third of all rows gets a third of the slices.
Each slice is sorted and summed on its own, and a running total over the slices, of
which there are a few per partition, gives each one its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch, small_side

SLICES_PER_PARTITION = 3


def words(text):
    """Number of words, that is runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sliced(rows: DataFrame, group: str, key: str, scratch: Scratch) -> DataFrame:
    sizes = scratch.save(rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows")), "group-sizes")
    total = sizes.agg(F.sum("_rows")).first()[0] or 1
    wanted = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION
    count = F.greatest(F.lit(1), F.floor(F.col("_rows") * wanted / total))
    place = F.col(key) / float(2**64) + 0.5  # 0 to 1
    joined = rows.join(small_side(sizes), F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn("_slice", F.least(F.floor(place * count), count - 1)).drop("_rows", "_group")


def running_totals(rows: DataFrame, *, group: str, key: str, value: str, name: str, scratch: Scratch) -> DataFrame:
    """``rows``, a saved table, with ``name``: the sum of ``value`` over the rows before this one in its group.

    ``key`` is a uniform signed 64-bit hash that orders the rows; equal keys are ordered
    by value. NULL is a group like any other.
    """
    sliced = _sliced(rows, group, key, scratch)
    earlier = (Window.unboundedPreceding, -1)
    sums = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum(value).alias("_sum"))
    starts = sums.select("_group", "_at", F.sum("_sum").over(Window.partitionBy("_group").orderBy("_at").rowsBetween(*earlier)).alias("_start"))
    starts = small_side(scratch.save(starts, "slice-starts"))
    within = F.sum(value).over(Window.partitionBy(group, "_slice").orderBy(key, value).rowsBetween(*earlier))
    return (
        sliced.withColumn("_within", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(name, F.coalesce("_within", F.lit(0)) + F.coalesce("_start", F.lit(0)))
        .drop("_slice", "_within", "_group", "_at", "_start")
    )
