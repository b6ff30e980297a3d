"""Intermediate tables of one job, written to the session's shared folder.

A written table cuts lineage: when an executor is lost, later stages read the
files again instead of repeating everything before them. It also has a known size,
so that small tables can be broadcast after a check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

MAX_BROADCAST_ROWS = 200_000  # narrow rows of a few numbers or short strings: tens of MB at most


class Scratch:
    """A fresh folder of intermediate tables; only tables written through it can be dropped."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table of this job that nothing reads any more."""
        if name in self._made:
            self._made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if its row count is within the bound.

    Beyond it the table is returned as it is, and joins with it shuffle both sides.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
