"""Numbering within a key cuts a hot key into slots and still equals row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.sequencing import number_within_key


def test_matches_row_number_with_hot_key(spark):
    rows = [("hot", i % 97, f"s{i % 5}") for i in range(3000)] + [(f"k{i}", i, "s") for i in range(200)] + [("hot", None, "s"), ("k1", None, None)]
    df = spark.createDataFrame(rows, "key string, t int, s string")
    order = [F.col("t").asc_nulls_last(), F.col("s").asc_nulls_last()]
    got = number_within_key(df, "key", F.floor(F.col("t") / 10), order, "seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    # rows equal in key and order are interchangeable; compare (key, seq) -> order values
    a = sorted((r["key"], r["seq"], str(r["t"]), str(r["s"])) for r in got.collect())
    b = sorted((r["key"], r["seq"], str(r["t"]), str(r["s"])) for r in want.collect())
    assert a == b
