"""Document lengths from flat token files.

A flat token file is a plain sequence of token numbers of fixed width, in which an
end-of-document number closes every document. It has no index. Files are cut in
blocks, and each block is searched for the separator as one array. Running totals over
the blocks, one row each, then tell every block where its first document began and
which number it has, so a document may cross any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

BLOCK_BYTES = 16 << 20
# names that Spark's file systems have for stores, and those that the file library knows
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def library_address(path: str) -> str:
    """The address under which the file library finds a file that Spark lists as ``path``."""
    scheme, mark, rest = path.partition("://")
    if not mark:
        return quote(path, safe=":/@")
    store, slash, name = rest.partition("/")
    if scheme in ("wasb", "wasbs"):
        store = store.replace(".blob.", ".dfs.")
    return f"{SCHEMES.get(scheme, scheme)}://{store}{slash}{quote(name, safe='/')}"


def token_blocks(spark: SparkSession, path: str, *, token_bytes: int = 2, pattern: str = "*", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, block, first, tokens, last_block): the blocks of all files under ``path``, from their lengths alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(path)
    tokens, per_block = F.floor(F.col("length") / token_bytes), max(1, block_bytes // token_bytes)
    blocks = files.select(F.col("path").alias("file"), tokens.alias("all")).where("all > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / per_block)))
    )
    first = F.col("block") * per_block
    return blocks.select("file", "block", first.alias("first"), F.least(F.lit(per_block), F.col("all") - first).alias("tokens"), (first + per_block >= F.col("all")).alias("last_block"))


def _search(token_bytes: int, separator: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                system, place = fs.FileSystem.from_uri(library_address(row.file))
                with system.open_input_file(place) as f:
                    data = f.read_at(row.tokens * token_bytes, row.first * token_bytes)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == separator) + row.first
                yield pd.DataFrame({"file": [row.file], "block": row.block, "end": row.first + row.tokens, "last_block": row.last_block, "ends": [ends]})

    return search


def document_lengths(blocks: DataFrame, *, separator: int, token_bytes: int = 2) -> DataFrame:
    """(file, document, start, tokens, closed): one row per document of the files in ``blocks``.

    ``document`` counts from 0 within its file, ``start`` is its first token, and
    ``tokens`` leaves the separator out; two separators in a row enclose a document of
    length 0. Tokens after the last separator are a document that isn't ``closed``.
    Bytes that don't fill a token at the end of a file are left out. Files without
    tokens have no documents.
    """
    scratch = Scratch(blocks.sparkSession, "token-files")
    shape = "file string, block long, end long, last_block boolean, ends array<long>"
    found = scratch.save(blocks.repartition("file", "block").mapInPandas(_search(token_bytes, separator), shape), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    begun = summary.select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open")
    )
    stitched = found.join(begun, ["file", "block"])
    # the end of the file closes what is still open there
    rest = F.col("last_block") & (F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1) + 1, F.col("open")) < F.col("end"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    ends = F.concat("ends", F.when(rest, F.array("end")).otherwise(F.array().cast("array<long>")))
    each = stitched.select("file", "documents", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("stop"))).alias("at", "d"))
    return each.where("d.stop is not null").select(
        "file", (F.col("documents") + F.col("at")).alias("document"), "d.start", (F.col("d.stop") - F.col("d.start")).alias("tokens"), (F.col("at") < F.col("n")).alias("closed")
    )
