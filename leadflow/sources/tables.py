"""Reading the inputs with their declared schemas, and writing table versions.

Parquet has no in-place row changes, so every job returns the next version of a
table as a DataFrame, and a writer puts it into a fresh location. Writing over a
path that the same plan still reads would destroy the input, so it is refused.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a parquet table with its declared schema (no inference, no extra columns)."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class FunnelInputs:
    """The logs and reference tables a run reads; none of them is ever written."""

    leads: DataFrame
    responses: DataFrame
    stage2_responses: DataFrame
    holidays: DataFrame
    partners: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FunnelInputs":
        return cls(
            **{n: load_table(spark, folder, n) for n in ("leads", "responses", "stage2_responses", "holidays", "partners")}
        )

    def with_(self, **changes) -> "FunnelInputs":
        return replace(self, **changes)


@dataclass(frozen=True)
class FunnelState:
    """The saved state one run hands to the next."""

    funnel: DataFrame
    latest_responses: DataFrame
    partner_leads: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FunnelState":
        return cls(**{n: load_table(spark, folder, n) for n in ("funnel", "latest_responses", "partner_leads")})

    @classmethod
    def empty(cls, spark: SparkSession) -> "FunnelState":
        return cls(**{n: empty_table(spark, n) for n in ("funnel", "latest_responses", "partner_leads")})


def _normal_path(path: str) -> str:
    """Comparable form of a path: local paths without the file scheme, others as URIs."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(unquote(parsed.path)).rstrip("/")
    return path.rstrip("/")


def input_paths(df: DataFrame) -> set[str]:
    """Files a DataFrame's plan reads (best effort; empty for in-memory frames)."""
    try:
        return {_normal_path(p) for p in df.inputFiles()}
    except Exception:
        return set()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table version to its own location.

    ``mode="overwrite"`` replaces a table as a whole; it is refused when the plan
    reads that same location.
    """
    target = _normal_path(path)
    if mode == "overwrite" and any(p == target or p.startswith(target + "/") for p in input_paths(df)):
        raise ValueError(f"refusing to overwrite {target}: the plan reads it")
    df.write.mode(mode).parquet(target)
