"""Copies of the tables for analysts, with keys in place of ids and names."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYED = {"lead_id": "lead_key", "coordinator": "coordinator_key", "salesperson": "salesperson_key"}
LEFT_OUT = ("contact_name", "phone", "email", "description", "reason", *[f"stage{n}_reason" for n in (1, 2, 3, 4)])


def pseudonymised(table: DataFrame, secret: bytes) -> DataFrame:
    """``table`` without personal data; equal ids and names get equal keys under one secret.

    The keys are SHA-256 codes that can't be computed without the secret. It travels
    inside the function, so that it appears in no query plan, log or table.
    """

    @F.pandas_udf("string")
    def key(values: pd.Series) -> pd.Series:
        known = {v: hmac.digest(secret, v.encode("utf-8", "surrogatepass"), "sha256").hex() for v in values.dropna().unique()}
        return values.map(known)

    columns = [c for c in table.columns if c not in LEFT_OUT]
    return table.select(*[key(F.col(c)).alias(KEYED[c]) if c in KEYED else F.col(c) for c in columns])
