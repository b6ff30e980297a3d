"""Erasure requests: the personal data of people who ask is removed from every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .privacy import LEFT_OUT


def email_key(email: Column) -> Column:
    """``email`` without surrounding spaces and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def _requested(requests: DataFrame) -> DataFrame:
    return requests.select(email_key(F.col("email")).alias("_email")).where("_email is not null").distinct()


def affected_leads(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Distinct lead ids for which a row of any table holds a requested email."""
    people = [t.where("lead_id is not null").select("lead_id", email_key(F.col("email")).alias("_email")) for t in tables.values() if "email" in t.columns]
    return reduce(DataFrame.unionByName, people).join(_requested(requests), "_email", "left_semi").select("lead_id").distinct()


def _marked(table: DataFrame, affected: DataFrame, requests: DataFrame) -> DataFrame:
    """``table`` with ``_erase``: true where the lead is affected or, in rows without a lead_id, the email is requested."""
    keyed = table.where("lead_id is not null").join(affected.withColumn("_erase", F.lit(True)), "lead_id", "left")
    loose = table.where("lead_id is null")
    if "email" in table.columns:
        asked = _requested(requests).withColumn("_erase", F.lit(True))
        loose = loose.join(asked, email_key(F.col("email")) == F.col("_email"), "left").drop("_email")
    else:
        loose = loose.withColumn("_erase", F.lit(None).cast("boolean"))
    return keyed.unionByName(loose)


def without_personal_data(table: DataFrame, affected: DataFrame, requests: DataFrame) -> DataFrame:
    """``table`` with names, contacts and free texts of the affected rows set to NULL; all other cells and rows stay."""
    kept = [F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in LEFT_OUT else F.col(c) for c in table.columns]
    return _marked(table, affected, requests).select(*kept)


def erased_rows(tables: dict[str, DataFrame], affected: DataFrame, requests: DataFrame) -> DataFrame:
    """(table_name, lead_id, rows): the number of affected rows of each lead in each table, NULL being one lead."""
    found = []
    for name, table in tables.items():
        narrow = table.select(*[c for c in ("lead_id", "email") if c in table.columns])
        hits = _marked(narrow, affected, requests).where("_erase")
        found.append(hits.groupBy("lead_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "lead_id", "rows"))
    return reduce(DataFrame.unionByName, found)
