"""Routing captured leads into the partner table or the funnel.

A lead row is routable when its capture time and company are set. Partner leads
are those whose company exactly equals a partner name; all others go to the
funnel (a NULL company goes nowhere). A row is new when its (lead_id, created_at)
pair is not yet stored; a NULL id never equals anything, so such rows are added
again on every run. Distinct whole rows are appended, so two versions of one pair
arriving together both enter, while a later correction of a stored pair does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import FUNNEL, LEAD_COLUMNS, LEADS

KEY = ["lead_id", "created_at"]


def partner_names(partners: DataFrame) -> DataFrame:
    return partners.where(F.col("company").isNotNull()).select("company").distinct()


def routable(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("created_at").isNotNull() & F.col("company").isNotNull()).select(*LEAD_COLUMNS)


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: equal for rows that agree in all ``columns``, NULLs included.

    Counting distinct rows by it keeps long texts out of the shuffle. Each value goes
    in with its length, so that no two different rows give the same string.
    """
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def distinct_leads(leads: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the distinct whole lead rows."""
    return leads.select(row_digest(LEAD_COLUMNS).alias("_row"), *columns).distinct().select(*columns)


def split_by_partner(leads: DataFrame, partners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(partner rows, non-partner rows) of the routable leads, by exact company name.

    The partner list is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold, so the skewed company column is never
    shuffled for this test.
    """
    names = partner_names(partners)
    rows = routable(leads)
    return (
        rows.join(names, "company", "left_semi").select(*LEAD_COLUMNS),
        rows.join(names, "company", "left_anti").select(*LEAD_COLUMNS),
    )


def unseen_distinct(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct ``rows`` whose (lead_id, created_at) pair the target does not hold.

    The anti join partitions by the pair, and the following de-duplication over all
    columns reuses that partitioning instead of shuffling the wide rows again.
    """
    return rows.join(_stored_keys(target), KEY, "left_anti").select(*LEAD_COLUMNS).distinct()


def _stored_keys(target: DataFrame) -> DataFrame:
    return target.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull()).select(*KEY).distinct()


def new_funnel_leads(leads: DataFrame, funnel: DataFrame, partners: DataFrame) -> DataFrame:
    _, other_rows = split_by_partner(leads, partners)
    return unseen_distinct(other_rows, funnel)


def route_partner_leads(leads: DataFrame, partner_leads: DataFrame, partners: DataFrame) -> DataFrame:
    """Prior partner_leads rows unchanged, plus the new partner leads."""
    partner_rows, _ = split_by_partner(leads, partners)
    return with_new_partner_leads(partner_leads, unseen_distinct(partner_rows, partner_leads))


def with_new_partner_leads(partner_leads: DataFrame, new: DataFrame) -> DataFrame:
    return partner_leads.select(*LEAD_COLUMNS).unionByName(new.select(*LEAD_COLUMNS)).to(LEADS)


def as_funnel_rows(leads: DataFrame) -> DataFrame:
    """Lead rows widened to the funnel layout with empty progress columns."""
    return leads.select(
        *[F.col(f.name) if f.name in LEAD_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name) for f in FUNNEL]
    )


def route_funnel_leads(leads: DataFrame, funnel: DataFrame, partners: DataFrame) -> DataFrame:
    """Prior funnel rows unchanged, plus new non-partner leads with NULL progress."""
    new = as_funnel_rows(new_funnel_leads(leads, funnel, partners))
    return funnel.to(FUNNEL).unionByName(new)


def new_leads_since_state(leads: DataFrame, partners: DataFrame, partner_leads: DataFrame, funnel: DataFrame) -> DataFrame:
    """The rows the next run will route, with their target table, in one pass over the leads."""
    names = partner_names(partners).withColumn("_partner", F.lit(True))
    target = F.when(F.col("_partner"), F.lit("partner_leads")).otherwise(F.lit("funnel"))
    rows = routable(leads).join(names, "company", "left").select(*LEAD_COLUMNS, target.alias("target"))
    stored = _stored_keys(partner_leads).withColumn("target", F.lit("partner_leads"))
    stored = stored.unionByName(_stored_keys(funnel).withColumn("target", F.lit("funnel")))
    return rows.join(stored, [*KEY, "target"], "left_anti").select(*LEAD_COLUMNS, "target").distinct()
