"""Small hand-made inputs for scenario tests. Companies, people and answers are
made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from leadflow.sources.schemas import FUNNEL, HOLIDAYS, LATEST, LEAD_COLUMNS, LEADS, PARTNERS, RESPONSES, STAGE2_RESPONSES
from leadflow.sources.tables import FunnelInputs, FunnelState

CAPTURE = datetime(2024, 1, 5, 10, 30, 45)  # a Friday
HOLIDAY_DATES = [date(2024, 1, 1), date(2024, 1, 15)]
PARTNER = "Partner Co"


def lead(**kw):
    row = {c: f"{c}-x" for c in LEAD_COLUMNS}
    row.update(lead_id="L1", created_at=CAPTURE, company="Acme Ltd", lead_type="NBD-IN")
    row.update(kw)
    return tuple(row[c] for c in LEAD_COLUMNS)


def leads_df(spark, *rows):
    return spark.createDataFrame(list(rows), LEADS)


def responses_df(spark, *rows):
    """rows of (lead_id, step, responded_at, status, reason)."""
    return spark.createDataFrame(list(rows), RESPONSES)


def stage2_df(spark, *rows):
    """rows of (lead_id, responded_at, status, reason)."""
    return spark.createDataFrame(list(rows), STAGE2_RESPONSES)


def holidays_df(spark, dates=None):
    return spark.createDataFrame([(d,) for d in (HOLIDAY_DATES if dates is None else dates)], HOLIDAYS)


def partners_df(spark, names=(PARTNER,)):
    return spark.createDataFrame([(n,) for n in names], PARTNERS)


def inputs(spark, leads, responses=(), stage2=(), holidays=None, partners=(PARTNER,)):
    return FunnelInputs(
        leads=leads_df(spark, *leads),
        responses=responses_df(spark, *responses),
        stage2_responses=stage2_df(spark, *stage2),
        holidays=holidays_df(spark, holidays),
        partners=partners_df(spark, partners),
    )


def empty_state(spark):
    return FunnelState.empty(spark)


def materialize(df):
    """Detach a small result from its plan, so chained runs keep short plans."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def funnel_rows(spark, *rows):
    """Funnel rows given as dicts over the 35 columns (missing ones NULL)."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in FUNNEL) for r in rows], FUNNEL)


def latest_df(spark, *rows):
    return spark.createDataFrame(list(rows), LATEST)
