"""The working-day calendar behind every due time.

A working day is neither a weekend day nor a listed holiday. A due time is the
n-th working day strictly after an anchor's date, looked for within a horizon of
calendar days, at the anchor's hour and minute.

Rather than expanding candidate days for every lead row, the calendar work runs
on the distinct anchor *dates*: their number is bounded by the calendar (one row
per day), not by the data, so the lookup stays small at any scale and is joined
back with a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig


def holiday_dates(holidays: DataFrame, distinct: bool = True) -> DataFrame:
    """Non-NULL holiday dates; repeated or NULL rows change nothing.

    De-duplicated, it has at most one row per calendar day, so it is always safe to
    broadcast. Anti joins do not need the de-duplication (and its shuffle).
    """
    dates = holidays.where(F.col("holiday").isNotNull()).select("holiday")
    return dates.distinct() if distinct else dates


def is_working_day(day: Column, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Weekday test only; holidays are removed by an anti join."""
    return ~F.dayofweek(day).isin(*cfg.weekend_days)


def working_calendar(days: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(day, is_working) for every row of ``days`` (a frame with a ``day`` date column)."""
    hol = F.broadcast(holiday_dates(holidays).withColumn("_holiday", F.lit(True)))
    return (
        days.join(hol, days["day"] == hol["holiday"], "left")
        .select("day", (is_working_day(F.col("day"), cfg) & F.col("_holiday").isNull()).alias("is_working"))
    )


def next_working_days(
    anchor_dates: DataFrame,
    holidays: DataFrame,
    horizon_days: int,
    keep: int,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """For each distinct ``anchor_date``, the first ``keep`` working days after it.

    Returns (anchor_date, days) where ``days`` is the ascending array of the first
    ``keep`` working days d with anchor_date < d <= anchor_date + horizon_days.
    Anchor dates without any working day in the horizon are absent.
    """
    anchors = anchor_dates.where(F.col("anchor_date").isNotNull()).select("anchor_date").distinct()
    cand = anchors.select(
        "anchor_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("offset"),
    ).withColumn("day", F.date_add("anchor_date", F.col("offset")))
    cand = cand.where(is_working_day(F.col("day"), cfg))
    hol = F.broadcast(holiday_dates(holidays))
    cand = cand.join(hol, cand["day"] == hol["holiday"], "left_anti")
    # At most horizon_days rows per anchor date reach the collect, so the array is bounded.
    return cand.groupBy("anchor_date").agg(
        F.slice(F.array_sort(F.collect_list("day")), 1, keep).alias("days")
    )


def nth_within(days: Column, anchor_date: Column, n: int, horizon_days: int) -> Column:
    """The n-th element of a ``next_working_days`` array, if it lies within the horizon."""
    d = F.get(days, n - 1)
    return F.when(F.date_diff(d, anchor_date) <= horizon_days, d)


def working_day_lookup(anchor_dates: DataFrame, holidays: DataFrame, ns=(1, 5), cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(anchor_date, n, due_date): the n-th working day after each anchor date.

    The horizon is the planning horizon of the stage rule that uses ``n`` (30 days
    for the first working day, 60 for the fifth); ``due_date`` is NULL if none.
    """
    horizon = {r.n: r.horizon_days for r in cfg.plan_rules}
    max_h = max(horizon[n] for n in ns)
    anchors = anchor_dates.where(F.col("anchor_date").isNotNull()).select("anchor_date").distinct()
    look = next_working_days(anchors, holidays, max_h, max(ns), cfg)
    out = anchors.join(look, "anchor_date", "left")
    per_n = F.array(
        *[
            F.struct(F.lit(n).alias("n"), nth_within(F.col("days"), F.col("anchor_date"), n, horizon[n]).alias("due_date"))
            for n in ns
        ]
    )
    return out.select("anchor_date", F.inline(per_n))
