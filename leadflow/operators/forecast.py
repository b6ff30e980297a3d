"""How long leads take to reach a stage, and how many will reach the last one soon.

Leads that are still waiting count for as long as they have waited (the Kaplan-Meier
estimate), so recent months don't make the chances look smaller than they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, TRACK_STAGES, FunnelConfig
from ..functions.tracks import actual, track

DAY = 86_400_000_000  # microseconds


def _days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, at least 0."""
    return F.greatest(F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(DAY)), F.lit(0)).cast("long")


def _followed(funnel: DataFrame, as_of: dt.datetime, cfg: FunnelConfig) -> DataFrame:
    known = F.col("lead_id").isNotNull() & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
    return funnel.where(known).withColumn("track", track(cfg)).where(F.col("track").isNotNull())


def stage_reach_curve(funnel: DataFrame, as_of: dt.datetime, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Chance that a lead has reached a stage by a day after capture, per track, stage and day with arrivals.

    ``at_risk`` counts the rows that hadn't reached the stage before that day and were
    watched at least as long; ``reached`` those that did on it. The rows are first counted
    per day, so the running totals run over days, however many leads there are.
    """
    now = F.lit(as_of).cast("timestamp_ntz")

    def watched(name: str, n: int) -> Column:
        done = F.coalesce(actual(n) < now, F.lit(False))
        end = F.when(done, actual(n)).otherwise(now)
        return F.when(F.col("track") == name, F.struct(F.lit(n).alias("stage"), _days(F.col("created_at"), end).alias("day"), done.alias("done")))

    each = F.array_compact(F.array(*[watched(name, n) for name, stages in TRACK_STAGES.items() for n in stages]))
    rows = _followed(funnel, as_of, cfg).select("track", F.inline(each))
    daily = rows.groupBy("track", "stage", "day").agg(F.count(F.lit(1)).alias("rows"), F.count_if("done").alias("reached"))
    by_day = Window.partitionBy("track", "stage").orderBy("day")
    left = F.sum("rows").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    listed = daily.withColumn("at_risk", left).where("reached > 0")
    stay = F.product(1 - F.col("reached") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return listed.select("track", "stage", "day", "at_risk", "reached", (1 - stay).alias("chance"))


def completion_forecast(funnel: DataFrame, responses: DataFrame, as_of: dt.datetime, days: int = 30, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per salesperson: leads waiting for stage 4, how many are expected to reach it within ``days``, and how many did."""
    now, end = (F.lit(t).cast("timestamp_ntz") for t in (as_of, as_of + dt.timedelta(days=days)))
    waiting = _followed(funnel, as_of, cfg).where(actual(4).isNull() | (actual(4) >= now))
    waiting = waiting.select("lead_id", "salesperson", "track", _days(F.col("created_at"), now).alias("waited"))

    # the curve with its last chance carried on, as one list per track
    curve = stage_reach_curve(funnel, as_of, cfg).where("stage = 4").groupBy("track").agg(F.array_sort(F.collect_list(F.struct("day", "chance"))).alias("curve"))
    each_wait = waiting.select("track", "waited").distinct().join(F.broadcast(curve), "track", "left")  # a row per track and day waited

    def chance(day: Column) -> Column:
        return F.coalesce(F.array_max(F.filter("curve", lambda c: c["day"] <= day))["chance"], F.lit(0.0))

    before, later = chance(F.col("waited")), chance(F.col("waited") + days)
    rates = each_wait.select("track", "waited", F.when(before < 1, (later - before) / (1 - before)).otherwise(0.0).alias("rate"))
    done = responses.where((F.col("step") == "LC4") & (F.col("responded_at") >= now) & (F.col("responded_at") < end))
    done = done.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn("done", F.lit(True))
    joined = waiting.join(F.broadcast(rates), ["track", "waited"]).join(done, "lead_id", "left")
    return joined.groupBy("salesperson").agg(
        F.count(F.lit(1)).alias("waiting"), F.sum("rate").alias("expected"), F.count("done").alias("completed")
    )
