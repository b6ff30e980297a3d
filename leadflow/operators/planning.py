"""Due times of the four stages on the working-day calendar.

Stage rules (anchor, n-th working day, horizon in calendar days):

* stage 1: FULL rows, capture time, 1st day, 30 days;
* stage 2: FULL rows whose stage-1 status is exactly 'Qualified', stage-1 answer, 1st, 30;
* stage 3: the stage-2 answer when the lead type is set and not SHORT, else the capture
  time; 5th day, 60; written for SHORT rows, and for other typed rows whose stage-2
  status is set and not 'Lost';
* stage 4: the capture time on ENTRY, else the stage-3 answer; 1st day, 30; written
  for ENTRY rows without a stage-3 status, and FULL or SHORT rows qualified at stage 3.

Only NULL planned cells are written; NULL-id rows are never planned. Rows that
share a lead_id pool their candidate days: stages 1 and 2 take the earliest day
over the id's eligible rows, stage 3 the fifth smallest of all candidate days of
the id's unplanned rows (repeats counted), stage 4 the earliest day per
(id, lead type). Stage 3 writes its single result to all unplanned rows of the
id, and fails the job if the id has several results; stage 4 fails when days
come from two lead types of one id.

Execution: the calendar work runs on distinct anchor dates (see ``workdays``),
candidate days are pooled with map-side combining aggregates keyed by id, and the
small per-id results are joined back, so the wide funnel rows are shuffled at most
once (by lead_id) and never expanded per candidate day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, LOST, QUALIFIED, FunnelConfig
from ..functions.timeutil import at_hour_minute
from ..functions.tracks import actual, is_entry, is_full, is_short, planned, status
from ..functions.workdays import next_working_days
from ..sources.schemas import FUNNEL, FUNNEL_COLUMNS


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def stage_anchor(stage: int, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    if stage == 1:
        return F.col("created_at")
    if stage == 2:
        return actual(1)
    if stage == 3:
        # A NULL lead type fails the "not SHORT" test and falls back to the capture time.
        return F.when(~is_short(cfg), actual(2)).otherwise(F.col("created_at"))
    return F.when(is_entry(cfg), F.col("created_at")).otherwise(actual(3))


def pools(stage: int, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Rows whose candidate days enter the stage's pool (all with a NULL planned cell)."""
    unplanned = planned(stage).isNull()
    if stage == 1:
        return _true(is_full(cfg)) & unplanned
    if stage == 2:
        return _true(is_full(cfg) & (status(1) == F.lit(QUALIFIED))) & unplanned
    return unplanned


def stage3_qualifies(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Rows of stage 3 that produce a result once the id has a fifth day."""
    typed_not_short = F.col("lead_type").isNotNull() & ~is_short(cfg)
    return planned(3).isNull() & (
        _true(is_short(cfg))
        | _true(typed_not_short & (status(2) != F.lit(LOST)) & actual(2).isNotNull())
    )


def stage4_value(day: Column, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    return F.when(_true(is_entry(cfg)) & status(3).isNull(), at_hour_minute(day, F.col("created_at"))).when(
        _true((is_full(cfg) | is_short(cfg)) & (status(3) == F.lit(QUALIFIED))), at_hour_minute(day, actual(3))
    )


def _minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def pooled_plan_days(keyed: DataFrame, holidays: DataFrame, stages, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per lead_id: the pooled day of each stage plus the facts the multiple-match checks need.

    One narrow record per (row, stage) in its pool carries the anchor date; the
    calendar lookup is joined to it once (broadcast, one row per distinct date), and
    a single combining aggregate per id yields the first-day stages, the stage-3
    result count and the stage-4 type check. Stages whose rule takes a later
    working day (stage 3's fifth) pool through (id, stage, day) counts instead.
    """
    rules = {s: cfg.rule(s) for s in stages}
    q3 = stage3_qualifies(cfg) if 3 in stages else F.lit(False)
    recs = F.array(
        *[
            F.struct(
                F.lit(s).alias("stage"),
                F.to_date(stage_anchor(s, cfg)).alias("anchor_date"),
                pools(s, cfg).alias("pool"),
                (q3 if s == 3 else F.lit(False)).alias("q3"),
                (_minute_of_day(stage_anchor(3, cfg)) if s == 3 else F.lit(None).cast("int")).alias("q3_minutes"),
            )
            for s in stages
        ]
    )
    long = keyed.select("lead_id", "lead_type", F.inline(recs)).where(F.col("pool") & F.col("anchor_date").isNotNull())

    look = next_working_days(
        long.select("anchor_date"),
        holidays,
        max(r.horizon_days for r in rules.values()),
        max(r.n for r in rules.values()),
        cfg,
    )
    # One row per distinct anchor date: bounded by the calendar, not by the data.
    horizon = reduce(lambda acc, s: acc.when(F.col("stage") == s, F.lit(rules[s].horizon_days)), stages, F)
    n_of = reduce(lambda acc, s: acc.when(F.col("stage") == s, F.lit(rules[s].n)), stages, F)
    cand = long.join(F.broadcast(look), "anchor_date", "left").select(
        "lead_id",
        "lead_type",
        "stage",
        "q3",
        "q3_minutes",
        F.slice(F.filter(F.coalesce("days", F.array().cast("array<date>")), lambda d: F.date_diff(d, F.col("anchor_date")) <= horizon), 1, n_of).alias("cand"),
    )

    first_stages = [s for s in stages if rules[s].n == 1]
    nth_stages = [s for s in stages if rules[s].n > 1]
    has_days = F.size("cand") > 0
    aggs = [F.min(F.when(F.col("stage") == s, F.get("cand", 0))).alias(f"_d{s}") for s in first_stages]
    if 3 in stages:
        is3 = (F.col("stage") == 3) & F.col("q3")
        aggs += [F.sum(is3.cast("int")).alias("_q3_rows"), F.max(F.when(is3, F.col("q3_minutes"))).alias("_q3_minutes")]
    if 4 in stages:
        # lead types for which the id's rows yield days, NULL being one
        aggs.append(F.size(F.collect_set(F.when((F.col("stage") == 4) & has_days, F.struct("lead_type")))).alias("_d4_types"))
    per_id = cand.groupBy("lead_id").agg(*aggs)
    if not nth_stages:
        return per_id
    # n-th smallest of the pooled multiset: count days per (id, stage, day) with a
    # combining aggregate, then walk the few distinct days of each id in order.
    counts = (
        cand.where(F.col("stage").isin(*nth_stages))
        .select("lead_id", "stage", F.explode("cand").alias("day"))
        .groupBy("lead_id", "stage", "day")
        .count()
    )
    w = Window.partitionBy("lead_id", "stage").orderBy("day")
    running = counts.withColumn("_cum", F.sum("count").over(w))
    n_col = reduce(lambda acc, s: acc.when(F.col("stage") == s, F.lit(rules[s].n)), nth_stages, F)
    nth = running.where((F.col("_cum") >= n_col) & (F.col("_cum") - F.col("count") < n_col)).groupBy("lead_id").agg(
        *[F.max(F.when(F.col("stage") == s, F.col("day"))).alias(f"_d{s}") for s in nth_stages]
    )
    return per_id.join(nth, "lead_id", "full_outer")


def plan_stages(funnel: DataFrame, holidays: DataFrame, stages=(1, 2, 3, 4), cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the due times of ``stages`` into NULL planned cells; one row per input row."""
    keyed = funnel.where(F.col("lead_id").isNotNull()).select(*FUNNEL_COLUMNS)
    rest = funnel.where(F.col("lead_id").isNull()).select(*FUNNEL_COLUMNS)
    return plan_keyed(keyed, holidays, stages, cfg).unionByName(rest).to(FUNNEL)


def plan_keyed(keyed: DataFrame, holidays: DataFrame, stages=(1, 2, 3, 4), cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """``plan_stages`` for rows that all have a lead_id (NULL-id rows are never planned)."""
    per_id = pooled_plan_days(keyed, holidays, stages, cfg)
    j = keyed.join(per_id, "lead_id", "left")

    new = {}
    if 1 in stages:
        new[1] = F.when(pools(1, cfg), at_hour_minute(F.col("_d1"), F.col("created_at"))).otherwise(planned(1))
    if 2 in stages:
        new[2] = F.when(pools(2, cfg), at_hour_minute(F.col("_d2"), actual(1))).otherwise(planned(2))
    if 3 in stages:
        value = F.timestamp_add("MINUTE", F.col("_q3_minutes"), F.col("_d3").cast("timestamp_ntz"))
        new[3] = F.when(
            planned(3).isNull() & F.col("_d3").isNotNull() & (F.col("_q3_rows") >= 1),
            F.when(
                F.col("_q3_rows") > 1,
                F.raise_error(F.concat(F.lit("several stage-3 plans for lead "), F.col("lead_id"))),
            ).otherwise(value),
        ).otherwise(planned(3))
    if 4 in stages:
        new[4] = F.when(
            planned(4).isNull() & F.col("_d4").isNotNull(),
            F.when(
                F.col("_d4_types") > 1,
                F.raise_error(F.concat(F.lit("stage-4 plans of several lead types for lead "), F.col("lead_id"))),
            ).otherwise(stage4_value(F.col("_d4"), cfg)),
        ).otherwise(planned(4))

    return j.select(
        *[new[int(c[5])].cast("timestamp_ntz").alias(c) if c.endswith("planned_at") and int(c[5]) in new else F.col(c) for c in FUNNEL_COLUMNS]
    )


def several_plans(funnel: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(lead_id, stage, plans): the ids on which planning stage 3 or 4 would stop, with the number of their plans."""
    keyed = funnel.where(F.col("lead_id").isNotNull()).select(*FUNNEL_COLUMNS)
    per_id = pooled_plan_days(keyed, holidays, (3, 4), cfg)
    plans = F.array(
        F.struct(F.lit(3).alias("stage"), F.when(F.col("_d3").isNotNull(), F.col("_q3_rows")).cast("long").alias("plans")),
        F.struct(F.lit(4).alias("stage"), F.when(F.col("_d4").isNotNull(), F.col("_d4_types")).cast("long").alias("plans")),
    )
    return per_id.select("lead_id", F.inline(plans)).where("plans > 1")
