"""Corrected answers and holidays applied to a stored funnel.

Ordinary runs write each stage cell once. Here the cells are written anew, row by row,
from the newest answers and today's calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, LOST, QUALIFIED, STEPS, FunnelConfig
from ..functions.timeutil import at_hour_minute
from ..functions.tracks import actual, is_entry, is_full, is_short, status, track
from ..functions.workdays import next_working_days, nth_within
from ..sources.schemas import FUNNEL, FUNNEL_COLUMNS
from .planning import stage_anchor
from .responses import unified_responses
from .status import resolve_final_status


def _newest_by_stage(answers: DataFrame) -> DataFrame:
    """Per lead_id, the newest answer of each stage as ``_new1`` to ``_new4``; NULL without one that has a time."""
    answer = F.struct("responded_at", "status", "reason")
    newest = [F.max(F.when(F.col("step") == step, answer)).alias(f"_new{n}") for n, step in enumerate(STEPS, start=1)]
    return answers.where("lead_id is not null and responded_at is not null").groupBy("lead_id").agg(*newest)


def _with_newest_answers(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """``rows`` whose stages take time, status and reason of the newest answer together, NULLs included."""
    joined = rows.join(_newest_by_stage(answers), "lead_id", "left")
    cells = {}
    for n in (1, 2, 3, 4):
        takes = F.col(f"_new{n}").isNotNull() & ((F.col("_track") == "FULL") | F.lit(n >= 3))
        for cell, field in (("actual_at", "responded_at"), ("status", "status"), ("reason", "reason")):
            name = f"stage{n}_{cell}"
            cells[name] = F.when(takes, F.col(f"_new{n}")[field]).otherwise(F.col(name)).alias(name)
    return joined.select(*[cells.get(c, F.col(c)) for c in FUNNEL_COLUMNS])


def _is_planned(stage: int, cfg: FunnelConfig) -> Column:
    """Rows that get a due time for ``stage``, judged by their own cells alone."""
    if stage == 1:
        return is_full(cfg)
    if stage == 2:
        return is_full(cfg) & (status(1) == QUALIFIED)
    if stage == 3:
        return is_short(cfg) | (status(2) != LOST)
    return is_entry(cfg) | (status(3) == QUALIFIED)


def repair_funnel(
    funnel: DataFrame, responses: DataFrame, stage2_responses: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``funnel`` as today's answers and holidays would have it; one row per input row.

    Stages 3 and 4, on the FULL track also 1 and 2, take the newest answer that has a time,
    or keep their cells if there is none. All due times follow from the row's own new cells, whatever was planned
    before and whatever other rows of the lead hold. ENTRY rows keep a stage-4 due time
    after a stage-3 answer, since they are planned when captured. Then the final status is
    set. Rows without a lead_id or a track stay as they are. Repairing the result again
    changes nothing.
    """
    answers = unified_responses(responses, stage2_responses)
    mended = F.col("lead_id").isNotNull() & F.col("_track").isNotNull()
    rows = funnel.select(*FUNNEL_COLUMNS, track(cfg).alias("_track"))
    filled = _with_newest_answers(rows.where(mended), answers)

    # Every anchor is one of these times. Their distinct dates are read from narrow scans and bounded by the calendar.
    times = F.array("created_at", *[actual(n) for n in (1, 2, 3)])
    dates = funnel.select(F.explode(times).alias("at")).unionByName(answers.select(F.col("responded_at").alias("at")))
    rules = {r.stage: r for r in cfg.plan_rules}
    days = next_working_days(dates.select(F.to_date("at").alias("anchor_date")), holidays, cfg.longest_horizon, max(r.n for r in rules.values()), cfg)

    def with_due_time(df: DataFrame, stage: int) -> DataFrame:
        rule, anchor, name = rules[stage], stage_anchor(stage, cfg), f"stage{stage}_planned_at"
        found = df.join(F.broadcast(days.toDF("_date", "_days")), F.to_date(anchor) == F.col("_date"), "left")
        due = at_hour_minute(nth_within(F.col("_days"), F.col("_date"), rule.n, rule.horizon_days), anchor)
        return found.withColumn(name, F.when(_is_planned(stage, cfg), due)).drop("_date", "_days")

    planned = reduce(with_due_time, rules, filled)
    return resolve_final_status(planned, cfg).unionByName(rows.where(~mended).drop("_track")).to(FUNNEL)
