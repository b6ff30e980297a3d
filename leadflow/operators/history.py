"""What the funnel showed on past days, and where it no longer shows the newest answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, TRACK_STAGES, FunnelConfig
from ..functions.tracks import actual, planned, status, track
from .skew import busy_leads


def lead_state_history(versions: DataFrame) -> DataFrame:
    """The stored latest answer of each lead and step at the end of every day, up to the table's last day.

    A version lasts until the day before the pair's next one; of several on one day the
    last counts. Busy leads are reduced to one version per day before that, so a lead
    stored anew by every run holds at most as many rows as there are days.
    """
    last_day = versions.agg(F.max(F.to_date("stored_at"))).first()[0]
    version = ("stored_at", "responded_at", "status", "reason")
    stored = versions.where(F.col("lead_id").isNotNull()).select("lead_id", "step", *version)
    busy = F.col("lead_id").isin(busy_leads(stored))
    daily = stored.where(busy).groupBy("lead_id", "step", F.to_date("stored_at")).agg(F.max(F.struct(*version)).alias("v"))
    stored = stored.where(~busy).unionByName(daily.select("lead_id", "step", "v.*"))

    following = F.lead("stored_at").over(Window.partitionBy("lead_id", "step").orderBy(*version))
    until = F.coalesce(F.date_sub(F.to_date(following), 1), F.lit(last_day).cast("date"))
    lasting = stored.withColumns({"since": F.to_date("stored_at"), "until": until}).where(F.col("since") <= F.col("until"))
    return lasting.select("lead_id", "step", F.explode(F.sequence("since", "until")).alias("day"), "responded_at", "status", "reason")


def outdated_stage_answers(funnel: DataFrame, newest: DataFrame) -> DataFrame:
    """Answered funnel stages whose status differs from the newest answer of the lead and step."""
    stages = F.array(*[F.struct(F.lit(n).alias("stage"), status(n).alias("stored_status"), actual(n).alias("stored_at")) for n in (1, 2, 3, 4)])
    stored = funnel.where(F.col("lead_id").isNotNull()).select("lead_id", "created_at", F.inline(stages)).where(F.col("stored_at").isNotNull())
    answers = newest.select("lead_id", "step", F.col("status").alias("newest_status"), F.col("responded_at").alias("newest_at"))
    joined = stored.withColumn("step", F.concat(F.lit("LC"), F.col("stage"))).join(answers, ["lead_id", "step"])
    return joined.where(~F.col("stored_status").eqNullSafe(F.col("newest_status"))).drop("step").select(
        "lead_id", "created_at", "stage", "stored_status", "stored_at", "newest_status", "newest_at"
    )


def backlog_history(funnel: DataFrame, last_day: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open and overdue tasks per step at the end of every day, from the first task's opening to ``last_day``.

    A task adds one on the day it opens and takes it back on the day it closes; running
    totals over the days give the counts, whatever the number of tasks.
    """
    def task(name: str, stages: tuple[int, ...], n: int):
        opened = F.col("created_at") if n == min(stages) else actual(n - 1)
        here = (F.col("track") == name) & planned(n).isNotNull() & opened.isNotNull()
        return F.when(here, F.struct(F.lit(f"LC{n}").alias("step"), F.to_date(opened).alias("opened"), F.to_date(planned(n)).alias("due"), F.to_date(actual(n)).alias("closed")))

    each = F.array_compact(F.array(*[task(name, stages, n) for name, stages in TRACK_STAGES.items() for n in stages]))
    tasks = funnel.where(F.col("lead_id").isNotNull()).withColumn("track", track(cfg)).select(F.inline(each))

    def changes(since, open_, overdue):
        runs = F.col("closed").isNull() | (since < F.col("closed"))
        one = lambda day, n: F.struct(day.alias("day"), F.lit(n * open_).alias("o"), F.lit(n * overdue).alias("d"))
        return F.when(runs, F.array(one(since, 1), one(F.col("closed"), -1))).otherwise(F.array(one(since, 0)))

    late = F.greatest("opened", "due")
    moves = tasks.select("step", F.inline(F.concat(changes(F.col("opened"), 1, 0), changes(late, 0, 1)))).where(F.col("day").isNotNull())
    summed = moves.groupBy("day", "step").agg(F.sum("o").alias("o"), F.sum("d").alias("d"))
    first = tasks.agg(F.min("opened").alias("first")).where(F.col("first") <= F.lit(last_day))
    steps = F.explode(F.array(*[F.lit(f"LC{n}") for n in (1, 2, 3, 4)])).alias("step")
    days = first.select(F.explode(F.sequence("first", F.lit(last_day))).alias("day")).select("day", steps)
    total = Window.partitionBy("step").orderBy("day")  # one row per day
    return days.join(summed, ["day", "step"], "left").select(
        "day", "step", F.coalesce(F.sum("o").over(total), F.lit(0)).alias("open_tasks"), F.coalesce(F.sum("d").over(total), F.lit(0)).alias("overdue_tasks")
    )


def step_throughput(run_log: DataFrame, run_writes: DataFrame) -> DataFrame:
    """Duration of each finished run step beside the rows it wrote, per run."""
    steps = run_log.where(F.col("end_time").isNotNull()).dropDuplicates(["job_id"])
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / 1e6
    written = run_writes.distinct().groupBy("job_id", "run_id").agg(F.sum("rows_written").alias("rows_written"))
    joined = steps.select("job_id", "step", seconds.alias("seconds")).join(written, "job_id", "left")
    rate = F.when(F.col("seconds") != 0, F.col("rows_written") / F.col("seconds"))
    return joined.select("job_id", "run_id", "step", "seconds", "rows_written", rate.alias("rows_per_second"))
