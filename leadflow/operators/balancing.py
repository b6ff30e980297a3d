"""Sharing the open tasks out evenly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from .sequencing import number_within_key
from .worklist import build_worklist

TASK = ("lead_id", "current_step", "due_at", "salesperson")
SLOTS = 1024  # in which the tasks of one salesperson are numbered


def balance_open_tasks(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every open task with ``assigned_to``, so that task counts differ by one at most and the fewest tasks move.

    All salespeople named in the funnel take part. Where the tasks don't divide evenly,
    those with the most tasks have one more. A salesperson's tasks are put in the order of
    a hash, and those beyond the new count are numbered and handed to the free places.
    The same funnel always gives the same split.
    """
    tasks = build_worklist(funnel, cfg).select(*TASK)
    people = funnel.where(F.col("salesperson").isNotNull()).select("salesperson").distinct()
    team_size, total = people.count(), tasks.count()
    if not team_size:
        return tasks.withColumn("assigned_to", F.lit(None).cast("string"))
    counts = tasks.groupBy("salesperson").agg(F.count(F.lit(1)).alias("n"))
    most_first = Window.orderBy(F.desc("n"), "salesperson")  # one row per salesperson
    team = people.join(counts, "salesperson", "left").fillna(0, "n").withColumn("place", F.row_number().over(most_first))
    target = F.lit(total // team_size) + (F.col("place") <= total % team_size).cast("long")
    team = team.withColumn("keeps", F.least("n", target)).withColumn("takes", target - F.col("keeps"))
    seats = team.withColumn("last", F.sum("takes").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))).where("takes > 0")
    seats = seats.select(F.col("salesperson").alias("assigned_to"), F.explode(F.sequence(F.col("last") - F.col("takes") + 1, "last")).alias("seat"))

    key = F.xxhash64("lead_id", "current_step", "due_at")
    order = [key, F.col("lead_id"), F.col("current_step"), F.col("due_at")]
    named = number_within_key(tasks.where(F.col("salesperson").isNotNull()), "salesperson", F.pmod(key, F.lit(SLOTS)), order, "number")
    placed = named.join(team.select("salesperson", "keeps"), "salesperson")
    staying = placed.where("number <= keeps").select(*TASK, F.col("salesperson").alias("assigned_to"))
    moving = placed.where("number > keeps").select(*TASK).unionByName(tasks.where(F.col("salesperson").isNull())).withColumn("pool", F.lit(0))
    moving = number_within_key(moving, "pool", F.pmod(key, F.lit(SLOTS)), [*order, F.col("salesperson")], "seat")
    return staying.unionByName(moving.join(seats, "seat").select(*TASK, "assigned_to"))
