"""What the stored latest answers showed when each answer was given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .skew import busy_leads

PAIR = ("lead_id", "step")


def answers_with_stored_state(answers: DataFrame, versions: DataFrame) -> DataFrame:
    """Each answer with the version of its lead and step that was in force just before it.

    Answers and versions are merged in time order, and the newest version so far carries on.
    For busy leads that is done day by day, and each day also gets the version it begins
    with. So a lead with a large share of all answers is never sorted in one task.
    Answers without a lead or a time are left out; repeats stay.
    """
    given = answers.where(F.col("lead_id").isNotNull() & F.col("responded_at").isNotNull())
    given = given.select(*PAIR, F.col("responded_at").alias("at"), "status", "reason", F.lit(False).alias("is_version"))
    stored = versions.where(F.col("lead_id").isNotNull() & F.col("stored_at").isNotNull())
    stored = stored.select(*PAIR, F.col("stored_at").alias("at"), "responded_at", "status", "reason", "run_id", F.lit(True).alias("is_version"))
    events = given.unionByName(stored, allowMissingColumns=True)
    events = events.withColumn("day", F.when(F.col("lead_id").isin(busy_leads(events)), F.to_date("at")))

    version = F.when(F.col("is_version"), F.struct("at", "responded_at", "status", "reason", "run_id"))
    earlier_days = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.where(F.col("day").isNotNull()).groupBy(*PAIR, "day").agg(F.max(version).alias("version"))
    opening = daily.select(*PAIR, "day", F.max("version").over(earlier_days).alias("version")).where(F.col("version").isNotNull())
    events = events.unionByName(opening.select(*PAIR, "day", "version.*", F.lit(True).alias("is_version")), allowMissingColumns=True)

    # at one time answers come first, since they saw only what was stored before
    so_far = Window.partitionBy(*PAIR, "day").orderBy("at", "is_version").rowsBetween(Window.unboundedPreceding, 0)
    # shuffled before the versions are put together, as that makes the rows larger
    merged = events.repartition(*PAIR, "day").withColumn("stored", F.max(version).over(so_far))
    return merged.where(~F.col("is_version")).select(
        *PAIR,
        F.col("at").alias("responded_at"),
        "status",
        "reason",
        F.col("stored.run_id").alias("stored_run_id"),
        F.col("stored.responded_at").alias("stored_responded_at"),
        F.col("stored.status").alias("stored_status"),
        F.col("stored.reason").alias("stored_reason"),
    )
