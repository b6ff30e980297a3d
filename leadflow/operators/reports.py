"""Funnel and answer-log reports. Every report is one or two map-side combining
aggregates over a narrow projection, so hot keys (a dominant company, a
placeholder lead id) are reduced before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, LOST, QUALIFIED, TRACK_STAGES, FunnelConfig
from ..functions.timeutil import hours_between, month_start, whole_hours_between, whole_seconds_between
from ..functions.tracks import actual, planned, status, track
from .routing import distinct_leads, partner_names
from .worklist import build_worklist


def _track_stage_pairs(spark: SparkSession) -> DataFrame:
    """The (track, stage) pairs of the funnel configuration (a handful of rows)."""
    rows = [(t, s) for t, stages in TRACK_STAGES.items() for s in stages]
    return spark.createDataFrame(rows, "track string, stage int")


def funnel_conversion(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per track and stage: rows entered, rows with the stage answered, rows qualified there."""
    per_track = (
        funnel.select(track(cfg).alias("track"), *[actual(n) for n in (1, 2, 3, 4)], *[status(n) for n in (1, 2, 3, 4)])
        .where(F.col("track").isNotNull())
        .groupBy("track")
        .agg(
            F.count(F.lit(1)).alias("entered"),
            *[F.count(actual(n)).alias(f"_r{n}") for n in (1, 2, 3, 4)],
            *[F.sum((status(n) == F.lit(QUALIFIED)).cast("long")).alias(f"_q{n}") for n in (1, 2, 3, 4)],
        )
    )
    pairs = _track_stage_pairs(funnel.sparkSession)
    j = pairs.join(F.broadcast(per_track), "track", "left")

    def by_stage(prefix):
        e = None
        for n in (1, 2, 3, 4):
            e = (F.when if e is None else e.when)(F.col("stage") == n, F.col(f"{prefix}{n}"))
        return F.coalesce(e, F.lit(0)).cast("long")

    return j.select(
        "track",
        "stage",
        F.coalesce(F.col("entered"), F.lit(0)).cast("long").alias("entered"),
        by_stage("_r").alias("reached"),
        by_stage("_q").alias("qualified"),
    )


def cohort_conversion(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per capture month and track: rows, rows with stage 4 answered, and their share."""
    return (
        funnel.select(month_start(F.col("created_at")).alias("month"), track(cfg).alias("track"), actual(4))
        .where(F.col("track").isNotNull())
        .groupBy("month", "track")
        .agg(F.count(F.lit(1)).alias("leads"), F.count(actual(4)).alias("completed"))
        .withColumn("share", F.col("completed").cast("double") / F.col("leads").cast("double"))
    )


def monthly_lead_intake(leads: DataFrame) -> DataFrame:
    """Distinct captured lead rows per capture month, lead type and region."""
    return (
        distinct_leads(leads, "created_at", "lead_type", "region")
        .groupBy(month_start(F.col("created_at")).alias("month"), "lead_type", "region")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def partner_lead_summary(leads: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct lead rows per capture month and route: partner, funnel or none."""
    names = partner_names(partners).withColumn("_partner", F.lit(True))
    rows = distinct_leads(leads, "created_at", "company").join(names, "company", "left")
    routable = F.col("created_at").isNotNull() & F.col("company").isNotNull()
    route = (
        F.when(routable & F.col("_partner").isNotNull(), F.lit("partner"))
        .when(routable, F.lit("funnel"))
        .otherwise(F.lit("none"))
    )
    return rows.groupBy(month_start(F.col("created_at")).alias("month"), route.alias("route")).agg(
        F.count(F.lit(1)).alias("leads")
    )


def time_to_stage(funnel: DataFrame) -> DataFrame:
    """Hours from capture to each recorded stage answer, per keyed funnel row and stage."""
    stages = F.array(
        *[F.struct(F.lit(n).alias("stage"), hours_between(F.col("created_at"), actual(n)).alias("hours")) for n in (1, 2, 3, 4)]
    )
    return (
        funnel.where(F.col("lead_id").isNotNull())
        .select("lead_id", "created_at", F.inline(stages))
        .where(F.col("hours").isNotNull())
    )


def stage_punctuality(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per track and stage: answered tasks, on-time ones, and mean hours late (negative = early)."""
    recs = F.array(
        *[
            F.struct(
                F.lit(n).alias("stage"),
                (actual(n) <= planned(n)).alias("on_time"),
                hours_between(planned(n), actual(n)).alias("late"),
            )
            for n in (1, 2, 3, 4)
        ]
    )
    long = funnel.select(track(cfg).alias("track"), F.inline(recs)).where(F.col("track").isNotNull() & F.col("late").isNotNull())
    return long.groupBy("track", "stage").agg(
        F.count(F.lit(1)).alias("answered"),
        F.sum(F.col("on_time").cast("long")).alias("on_time"),
        F.avg("late").alias("mean_hours_late"),
    )


def lost_reasons(latest: DataFrame) -> DataFrame:
    """Stored reasons of lost and unqualified answers, counted per step."""
    return (
        latest.where(F.col("status").isin(LOST, "Unqualified"))
        .groupBy("step", "status", "reason")
        .agg(F.count(F.lit(1)).alias("answers"))
    )


def salesperson_performance(funnel: DataFrame) -> DataFrame:
    """Per salesperson: funnel rows, rows with stage 4 answered, rows lost at any stage."""
    lost = F.lit(False)
    for n in (1, 2, 3, 4):
        lost = lost | F.coalesce(status(n) == F.lit(LOST), F.lit(False))
    return funnel.groupBy("salesperson").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(actual(4)).alias("reached_stage4"),
        F.sum(lost.cast("long")).alias("lost"),
    )


def lead_timeline(answers: DataFrame) -> DataFrame:
    """Every valid answer of each keyed lead, numbered by time (NULL times last), then
    step, status and reason; see ``number_within_key`` for how hot leads are split."""
    from .sequencing import number_within_key

    keyed = answers.where(F.col("lead_id").isNotNull())
    order = [
        F.col("responded_at").asc_nulls_last(),
        F.col("step").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("reason").asc_nulls_last(),
    ]
    numbered = number_within_key(keyed, "lead_id", F.date_trunc("hour", "responded_at"), order, "seq")
    return numbered.select("lead_id", "seq", "step", "responded_at", "status", "reason")


def response_revisions(answers: DataFrame) -> DataFrame:
    """Per keyed (lead, step) with at least two answers: count, distinct statuses, changed."""
    return (
        answers.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id", "step")
        .agg(F.count(F.lit(1)).alias("answers"), F.count_distinct("status").alias("statuses"))
        .where(F.col("answers") >= 2)
        .withColumn("changed", F.col("statuses") > 1)
    )


def first_response_per_step(answers: DataFrame) -> DataFrame:
    """Per (lead, step), NULL id included: answer count, earliest and latest answer time."""
    return answers.groupBy("lead_id", "step").agg(
        F.count(F.lit(1)).alias("answers"),
        F.min("responded_at").alias("first_at"),
        F.max("responded_at").alias("last_at"),
    )


def step_durations(run_log: DataFrame) -> DataFrame:
    """Whole seconds of every logged run step, in order of start time."""
    return run_log.orderBy(F.col("start_time").asc()).select(
        "step", whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("seconds")
    )


def overdue_tasks(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open tasks whose due time lies before ``cfg.as_of``, with whole hours overdue."""
    as_of = F.lit(cfg.as_of).cast("timestamp_ntz")
    return (
        build_worklist(funnel, cfg)
        .where(F.col("due_at") < as_of)
        .select("lead_id", "current_step", "due_at", "salesperson", whole_hours_between(F.col("due_at"), as_of).alias("hours_overdue"))
    )


def salesperson_workload(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    as_of = F.lit(cfg.as_of).cast("timestamp_ntz")
    return (
        build_worklist(funnel, cfg)
        .groupBy("salesperson", "current_step")
        .agg(
            F.count(F.lit(1)).alias("open_tasks"),
            F.sum(F.coalesce(F.col("due_at") < as_of, F.lit(False)).cast("long")).alias("overdue_tasks"),
        )
    )


def tasks_due_per_day(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return (
        build_worklist(funnel, cfg)
        .groupBy(F.to_date("due_at").alias("due_date"), "current_step")
        .agg(F.count(F.lit(1)).alias("tasks"))
    )


def salesperson_punctuality(funnel: DataFrame) -> DataFrame:
    """Per salesperson (NULL its own group) and stage: answered tasks, on-time ones,
    and mean hours late (negative when early), over rows with both a due time and
    an answer time for the stage."""
    recs = F.array(
        *[
            F.struct(
                F.lit(n).alias("stage"),
                (actual(n) <= planned(n)).alias("on_time"),
                hours_between(planned(n), actual(n)).alias("late"),
            )
            for n in (1, 2, 3, 4)
        ]
    )
    return (
        funnel.select("salesperson", F.inline(recs))
        .where(F.col("late").isNotNull())
        .groupBy("salesperson", "stage")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.sum(F.col("on_time").cast("long")).alias("on_time"),
            F.avg("late").alias("mean_hours_late"),
        )
    )
