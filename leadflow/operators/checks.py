"""Data checks: inputs that routing or planning drops, ignores or handles in a
surprising way, and saved state that disagrees with the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, LOST, QUALIFIED, TRACK_TYPES, FunnelConfig
from ..functions.timeutil import at_hour_minute, hours_between
from ..functions.tracks import actual, is_entry, is_full, is_short, plan_mask, planned, status, track
from ..functions.workdays import next_working_days, nth_within, working_calendar
from ..sources.schemas import LEAD_COLUMNS
from .planning import stage_anchor
from .responses import pick_latest_responses
from .routing import KEY, distinct_leads, partner_names, row_digest
from .status import COVERED_MASKS


def duplicate_lead_report(leads: DataFrame) -> DataFrame:
    """Capture keys held by several lead rows, and how many distinct versions they have."""
    keyed = leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
    versions = keyed.groupBy(*KEY, row_digest(LEAD_COLUMNS)).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def recaptured_leads(leads: DataFrame) -> DataFrame:
    """Lead ids captured at two or more distinct times."""
    times = leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull()).select(*KEY).distinct()
    return (
        times.groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("captures"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
        .where(F.col("captures") >= 2)
    )


def orphan_responses(answers: DataFrame, leads: DataFrame) -> DataFrame:
    """Keyed answer ids that no lead row carries, with answer counts and time span.

    Answers are aggregated per id first, so a placeholder id holding a large share
    of the log is a single row by the time it meets the anti join.
    """
    per_id = (
        answers.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("answers"), F.min("responded_at").alias("first_at"), F.max("responded_at").alias("last_at"))
    )
    ids = leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return per_id.join(ids, "lead_id", "left_anti")


def capture_times(leads: DataFrame) -> DataFrame:
    """lead_id -> earliest non-NULL capture time."""
    return (
        leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("created_at").alias("captured_at"))
    )


def responses_before_capture(answers: DataFrame, leads: DataFrame) -> DataFrame:
    """Answers timed before the first capture of the lead they answer."""
    j = answers.where(F.col("lead_id").isNotNull()).join(capture_times(leads), "lead_id", "inner")
    return j.where(F.col("responded_at") < F.col("captured_at")).select(
        "lead_id", "step", "responded_at", "captured_at", hours_between(F.col("responded_at"), F.col("captured_at")).alias("hours_early")
    )


def near_partner_names(leads: DataFrame, partners: DataFrame) -> DataFrame:
    """Company names that equal a partner name only after trimming spaces and lower-casing."""
    names = partner_names(partners)
    per_company = leads.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    not_exact = per_company.join(names, "company", "left_anti")
    norm = names.select(F.col("company").alias("partner"), F.lower(F.trim(F.col("company"))).alias("_norm"))
    return (
        not_exact.withColumn("_norm", F.lower(F.trim(F.col("company"))))
        .join(norm, "_norm", "inner")
        .select("company", "partner", "rows")
    )


def unrouted_lead_types(leads: DataFrame) -> DataFrame:
    """Distinct lead rows per lead type that matches no track (NULL included)."""
    untracked = leads.where(~F.coalesce(F.col("lead_type").isin(*TRACK_TYPES), F.lit(False)))
    return (
        distinct_leads(untracked, "lead_type")
        .groupBy("lead_type")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def latest_state_drift(stored: DataFrame, responses: DataFrame, stage2_responses: DataFrame) -> DataFrame:
    """Keys where the saved latest table and a recomputation from the full logs disagree."""
    rec = pick_latest_responses(responses, stage2_responses).where(F.col("lead_id").isNotNull())
    s = stored.where(F.col("lead_id").isNotNull()).select(
        "lead_id", "step", *[F.col(c).alias(f"s_{c}") for c in ("responded_at", "status", "reason")], F.lit(True).alias("_s")
    )
    r = rec.select(
        "lead_id", "step", *[F.col(c).alias(f"r_{c}") for c in ("responded_at", "status", "reason")], F.lit(True).alias("_r")
    )
    j = s.join(r, ["lead_id", "step"], "full_outer")
    same = F.lit(True)
    for c in ("responded_at", "status", "reason"):
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    kind = (
        F.when(F.col("_s").isNull(), F.lit("not_stored"))
        .when(F.col("_r").isNull(), F.lit("not_in_logs"))
        .when(~same, F.lit("changed"))
    )
    return j.select("lead_id", "step", kind.alias("kind")).where(F.col("kind").isNotNull())


def unfinished_steps(run_log: DataFrame) -> DataFrame:
    return run_log.where(F.col("end_time").isNull()).select("job_id", "step", "start_time").distinct()


def leads_in_both_tables(partner_leads: DataFrame, funnel: DataFrame) -> DataFrame:
    """Capture keys held by both the partner table and the funnel."""

    def least_company(df, name):
        return (
            df.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(*KEY)
            .agg(F.min("company").alias(name))
        )

    return least_company(partner_leads, "partner_company").join(least_company(funnel, "funnel_company"), KEY, "inner")


def input_integrity_report(leads: DataFrame, responses: DataFrame, stage2_responses: DataFrame) -> DataFrame:
    """Input rows the run drops, ignores or would insert again, per table and check.

    Each table is grouped once by the digest of its rows and by the checks that a row
    fails; all counts come from that grouped table, so repeated rows are counted exactly.
    """

    def report(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
        grouped = df.groupBy(row_digest(df.columns).alias("_row"), *[cond.alias(name) for name, cond in checks]).agg(F.count(F.lit(1)).alias("_n"))
        sums = [F.sum(F.when(F.col(name), F.col("_n")).otherwise(0)).alias(name) for name, _ in checks]
        sums.append(F.sum(F.col("_n") - 1).alias("repeated_row"))
        names = [n for n, _ in checks] + ["repeated_row"]
        totals = grouped.agg(*sums)
        pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows")) for n in names])
        return totals.select(F.lit(table).alias("table_name"), F.inline(pairs))

    untracked = ~F.coalesce(F.col("lead_type").isin(*TRACK_TYPES), F.lit(False))
    ignored_step = ~F.coalesce(F.col("step").isin("LC1", "LC3", "LC4"), F.lit(False))
    return (
        report(
            leads,
            "leads",
            [
                ("null_lead_id", F.col("lead_id").isNull()),
                ("null_created_at", F.col("created_at").isNull()),
                ("null_company", F.col("company").isNull()),
                ("untracked_type", untracked),
            ],
        )
        .unionByName(
            report(
                responses,
                "responses",
                [
                    ("null_lead_id", F.col("lead_id").isNull()),
                    ("null_responded_at", F.col("responded_at").isNull()),
                    ("ignored_step", ignored_step),
                ],
            )
        )
        .unionByName(
            report(
                stage2_responses,
                "stage2_responses",
                [("null_lead_id", F.col("lead_id").isNull()), ("null_responded_at", F.col("responded_at").isNull())],
            )
        )
    )


def quarantine_unroutable_leads(leads: DataFrame) -> DataFrame:
    """Lead rows routing can never place: NULL capture time or NULL company."""
    problem = F.when(F.col("created_at").isNull(), F.lit("null_created_at")).otherwise(F.lit("null_company"))
    return leads.where(F.col("created_at").isNull() | F.col("company").isNull()).select(*LEAD_COLUMNS, problem.alias("problem"))


def stage_anomalies(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyed, tracked rows whose planned-stage mask the status rule does not cover."""
    t = track(cfg)
    covered = (
        F.when(t == "FULL", plan_mask().isin(*COVERED_MASKS["FULL"]))
        .when(t == "SHORT", plan_mask().isin(*COVERED_MASKS["SHORT"]))
        .when(t == "ENTRY", plan_mask().isin(*COVERED_MASKS["ENTRY"]))
    )
    return funnel.where(
        F.col("lead_id").isNotNull() & t.isNotNull() & (plan_mask() != "0000") & ~covered
    ).select("lead_id", "created_at", "lead_type", plan_mask().alias("mask"), "final_status")


def working_calendar_span(leads: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(day, is_working) from the first capture date to the last one plus the longest horizon.

    The span comes from a one-row aggregate, so the calendar has one row per day
    of the span whatever the data volume.
    """
    bounds = leads.agg(F.min(F.to_date("created_at")).alias("lo"), F.max(F.to_date("created_at")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.date_add("hi", cfg.longest_horizon))).alias("day")
    )
    return working_calendar(days, holidays, cfg)


def working_day_lookup(leads: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and fifth working day after every capture date (horizons 30 and 60 days)."""
    from ..functions.workdays import working_day_lookup as lookup

    anchors = leads.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("anchor_date"))
    return lookup(anchors, holidays, (1, 5), cfg).select("anchor_date", F.col("n").cast("int"), "due_date")


def plan_consistency_check(funnel: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planned times that disagree with the working-day rule applied to each row alone."""
    keyed = funnel.where(F.col("lead_id").isNotNull())
    full, short, entry = (F.coalesce(x, F.lit(False)) for x in (is_full(cfg), is_short(cfg), is_entry(cfg)))
    qualifies = {
        1: full,
        2: full & F.coalesce(status(1) == F.lit(QUALIFIED), F.lit(False)),
        3: short
        | F.coalesce(F.col("lead_type").isNotNull() & ~is_short(cfg) & (status(2) != F.lit(LOST)) & actual(2).isNotNull(), F.lit(False)),
        4: (entry & status(3).isNull()) | ((full | short) & F.coalesce(status(3) == F.lit(QUALIFIED), F.lit(False))),
    }
    # hour and minute source: stage 4 takes the capture time on ENTRY, else the stage-3 answer
    recs = F.array(
        *[
            F.struct(
                F.lit(n).alias("stage"),
                planned(n).alias("stored_planned_at"),
                stage_anchor(n, cfg).alias("anchor"),
                qualifies[n].alias("ok"),
            )
            for n in (1, 2, 3, 4)
        ]
    )
    long = keyed.select("lead_id", "created_at", F.inline(recs)).where(F.col("stored_planned_at").isNotNull())
    long = long.withColumn("anchor_date", F.to_date("anchor"))
    rules = {n: cfg.rule(n) for n in (1, 2, 3, 4)}
    look = next_working_days(
        long.select("anchor_date"), holidays, max(r.horizon_days for r in rules.values()), max(r.n for r in rules.values()), cfg
    )
    j = long.join(F.broadcast(look), "anchor_date", "left")
    day = None
    for n, r in rules.items():
        e = nth_within(F.col("days"), F.col("anchor_date"), r.n, r.horizon_days)
        day = F.when(F.col("stage") == n, e) if day is None else day.when(F.col("stage") == n, e)
    expected = F.when(F.col("ok"), at_hour_minute(day, F.col("anchor")))
    return (
        j.select("lead_id", "created_at", F.col("stage").cast("int"), "stored_planned_at", expected.alias("expected_planned_at"))
        .where(~F.col("stored_planned_at").eqNullSafe(F.col("expected_planned_at")))
    )
