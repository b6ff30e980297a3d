"""Answer logs: the unified log, the newest answer per lead and step, the guarded
upsert into the saved latest-response table, and the wide per-lead pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAIN_LOG_STEPS, STEPS
from ..sources.schemas import LATEST

ANSWER_COLUMNS = ("lead_id", "step", "responded_at", "status", "reason")


def unified_responses(responses: DataFrame, stage2_responses: DataFrame) -> DataFrame:
    """All valid answers of both logs with an explicit step.

    The main log contributes steps exactly LC1, LC3 and LC4 (an LC2 row there, or a
    step in another case or with blanks, is ignored); every row of the second log
    is an LC2 answer.
    """
    main = responses.where(F.col("step").isin(*MAIN_LOG_STEPS)).select(*ANSWER_COLUMNS)
    stage2 = stage2_responses.select(
        "lead_id", F.lit("LC2").alias("step"), "responded_at", "status", "reason"
    )
    return main.unionByName(stage2)


def newest_per_key(answers: DataFrame) -> DataFrame:
    """One row per (lead_id, step): the newest answer.

    Latest responded_at wins with NULL times last; ties go to the greater status,
    then the greater reason (code-point order), NULLs last. The ordering is that of
    a struct in which NULL sorts lowest, so a plain ``max`` picks the row. Being an
    ordinary aggregate it combines map-side, so a lead holding a large share of the
    log (such as a placeholder id) never lands whole in one task.
    """
    best = F.max(F.struct("responded_at", "status", "reason")).alias("_best")
    return answers.groupBy("lead_id", "step").agg(best).select(
        "lead_id", "step", "_best.responded_at", "_best.status", "_best.reason"
    )


def pick_latest_responses(responses: DataFrame, stage2_responses: DataFrame) -> DataFrame:
    """The newest valid answer per lead and step over both logs; NULL ids form one group per step."""
    return newest_per_key(unified_responses(responses, stage2_responses))


def merge_latest_responses(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert candidates into the saved latest-response table.

    A stored row matches a candidate when lead_id and step are equal and non-NULL.
    A match takes the candidate's time, status and reason together when the stored
    time is earlier, or both statuses are set and differ, or the reasons differ
    once NULL reads as empty text; so an older candidate can overwrite. Unmatched
    stored rows stay (repeats kept), unmatched candidates are appended, nothing is
    deleted. Rows with a NULL id or step can never match, so they bypass the join.
    """
    cols = list(ANSWER_COLUMNS)
    keyed = F.col("lead_id").isNotNull() & F.col("step").isNotNull()
    s_keyed = stored.where(keyed).select(*cols)
    c_keyed = candidates.where(keyed).select(*cols)
    s_rest = stored.where(~keyed).select(*cols)
    c_rest = candidates.where(~keyed).select(*cols)

    s = s_keyed.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    c = c_keyed.select(*[F.col(c).alias(f"c_{c}") for c in cols], F.lit(True).alias("_in_c"))
    j = s.join(c, (s["s_lead_id"] == c["c_lead_id"]) & (s["s_step"] == c["c_step"]), "full_outer")

    def t(expr):
        return F.coalesce(expr, F.lit(False))

    changed = (
        t(F.col("s_responded_at") < F.col("c_responded_at"))
        | t(F.col("s_status") != F.col("c_status"))
        | (F.coalesce(F.col("s_reason"), F.lit("")) != F.coalesce(F.col("c_reason"), F.lit("")))
    )
    take_c = F.col("_in_s").isNull() | (F.col("_in_c").isNotNull() & changed)
    merged = j.select(
        *[F.when(take_c, F.col(f"c_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols]
    )
    return merged.unionByName(s_rest).unionByName(c_rest).to(LATEST)


def pivot_stage_responses(latest: DataFrame) -> DataFrame:
    """One wide row per lead_id (NULL included): time, status and reason of LC1..LC4.

    Each value is the greatest of that id's rows for the step, taken separately,
    NULLs ignored; steps outside LC1-LC4 contribute nothing.
    """
    aggs = []
    for n, step in enumerate(STEPS, start=1):
        is_step = F.col("step") == F.lit(step)
        aggs += [
            F.max(F.when(is_step, F.col("responded_at"))).alias(f"stage{n}_actual_at"),
            F.max(F.when(is_step, F.col("status"))).alias(f"stage{n}_status"),
            F.max(F.when(is_step, F.col("reason"))).alias(f"stage{n}_reason"),
        ]
    return latest.groupBy("lead_id").agg(*aggs)
