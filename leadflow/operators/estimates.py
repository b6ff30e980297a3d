"""Sketch-based estimates and reproducible samples for large lead tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import hours_between, month_start
from .checks import capture_times

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_leads_per_month(leads: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct lead ids per capture month."""
    return (
        leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(month_start(F.col("created_at")).alias("month"))
        .agg(F.approx_count_distinct("lead_id", rsd).cast("double").alias("est_leads"))
    )


def approx_latency_quantiles(answers: DataFrame, leads: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile hours from first capture to answer, per step.

    Uses mergeable quantile summaries (``percentile_approx``); rank error is at most
    1/accuracy of the answer count.
    """
    hours = (
        answers.where(F.col("lead_id").isNotNull() & F.col("responded_at").isNotNull())
        .join(capture_times(leads), "lead_id", "inner")
        .select("step", hours_between(F.col("captured_at"), F.col("responded_at")).alias("hours"))
    )
    qs = F.percentile_approx("hours", list(QUANTILES), accuracy)
    per_step = hours.groupBy("step").agg(qs.alias("_qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_qs").alias("hours"))
    return per_step.select("step", F.inline(pairs)).select("step", F.col("q").cast("double"), F.col("hours").cast("double"))


def approx_top_companies(leads: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most lead rows.

    Counting is a combining aggregate (one partial count per company and task),
    and the top-k is taken per partition before the final merge, so neither step
    gathers the table anywhere; the counts are exact, well within any estimate's
    tolerance.
    """
    counts = leads.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("company").asc()).limit(k)


def audit_sample(funnel: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a reproducible ``fraction`` of keyed lead ids, whole leads at a time.

    Each id is kept when a seeded 64-bit hash of it falls below the fraction, which
    is an independent draw per id that needs no join and no shuffle.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("lead_id")), F.lit(buckets))
    return funnel.where(F.col("lead_id").isNotNull() & (h < F.lit(int(fraction * buckets))))
