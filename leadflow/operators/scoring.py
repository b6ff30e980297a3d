"""Qualification propensity of open tasks.

Learnt from every stored latest answer with a status, for steps LC1-LC4. What is known
of a lead at a step are its attributes (of the most recent capture of the id) and its
history: how it answered each earlier step. For each step and value the qualified rate
is smoothed toward the step's base rate (``prior_weight`` pseudo-answers), and an open
task's score combines the evidence of its values as independent log-odds shifts from
the base rate, then maps back to a probability. Training and scoring are aggregates and
one equi-join on (step, attribute, value); the rate table has one row per observed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, QUALIFIED, STEPS, FunnelConfig
from .worklist import current_step_expr, open_leads

ATTRIBUTES = ("lead_type", "region", "industry", "source", "product", "customer_type", "country", "salesperson")
HISTORY = {f"{step}_answer": step for step in STEPS[:-1]}
EPS = 1e-6


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.log(q / (F.lit(1.0) - q))


def _long(df: DataFrame, keep: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in (*ATTRIBUTES, *HISTORY)])
    return df.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull())


def lead_attributes(leads: DataFrame) -> DataFrame:
    """Attributes of the most recent capture of each lead id."""
    latest = F.max_by(F.struct(*ATTRIBUTES), F.col("created_at"))
    return (
        leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("lead_id")
        .agg(latest.alias("_a"))
        .select("lead_id", *[F.col(f"_a.{a}").alias(a) for a in ATTRIBUTES])
    )


def earlier_answers(latest: DataFrame) -> DataFrame:
    """One row per lead id with its answer to each step that has a later one; case and outer blanks don't count."""
    answer = F.lower(F.trim("status"))
    return (
        latest.where(F.col("lead_id").isNotNull() & F.col("step").isin(*HISTORY.values()))
        .groupBy("lead_id")
        .agg(*[F.max(F.when(F.col("step") == step, answer)).alias(name) for name, step in HISTORY.items()])
    )


def with_history(rows: DataFrame, latest: DataFrame, step: str) -> DataFrame:
    """``rows`` with the lead's answers to the steps before the one in column ``step``; NULL for later ones."""
    joined = rows.join(earlier_answers(latest), "lead_id", "left")
    return joined.withColumns({name: F.when(F.col(step) > earlier, F.col(name)) for name, earlier in HISTORY.items()})


def training_answers(latest: DataFrame, leads: DataFrame) -> DataFrame:
    """(lead_id, step, y, attributes..., history...) for answered steps; y = 1 when exactly 'Qualified'."""
    answered = latest.where(F.col("lead_id").isNotNull() & F.col("step").isin(*STEPS) & F.col("status").isNotNull())
    answers = answered.select("lead_id", "step", (F.col("status") == F.lit(QUALIFIED)).cast("double").alias("y"))
    return with_history(answers.join(lead_attributes(leads), "lead_id", "inner"), latest, "step")


def attribute_rates(train: DataFrame, prior_weight: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """(base rates per step, smoothed log-odds shift per step, attribute and value)."""
    base = train.groupBy("step").agg(F.avg("y").alias("base_rate"), F.count(F.lit(1)).alias("base_n"))
    per_value = _long(train, ["step", "y"]).groupBy("step", "attribute", "value").agg(
        F.sum("y").alias("q"), F.count(F.lit(1)).alias("n")
    )
    rates = per_value.join(F.broadcast(base), "step").select(
        "step",
        "attribute",
        "value",
        (_logit((F.col("q") + prior_weight * F.col("base_rate")) / (F.col("n") + prior_weight)) - _logit(F.col("base_rate"))).alias(
            "shift"
        ),
    )
    return base, rates


def score_open_tasks(funnel: DataFrame, latest: DataFrame, base: DataFrame, rates: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(lead_id, created_at, current_step, score, evidence) for open tasks at steps LC1-LC4."""
    tasks = (
        open_leads(funnel, cfg)
        .withColumn("current_step", current_step_expr(cfg))
        .where(F.col("current_step").isin(*STEPS))
        .select("lead_id", "created_at", "current_step", *ATTRIBUTES)
        .distinct()
    )
    keys = ["lead_id", "created_at", "current_step"]
    shifts = (
        _long(with_history(tasks, latest, "current_step"), keys)
        .join(rates.withColumnRenamed("step", "current_step"), ["current_step", "attribute", "value"], "inner")
        .groupBy(*keys)
        .agg(F.sum("shift").alias("shift"), F.count(F.lit(1)).alias("evidence"))
    )
    scored = (
        tasks.select(*keys)
        .join(shifts, keys, "left")
        .join(F.broadcast(base.withColumnRenamed("step", "current_step")), "current_step", "left")
    )
    logit = _logit(F.col("base_rate")) + F.coalesce(F.col("shift"), F.lit(0.0))
    return scored.select(
        *keys,
        F.when(F.col("base_rate").isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("score"),
        F.coalesce(F.col("evidence"), F.lit(0)).cast("long").alias("evidence"),
    )


def qualification_propensity(funnel: DataFrame, latest: DataFrame, leads: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    base, rates = attribute_rates(training_answers(latest, leads))
    return score_open_tasks(funnel, latest, base, rates, cfg)
