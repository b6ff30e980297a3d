"""The captured leads themselves: unusual days, and one clean row per lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..sources.schemas import LEAD_COLUMNS, LEADS

HISTORY_DAYS = 28
UNUSUAL = 4.5  # times the usual distance from the median


def _median(ordered: Column) -> Column:
    """Mean of the two middle values of HISTORY_DAYS sorted ones."""
    return (F.get(ordered, F.lit(HISTORY_DAYS // 2 - 1)) + F.get(ordered, F.lit(HISTORY_DAYS // 2))) / 2


def unusual_intake_days(leads: DataFrame) -> DataFrame:
    """Days on which a source delivered far more or fewer leads than in the 28 days before.

    ``usual`` is the median of those days and ``spread`` the median distance from it, at
    least 1. Single bad days hardly move either. Repeated rows count, since a double import
    shows in them, and so do days without any lead.
    """
    daily = leads.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("leads"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    days = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    grid = daily.select("source").distinct().select("source", F.explode(days).alias("day"))
    filled = daily.unionByName(grid.withColumn("leads", F.lit(0).cast("long"))).groupBy("source", "day").agg(F.sum("leads").alias("leads"))
    before = Window.partitionBy("source").orderBy("day").rowsBetween(-HISTORY_DAYS, -1)  # one row per day
    judged = filled.withColumn("past", F.array_sort(F.collect_list("leads").over(before))).where(F.size("past") == HISTORY_DAYS)
    judged = judged.withColumn("usual", _median(F.col("past")))
    off = F.array_sort(F.transform("past", lambda n: F.abs(n - F.col("usual"))))
    judged = judged.withColumn("spread", F.greatest(_median(off), F.lit(1.0)))
    return judged.where(F.abs(F.col("leads") - F.col("usual")) > UNUSUAL * F.col("spread")).select("day", "source", "leads", "usual", "spread")


def _folded(text: Column) -> Column:
    """Equal for texts that differ only in case and surrounding spaces."""
    return F.lower(F.upper(F.trim(text)))


def _with_exact_names(leads: DataFrame, partners: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Lead types and partner companies in the spelling that routing and planning match."""
    kind = F.col("lead_type")
    for name in (*cfg.full_types, *cfg.short_types, *cfg.entry_types):
        kind = F.when(_folded(F.col("lead_type")) == name.lower(), F.lit(name)).otherwise(kind)
    names = partners.groupBy(_folded(F.col("company")).alias("_folded")).agg(F.min("company").alias("_name"), F.collect_set("company").alias("_names"))
    joined = leads.join(F.broadcast(names), _folded(F.col("company")) == F.col("_folded"), "left")  # partners are few
    company = F.when(F.array_contains("_names", F.col("company")), F.col("company")).otherwise(F.coalesce("_name", "company"))
    return joined.withColumns({"lead_type": kind, "company": company}).select(*LEAD_COLUMNS)


def consolidate_leads(leads: DataFrame, partners: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per lead id, with its first capture time and the newest filled value of every other column.

    Values are picked by combining maxima, so an id with very many rows costs no more
    than others. Rows without an id aren't merged; equal ones are given once. A second run
    on the result changes nothing.
    """
    def newest(name: str) -> Column:
        filled = F.when(F.trim(name) != "", F.struct("created_at", name))
        return F.max(filled)[name].alias(name)

    others = [newest(c) for c in LEAD_COLUMNS if c not in ("lead_id", "created_at")]
    merged = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.min("created_at").alias("created_at"), *others)
    loose = leads.where(F.col("lead_id").isNull()).select(*LEAD_COLUMNS)
    clean = _with_exact_names(merged.select(*LEAD_COLUMNS), partners, cfg).unionByName(_with_exact_names(loose, partners, cfg).distinct())
    return clean.to(LEADS)
