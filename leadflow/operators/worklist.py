"""Open tasks of the funnel: which rows are pending, at which step, by when, and the
prefilled links a salesperson follows to answer them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_CONFIG,
    ENTRY_HANDOFF_TYPE,
    HANDOFF_FIELDS,
    HANDOFF_FULL_EXTRA,
    STEP_INSTRUCTIONS,
    STEP_NAMES,
    FunnelConfig,
)
from ..functions.links import prefilled_url
from ..functions.tracks import actual, is_entry, is_full, is_short, planned, status
from ..sources.schemas import WORKLIST_COLUMNS


def _pa():
    cols = []
    for n in (1, 2, 3, 4):
        cols += [planned(n), actual(n)]
    return cols


def _pat(spec: str) -> Column:
    """Pattern over p1 a1 p2 a2 p3 a3 p4 a4: '1' set, '0' unset, '.' free."""
    cond = F.lit(True)
    for c, bit in zip(_pa(), spec):
        if bit == "1":
            cond = cond & c.isNotNull()
        elif bit == "0":
            cond = cond & c.isNull()
    return cond


def is_open(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """A pending task exists (the id is set and one of the open patterns holds)."""
    full, short, entry = F.coalesce(is_full(cfg), F.lit(False)), F.coalesce(is_short(cfg), F.lit(False)), F.coalesce(is_entry(cfg), F.lit(False))
    #            p1a1p2a2p3a3p4a4
    return F.col("lead_id").isNotNull() & (
        (full & _pat("100.0.0."))
        | (full & _pat(".1100.0."))
        | (full & _pat("1.1110.."))
        | (full & _pat("1.1..110"))
        | (short & _pat("0.0.10.."))
        | ((short | full) & _pat("0.0..110"))
        | (entry & _pat("0.0.0.10"))
    )


def open_leads(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel rows with a pending task, repeats kept, all columns."""
    return funnel.where(is_open(cfg))


def current_step_expr(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """The pending step; first match wins, and the tests differ from the open test."""
    full, short, entry = F.coalesce(is_full(cfg), F.lit(False)), F.coalesce(is_short(cfg), F.lit(False)), F.coalesce(is_entry(cfg), F.lit(False))
    return (
        F.when(full & _pat("100.0.0."), F.lit("LC1"))
        .when(full & _pat(".1100.0."), F.lit("LC2"))
        .when((full & _pat(".1.1100.")) | (short & _pat("0.0.10..")), F.lit("LC3"))
        .when(
            (full & _pat(".1.1.110")) | (entry & _pat("0.0.0.10")) | (short & _pat("0.0..110")),
            F.lit("LC4"),
        )
        .when(actual(4).isNotNull(), F.lit("Completed"))
        .otherwise(F.lit("Unknown"))
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(m[key], key)


def with_current_task(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds current_step, due_at, step_name and instruction.

    due_at is the planned time of the pending stage; NULL for Completed and Unknown.
    Title and instruction are looked up by step, else the step word itself.
    """
    step = F.col("current_step")
    due = (
        F.when(step == "LC1", planned(1))
        .when(step == "LC2", planned(2))
        .when(step == "LC3", planned(3))
        .when(step == "LC4", planned(4))
    )
    return (
        funnel.withColumn("current_step", current_step_expr(cfg))
        .withColumn("due_at", due.cast("timestamp_ntz"))
        .withColumn("step_name", _lookup(STEP_NAMES, step))
        .withColumn("instruction", _lookup(STEP_INSTRUCTIONS, step))
    )


def handoff_link_expr(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Stage-4 hand-off form link, one template per track; empty text when none applies."""
    links, enc = cfg.links, cfg.encode_link_values
    base = [(f, F.col(f)) for f in HANDOFF_FIELDS]
    entry_fields = [(f, F.lit(ENTRY_HANDOFF_TYPE) if f == "lead_type" else F.col(f)) for f in HANDOFF_FIELDS]
    full_fields = base + [(f, F.col(f)) for f in HANDOFF_FULL_EXTRA]
    pending4 = status(3).isNotNull() & planned(4).isNotNull() & actual(4).isNull()
    return (
        F.when(F.coalesce(is_short(cfg), F.lit(False)) & pending4, prefilled_url(links.handoff_short, base, enc))
        .when(F.coalesce(is_full(cfg), F.lit(False)) & pending4, prefilled_url(links.handoff_full, full_fields, enc))
        .when(
            F.coalesce(is_entry(cfg), F.lit(False)) & planned(4).isNotNull() & actual(4).isNull(),
            prefilled_url(links.handoff_entry, entry_fields, enc),
        )
        .otherwise(F.lit(""))
    )


def completion_link_expr(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Link for answering the pending step (needs ``current_step``)."""
    links, enc = cfg.links, cfg.encode_link_values
    step = F.col("current_step")
    return F.when(
        step == "LC2", prefilled_url(links.stage2_update, [("lead_id", F.col("lead_id")), ("step", F.lit("LC2"))], enc)
    ).otherwise(prefilled_url(links.step_update, [("lead_id", F.col("lead_id")), ("step", step)], enc))


def current_task(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_current_task(open_leads(funnel, cfg), cfg).select(
        "lead_id", "created_at", "current_step", "due_at", "step_name", "instruction"
    )


def handoff_link(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return open_leads(funnel, cfg).select("lead_id", "created_at", handoff_link_expr(cfg).alias("handoff_link"))


def completion_link(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return (
        open_leads(funnel, cfg)
        .withColumn("current_step", current_step_expr(cfg))
        .select("lead_id", "created_at", completion_link_expr(cfg).alias("completion_link"))
    )


def build_worklist(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 20-column task table: one row per open funnel row, repeated ids kept.

    A single narrow projection of the funnel: no shuffle, no join.
    """
    tasks = with_current_task(open_leads(funnel, cfg), cfg)
    tasks = tasks.withColumn("handoff_link", handoff_link_expr(cfg)).withColumn(
        "completion_link", completion_link_expr(cfg)
    )
    return tasks.select(*WORKLIST_COLUMNS)
