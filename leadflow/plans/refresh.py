"""One incremental run of the funnel, in three phases.

* ingest: route new leads, merge the newest answers into the latest-response
  table, fill the empty stage cells of the funnel;
* plan: status from the old plans, due times of stages 1-4, status again;
* publish: rebuild the worklist from the new funnel.

The pure functions (``ingest``, ``plan``, ``refresh``) return DataFrames. The
``run_*`` functions execute a run: every output goes to a fresh attempt folder
of a :class:`StateStore`, the phase outputs are read back from there (which cuts
the lineage, so a lost executor recomputes from the written phase output, not
from the raw logs), and the run is committed only after all four outputs exist.
A failing run (such as a multiple-match plan) therefore publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..operators.filling import fill_keyed
from ..operators.planning import plan_keyed
from ..operators.responses import merge_latest_responses, pick_latest_responses, pivot_stage_responses
from ..operators.routing import as_funnel_rows, new_leads_since_state, with_new_partner_leads
from ..operators.status import resolve_final_status
from ..operators.worklist import build_worklist
from ..sources.schemas import FUNNEL, FUNNEL_COLUMNS
from ..sources.store import Run, StateStore
from ..sources.tables import FunnelInputs, FunnelState, table_path, write_table


@dataclass(frozen=True)
class IngestResult:
    partner_leads: DataFrame
    latest_responses: DataFrame
    keyed: DataFrame  # funnel rows with a lead_id, filled
    unkeyed: DataFrame  # funnel rows without one: never filled, planned or re-statused

    @property
    def funnel(self) -> DataFrame:
        return self.keyed.unionByName(self.unkeyed).to(FUNNEL)


def merged_latest(inputs: FunnelInputs, state: FunnelState) -> DataFrame:
    candidates = pick_latest_responses(inputs.responses, inputs.stage2_responses)
    return merge_latest_responses(state.latest_responses, candidates)


def routed(inputs: FunnelInputs, state: FunnelState) -> DataFrame:
    return new_leads_since_state(inputs.leads, inputs.partners, state.partner_leads, state.funnel)


def ingest(
    inputs: FunnelInputs, state: FunnelState, cfg: FunnelConfig = DEFAULT_CONFIG, latest: DataFrame | None = None, new: DataFrame | None = None
) -> IngestResult:
    """Route, merge and fill. ``latest`` and ``new`` may be the written merge and the written new leads.

    Keyed and NULL-id rows are kept apart, so NULL-id rows never enter an id join.
    """
    new = routed(inputs, state) if new is None else new
    latest = merged_latest(inputs, state) if latest is None else latest
    rows = state.funnel.select(*FUNNEL_COLUMNS).unionByName(as_funnel_rows(new.where(F.col("target") == "funnel")))
    return IngestResult(
        partner_leads=with_new_partner_leads(state.partner_leads, new.where(F.col("target") == "partner_leads")),
        latest_responses=latest,
        keyed=fill_keyed(rows.where(F.col("lead_id").isNotNull()), pivot_stage_responses(latest), cfg),
        unkeyed=rows.where(F.col("lead_id").isNull()),
    )


def plan_keyed_rows(keyed: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    f = resolve_final_status(keyed, cfg)
    f = plan_keyed(f, holidays, (1, 2, 3, 4), cfg)
    return resolve_final_status(f, cfg)


def plan(funnel: DataFrame, holidays: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status from the old plans, due times for the four stages, status from the new plans.

    The first status pass matters: when a stage is skipped the second pass sees a
    plan pattern the status rule does not cover and keeps the first pass's value.
    NULL-id rows pass through unchanged.
    """
    keyed = funnel.where(F.col("lead_id").isNotNull()).select(*FUNNEL_COLUMNS)
    unkeyed = funnel.where(F.col("lead_id").isNull()).select(*FUNNEL_COLUMNS)
    return plan_keyed_rows(keyed, holidays, cfg).unionByName(unkeyed).to(FUNNEL)


def refresh(inputs: FunnelInputs, state: FunnelState, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next funnel state as one lazy plan (nothing written)."""
    res = ingest(inputs, state, cfg)
    return plan_keyed_rows(res.keyed, inputs.holidays, cfg).unionByName(res.unkeyed).to(FUNNEL)


def _out(run: Run, name: str) -> str:
    return table_path(run.path, name)


def run_ingest(spark: SparkSession, inputs: FunnelInputs, state: FunnelState, run: Run, cfg: FunnelConfig = DEFAULT_CONFIG) -> FunnelState:
    """Write partner_leads, latest_responses and the filled funnel of ``run``; return them read back.

    The new leads are written first, so that one pass over the leads feeds both tables.
    """
    from ..sources.tables import load_table

    new = routed(inputs, state)
    write_table(new, _out(run, "_new_leads"))
    write_table(merged_latest(inputs, state), _out(run, "latest_responses"))
    latest = load_table(spark, run.path, "latest_responses")
    res = ingest(inputs, state, cfg, latest=latest, new=spark.read.schema(new.schema).parquet(_out(run, "_new_leads")))
    write_table(res.partner_leads, _out(run, "partner_leads"))
    filled = res.funnel
    write_table(filled, _out(run, "_ingested_funnel"))
    return FunnelState(
        funnel=spark.read.schema(filled.schema).parquet(_out(run, "_ingested_funnel")),
        latest_responses=latest,
        partner_leads=load_table(spark, run.path, "partner_leads"),
    )


def run_refresh(
    spark: SparkSession,
    inputs: FunnelInputs,
    state: FunnelState,
    store: StateStore,
    seq: int,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> Run:
    """Execute one run on ``state`` and commit it as run ``seq`` of ``store``; a failed run leaves no tables."""
    from ..sources.tables import load_table

    run = store.new_attempt(seq)
    try:
        ingested = run_ingest(spark, inputs, state, run, cfg)
        write_table(plan(ingested.funnel, inputs.holidays, cfg), _out(run, "funnel"))
        write_table(build_worklist(load_table(spark, run.path, "funnel"), cfg), _out(run, "worklist"))
        store.commit(run)
    except Exception:
        store.discard(run)
        raise
    return run


def resume_refresh(
    spark: SparkSession,
    inputs: FunnelInputs,
    base: FunnelState,
    store: StateStore,
    seq: int,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> Run:
    """Finish run ``seq`` on the last complete state ``base``.

    A committed run ``seq`` is returned unchanged. Otherwise earlier uncommitted
    attempts of ``seq`` are ignored (their partial outputs are never read) and the
    run is redone from ``base`` in a fresh attempt folder, so NULL-id leads are
    inserted once and no response merge is applied twice.
    """
    done = store.committed_at(seq)
    if done is not None:
        return done
    return run_refresh(spark, inputs, base, store, seq, cfg)
