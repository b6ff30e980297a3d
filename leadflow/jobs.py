"""Runnable jobs: each takes a session and the folder holding the tables, reads
the inputs with their declared schemas, runs one operator or a whole run, and
returns the resulting DataFrame. Jobs that publish tables write them under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote."""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from .config import DEFAULT_CONFIG, FunnelConfig
from .operators import checks, estimates, forecast, history, intake, reports
from .operators.balancing import balance_open_tasks as _balance
from .operators.filling import fill_stage_actuals as _fill
from .operators.planning import plan_stages, several_plans
from .operators.erasure import affected_leads, erased_rows, without_personal_data
from .operators.privacy import pseudonymised
from .operators.repair import repair_funnel as _repair
from .operators.responses import (
    merge_latest_responses as _merge,
    pick_latest_responses as _pick,
    pivot_stage_responses as _pivot,
    unified_responses as _unified,
)
from .operators.routing import (
    new_leads_since_state as _new_leads,
    route_funnel_leads as _route_funnel,
    route_partner_leads as _route_partner,
)
from .operators.stored_state import answers_with_stored_state as _with_stored_state
from .operators.status import resolve_final_status as _status
from .operators.worklist import (
    build_worklist as _worklist,
    completion_link as _completion,
    current_task as _current_task,
    handoff_link as _handoff,
    open_leads as _open,
)
from .plans import refresh as runs
from .session import shared_dir, state_dir
from .sources.schemas import LEAD_COLUMNS
from .sources.store import HadoopFS, StateStore
from .sources.tables import FunnelInputs, FunnelState, load_table, table_path, write_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one execution of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/leadflow-jobs/{job}-{uuid.uuid4().hex[:12]}"


def kept_folder(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    """The folder in which ``job`` over ``folder`` finds its earlier work, in this session or a later one.

    It depends on the files of ``tables``: when one of them changes, the job starts anew.
    """
    fs = HadoopFS(spark)
    built_on = [folder.rstrip("/"), *[line for t in tables for line in (t, *fs.changes(table_path(folder, t)))]]
    digest = hashlib.sha256("\n".join(built_on).encode("utf-8")).hexdigest()[:16]
    return f"{state_dir(spark)}/leadflow-state/{job}-{digest}"


def _publish(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    out = table_path(job_folder(spark, job), table)
    write_table(df, out)
    return spark.read.schema(df.schema).parquet(out)


# ---- ingest -----------------------------------------------------------------

def route_partner_leads(spark, folder):
    df = _route_partner(_t(spark, folder, "leads"), _t(spark, folder, "partner_leads"), _t(spark, folder, "partners"))
    return _publish(spark, df, "route_partner_leads", "partner_leads")


def route_funnel_leads(spark, folder):
    df = _route_funnel(_t(spark, folder, "leads"), _t(spark, folder, "funnel"), _t(spark, folder, "partners"))
    return _publish(spark, df, "route_funnel_leads", "funnel")


def pick_latest_responses(spark, folder):
    return _pick(_t(spark, folder, "responses"), _t(spark, folder, "stage2_responses"))


def merge_latest_responses(spark, folder):
    cand = _pick(_t(spark, folder, "responses"), _t(spark, folder, "stage2_responses"))
    df = _merge(_t(spark, folder, "latest_responses"), cand)
    return _publish(spark, df, "merge_latest_responses", "latest_responses")


def pivot_stage_responses(spark, folder):
    return _pivot(_t(spark, folder, "latest_responses"))


def fill_stage_actuals(spark, folder):
    return _fill(_t(spark, folder, "funnel"), _pivot(_t(spark, folder, "latest_responses")))


def unified_responses(spark, folder):
    return _unified(_t(spark, folder, "responses"), _t(spark, folder, "stage2_responses"))


def dedupe_leads(spark, folder):
    return _t(spark, folder, "leads").select(*LEAD_COLUMNS).distinct()


def new_leads_since_state(spark, folder):
    return _new_leads(
        _t(spark, folder, "leads"), _t(spark, folder, "partners"), _t(spark, folder, "partner_leads"), _t(spark, folder, "funnel")
    )


# ---- planning and status ----------------------------------------------------

def _plan_stage(stage):
    def job(spark, folder):
        # written at once, so that an id with several plans fails the job, whatever is read of its result
        return _publish(spark, plan_stages(_t(spark, folder, "funnel"), _t(spark, folder, "holidays"), (stage,)), f"plan_stage{stage}", "funnel")

    job.__name__ = f"plan_stage{stage}"
    job.__doc__ = f"Due times of stage {stage} on the saved funnel."
    return job


plan_stage1 = _plan_stage(1)
plan_stage2 = _plan_stage(2)
plan_stage3 = _plan_stage(3)
plan_stage4 = _plan_stage(4)


def resolve_final_status(spark, folder):
    return _status(_t(spark, folder, "funnel"))


# ---- worklist ---------------------------------------------------------------

def open_leads(spark, folder):
    return _open(_t(spark, folder, "funnel"))


def current_task(spark, folder):
    return _current_task(_t(spark, folder, "funnel"))


def handoff_link(spark, folder):
    return _handoff(_t(spark, folder, "funnel"))


def completion_link(spark, folder):
    return _completion(_t(spark, folder, "funnel"))


def build_worklist(spark, folder):
    """Replace the stored worklist of ``folder`` as a whole; :func:`stored_worklist` reads it."""
    place = kept_folder(spark, "worklist", folder)
    number = max([int(name) for name in _finished(spark, place)], default=0) + 1
    write_table(_worklist(_t(spark, folder, "funnel")), table_path(f"{place}/{number:08d}", "worklist"))
    return stored_worklist(spark, folder)


def _finished(spark, place):
    fs = HadoopFS(spark)
    return [name for name in fs.list_dirs(place) if fs.exists(f"{table_path(f'{place}/{name}', 'worklist')}/_SUCCESS")]


def stored_worklist(spark, folder):
    """The worklist that :func:`build_worklist` stored last. A new one takes over in the moment it is complete."""
    place = kept_folder(spark, "worklist", folder)
    return _t(spark, f"{place}/{max(_finished(spark, place))}", "worklist")


# ---- whole runs -------------------------------------------------------------

RUN_TABLES = ("leads", "responses", "stage2_responses", "holidays", "partners", "funnel", "latest_responses", "partner_leads")


def _store(spark: SparkSession, job: str) -> StateStore:
    return StateStore(spark, job_folder(spark, job))


def ingest_phase(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Route, merge and fill on the saved state; writes the three ingest outputs."""
    store = _store(spark, "ingest_phase")
    run = store.new_attempt(1)
    out = runs.run_ingest(spark, FunnelInputs.load(spark, folder), FunnelState.load(spark, folder), run, cfg)
    return out.funnel


def plan_phase(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Status, due times and status again on the saved funnel; writes the planned funnel."""
    planned = runs.plan(_t(spark, folder, "funnel"), _t(spark, folder, "holidays"), cfg)
    return _publish(spark, planned, "plan_phase", "funnel")


def refresh_funnel(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    """One incremental run on the saved state; publishes all four outputs as a new run."""
    store = _store(spark, "refresh_funnel")
    run = runs.run_refresh(spark, FunnelInputs.load(spark, folder), FunnelState.load(spark, folder), store, 1, cfg)
    return store.table(run, "funnel")


def initial_load(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    """First run from empty state over the whole history."""
    store = _store(spark, "initial_load")
    run = runs.run_refresh(spark, FunnelInputs.load(spark, folder), FunnelState.empty(spark), store, 1, cfg)
    return store.table(run, "funnel")


def resume_interrupted_refresh(spark, folder, state_root: str | None = None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Finish the run that follows the saved state of ``folder``.

    The run store defaults to a folder that depends on the input files alone, so
    calling the job again after a stop, in a new session too, finds the earlier
    attempts: an uncommitted attempt is ignored and the run redone; a committed run is
    returned unchanged. Changed inputs or a newer saved state start a new run.
    """
    if state_root is None:
        state_root = kept_folder(spark, "resume", folder, *RUN_TABLES)
    store = StateStore(spark, state_root)
    run = runs.resume_refresh(spark, FunnelInputs.load(spark, folder), FunnelState.load(spark, folder), store, 1, cfg)
    return store.table(run, "funnel")


def step_durations(spark, folder):
    return reports.step_durations(_t(spark, folder, "run_log"))


# ---- reports ----------------------------------------------------------------

def funnel_conversion(spark, folder):
    return reports.funnel_conversion(_t(spark, folder, "funnel"))


def cohort_conversion(spark, folder):
    return reports.cohort_conversion(_t(spark, folder, "funnel"))


def monthly_lead_intake(spark, folder):
    return reports.monthly_lead_intake(_t(spark, folder, "leads"))


def partner_lead_summary(spark, folder):
    return reports.partner_lead_summary(_t(spark, folder, "leads"), _t(spark, folder, "partners"))


def time_to_stage(spark, folder):
    return reports.time_to_stage(_t(spark, folder, "funnel"))


def stage_punctuality(spark, folder):
    return reports.stage_punctuality(_t(spark, folder, "funnel"))


def lost_reasons(spark, folder):
    return reports.lost_reasons(_t(spark, folder, "latest_responses"))


def salesperson_performance(spark, folder):
    return reports.salesperson_performance(_t(spark, folder, "funnel"))


def _answers(spark, folder):
    return _unified(_t(spark, folder, "responses"), _t(spark, folder, "stage2_responses"))


def lead_timeline(spark, folder):
    return reports.lead_timeline(_answers(spark, folder))


def response_revisions(spark, folder):
    return reports.response_revisions(_answers(spark, folder))


def first_response_per_step(spark, folder):
    return reports.first_response_per_step(_answers(spark, folder))


def overdue_tasks(spark, folder):
    return reports.overdue_tasks(_t(spark, folder, "funnel"))


def salesperson_workload(spark, folder):
    return reports.salesperson_workload(_t(spark, folder, "funnel"))


def tasks_due_per_day(spark, folder):
    return reports.tasks_due_per_day(_t(spark, folder, "funnel"))


# ---- checks -----------------------------------------------------------------

def working_day_lookup(spark, folder):
    return checks.working_day_lookup(_t(spark, folder, "leads"), _t(spark, folder, "holidays"))


def working_calendar(spark, folder):
    return checks.working_calendar_span(_t(spark, folder, "leads"), _t(spark, folder, "holidays"))


def plan_consistency_check(spark, folder):
    return checks.plan_consistency_check(_t(spark, folder, "funnel"), _t(spark, folder, "holidays"))


def stage_anomalies(spark, folder):
    return checks.stage_anomalies(_t(spark, folder, "funnel"))


def duplicate_lead_report(spark, folder):
    return checks.duplicate_lead_report(_t(spark, folder, "leads"))


def recaptured_leads(spark, folder):
    return checks.recaptured_leads(_t(spark, folder, "leads"))


def orphan_responses(spark, folder):
    return checks.orphan_responses(_answers(spark, folder), _t(spark, folder, "leads"))


def responses_before_capture(spark, folder):
    return checks.responses_before_capture(_answers(spark, folder), _t(spark, folder, "leads"))


def near_partner_names(spark, folder):
    return checks.near_partner_names(_t(spark, folder, "leads"), _t(spark, folder, "partners"))


def unrouted_lead_types(spark, folder):
    return checks.unrouted_lead_types(_t(spark, folder, "leads"))


def latest_state_drift(spark, folder):
    return checks.latest_state_drift(
        _t(spark, folder, "latest_responses"), _t(spark, folder, "responses"), _t(spark, folder, "stage2_responses")
    )


def unfinished_steps(spark, folder):
    return checks.unfinished_steps(_t(spark, folder, "run_log"))


def leads_in_both_tables(spark, folder):
    return checks.leads_in_both_tables(_t(spark, folder, "partner_leads"), _t(spark, folder, "funnel"))


def input_integrity_report(spark, folder):
    return checks.input_integrity_report(
        _t(spark, folder, "leads"), _t(spark, folder, "responses"), _t(spark, folder, "stage2_responses")
    )


def quarantine_unroutable_leads(spark, folder):
    df = checks.quarantine_unroutable_leads(_t(spark, folder, "leads"))
    return _publish(spark, df, "quarantine_unroutable_leads", "quarantined_leads")


# ---- estimates ----------------------------------------------------------------

def approx_distinct_leads_per_month(spark, folder):
    return estimates.approx_distinct_leads_per_month(_t(spark, folder, "leads"))


def approx_latency_quantiles(spark, folder):
    return estimates.approx_latency_quantiles(_answers(spark, folder), _t(spark, folder, "leads"))


def approx_top_companies(spark, folder):
    return estimates.approx_top_companies(_t(spark, folder, "leads"))


def audit_sample(spark, folder, seed: int = 42):
    return estimates.audit_sample(_t(spark, folder, "funnel"), 0.01, seed)


# ---- run audits -------------------------------------------------------------

def funnel_changes_audit(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    from .plans.audit import funnel_changes_audit as audit

    return audit(_t(spark, folder, "funnel"), refresh_funnel(spark, folder, cfg))


def worklist_diff(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    from .plans.audit import worklist_diff as diff

    return diff(_t(spark, folder, "funnel"), refresh_funnel(spark, folder, cfg))


# ---- streaming ----------------------------------------------------------------

def stream_route_leads(spark, folder):
    from .streaming.jobs import stream_route_leads as run

    return run(spark, folder, _t(spark, folder, "funnel"), _t(spark, folder, "partners"), kept_folder(spark, "stream-route", folder, "funnel", "partners"))


def stream_latest_responses(spark, folder):
    from .streaming.jobs import stream_latest_responses as run

    return run(spark, folder, _t(spark, folder, "latest_responses"), kept_folder(spark, "stream-latest-responses", folder, "latest_responses"))


def stream_hourly_response_counts(spark, folder):
    from .streaming.jobs import stream_hourly_response_counts as run

    return run(spark, folder, kept_folder(spark, "stream-hourly", folder))


def stream_overdue_alerts(spark, folder):
    from .streaming.alerts import stream_overdue_alerts as run

    return run(spark, folder, kept_folder(spark, "stream-alerts", folder))


def stream_funnel_refresh(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    from .streaming.jobs import stream_funnel_refresh as run

    return run(
        spark, folder, FunnelState.load(spark, folder), _t(spark, folder, "holidays"), _t(spark, folder, "partners"),
        kept_folder(spark, "stream-funnel-refresh", folder, "funnel", "latest_responses", "partner_leads", "holidays", "partners"), cfg,
    )


# ---- entity resolution and scoring -------------------------------------------

def near_duplicate_leads(spark, folder):
    from .operators.resolution import near_duplicate_leads as resolve

    return resolve(_t(spark, folder, "leads"))


def qualification_propensity(spark, folder):
    from .operators.scoring import qualification_propensity as score

    return score(_t(spark, folder, "funnel"), _t(spark, folder, "latest_responses"), _t(spark, folder, "leads"))


def backfill_daily_runs(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    """One run per calendar day from empty state; returns the final funnel.

    Called again after a stop, in a new session too, the job goes on from its last complete
    round. Changed inputs or another configuration start a new replay.
    """
    from .plans.backfill import MultipleMatchError, certain_stage3_conflicts, replay_by_events

    inputs = FunnelInputs.load(spark, folder)
    hit = certain_stage3_conflicts(inputs, cfg).orderBy("day", "lead_id").first()
    if hit is not None:
        raise MultipleMatchError(f"the run of {hit['day']} plans stage 3 of lead {hit['lead_id']} several times")
    rules = hashlib.sha256(repr(cfg).encode("utf-8")).hexdigest()[:8]
    place = kept_folder(spark, f"backfill-{rules}", folder, "leads", "responses", "stage2_responses", "holidays", "partners")
    return replay_by_events(spark, inputs, StateStore(spark, place), cfg).funnel


def salesperson_punctuality(spark, folder):
    return reports.salesperson_punctuality(_t(spark, folder, "funnel"))


# ---- history, run preparation and copies ---------------------------------------

LAST_FULL_DAY = dt.date(2024, 9, 29)  # of the saved funnel


def lead_state_history(spark, folder):
    return history.lead_state_history(_t(spark, folder, "latest_versions"))


def outdated_stage_answers(spark, folder):
    return history.outdated_stage_answers(_t(spark, folder, "funnel"), pick_latest_responses(spark, folder))


def backlog_history(spark, folder, last_day: dt.date = LAST_FULL_DAY):
    return history.backlog_history(_t(spark, folder, "funnel"), last_day)


def step_throughput(spark, folder):
    return history.step_throughput(_t(spark, folder, "run_log"), _t(spark, folder, "run_writes"))


def run_blocking_leads(spark, folder, out: str | None = None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Lead ids whose several plans would stop the next run.

    Below ``out``, by default a fresh folder, their leads go to ``blocked/leads.parquet``
    for correction and all others to ``input/leads.parquet`` for the run.
    """
    out = out or job_folder(spark, "run_blocking_leads")
    leads = _t(spark, folder, "leads")
    listed = several_plans(ingest_phase(spark, folder, cfg), _t(spark, folder, "holidays"), cfg)
    write_table(listed, table_path(out, "several_plans"))
    listed = spark.read.schema(listed.schema).parquet(table_path(out, "several_plans"))
    write_table(leads.join(listed, "lead_id", "left_semi"), table_path(f"{out}/blocked", "leads"))
    write_table(leads.join(listed, "lead_id", "left_anti"), table_path(f"{out}/input", "leads"))
    return listed


def analytics_copy(spark, folder, secret: bytes | None = None, out: str | None = None):
    """Write the funnel and both answer logs without personal data; returns the funnel copy.

    The same ``secret`` gives the same keys in a later run. Without one, a random secret
    is used and forgotten, so that the copies can be joined only with each other.
    """
    secret, out = secret or secrets.token_bytes(32), out or job_folder(spark, "analytics_copy")
    copies = {}
    for name in ("responses", "stage2_responses", "funnel"):
        copy = pseudonymised(_t(spark, folder, name), secret)
        write_table(copy, table_path(out, name))
        copies[name] = spark.read.schema(copy.schema).parquet(table_path(out, name))
    return copies["funnel"]


PERSONAL_TABLES = ("leads", "funnel", "partner_leads", "responses", "stage2_responses", "latest_responses", "latest_versions")


def erase_personal_data(spark, folder, requests: DataFrame, out: str | None = None):
    """Write all tables that know of people without the data of those whose ``email`` is in ``requests``.

    The cleaned tables go below ``out``, by default a fresh folder; the stored ones stay
    until they are replaced by them. Returns the report of erased rows, which holds lead
    ids and no personal data. It is written last, so that it exists only beside all tables.
    """
    out = out or job_folder(spark, "erase_personal_data")
    tables = {name: _t(spark, folder, name) for name in PERSONAL_TABLES}
    ids = table_path(out, "affected_leads")
    write_table(affected_leads(tables, requests), ids)
    affected = spark.read.schema("lead_id string").parquet(ids)
    for name, table in tables.items():
        write_table(without_personal_data(table, affected, requests), table_path(out, name))
    report = erased_rows(tables, affected, requests)
    write_table(report, table_path(out, "erased_rows"))
    return spark.read.schema(report.schema).parquet(table_path(out, "erased_rows"))


def repair_funnel(spark, folder, out: str | None = None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Write the funnel as corrected answers and today's holidays would have it, and its worklist, below ``out``."""
    out = out or job_folder(spark, "repair_funnel")
    repaired = _repair(*[_t(spark, folder, name) for name in ("funnel", "responses", "stage2_responses", "holidays")], cfg)
    write_table(repaired, table_path(out, "funnel"))
    funnel = _t(spark, out, "funnel")
    write_table(_worklist(funnel, cfg), table_path(out, "worklist"))
    return funnel


# ---- stored answers, forecasts, balance and intake ------------------------------

AS_OF = dt.datetime(2024, 9, 30)  # the saved funnel holds what was known before


def answers_with_stored_state(spark, folder):
    return _with_stored_state(_answers(spark, folder), _t(spark, folder, "latest_versions"))


def stage_reach_curve(spark, folder, as_of: dt.datetime = AS_OF, cfg: FunnelConfig = DEFAULT_CONFIG):
    return forecast.stage_reach_curve(_t(spark, folder, "funnel"), as_of, cfg)


def completion_forecast(spark, folder, as_of: dt.datetime = AS_OF, cfg: FunnelConfig = DEFAULT_CONFIG):
    return forecast.completion_forecast(_t(spark, folder, "funnel"), _t(spark, folder, "responses"), as_of, cfg=cfg)


def balance_open_tasks(spark, folder, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _balance(_t(spark, folder, "funnel"), cfg)


def unusual_intake_days(spark, folder):
    return intake.unusual_intake_days(_t(spark, folder, "leads"))


def consolidate_leads(spark, folder, out: str | None = None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """One clean row per lead, written to ``leads.parquet`` below ``out`` as input for the next run."""
    out = out or job_folder(spark, "consolidate_leads")
    write_table(intake.consolidate_leads(_t(spark, folder, "leads"), _t(spark, folder, "partners"), cfg), table_path(out, "leads"))
    return _t(spark, out, "leads")
