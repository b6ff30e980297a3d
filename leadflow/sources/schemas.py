"""Declared schemas of every input, state and output table.

Every field is nullable: the inputs are dirty, and the state tables carry rows
with NULL ids by design. Timestamps are wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

LEAD_COLUMNS = (
    "lead_id",
    "created_at",
    "company",
    "contact_name",
    "phone",
    "email",
    "product",
    "description",
    "region",
    "lead_type",
    "source",
    "coordinator",
    "salesperson",
    "country",
    "city",
    "state",
    "industry",
    "customer_type",
)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEADS = _struct([(c, TS if c == "created_at" else S) for c in LEAD_COLUMNS])


def stage_columns(n: int) -> tuple[str, str, str, str]:
    return (
        f"stage{n}_planned_at",
        f"stage{n}_actual_at",
        f"stage{n}_status",
        f"stage{n}_reason",
    )


PROGRESS_COLUMNS = tuple(c for n in (1, 2, 3, 4) for c in stage_columns(n)) + ("final_status",)
FUNNEL_COLUMNS = LEAD_COLUMNS + PROGRESS_COLUMNS

FUNNEL = _struct(
    [(c, LEADS[c].dataType) for c in LEAD_COLUMNS]
    + [(c, TS if c.endswith("_at") else S) for c in PROGRESS_COLUMNS]
)

RESPONSES = _struct(
    [("lead_id", S), ("step", S), ("responded_at", TS), ("status", S), ("reason", S)]
)
STAGE2_RESPONSES = _struct([("lead_id", S), ("responded_at", TS), ("status", S), ("reason", S)])
LATEST = RESPONSES
HOLIDAYS = _struct([("holiday", T.DateType())])
PARTNERS = _struct([("company", S)])
RUN_LOG = _struct([("job_id", S), ("step", S), ("start_time", TS), ("end_time", TS)])

LATEST_VERSIONS = _struct([*[(f.name, f.dataType) for f in LATEST], ("run_id", T.LongType()), ("stored_at", TS)])
RUN_WRITES = _struct([("job_id", S), ("table_name", S), ("run_id", T.LongType()), ("rows_written", T.LongType())])

WORKLIST_COLUMNS = (
    "lead_id",
    "company",
    "contact_name",
    "email",
    "phone",
    "description",
    "country",
    "coordinator",
    "salesperson",
    "current_step",
    "due_at",
    "step_name",
    "instruction",
    "lead_type",
    "final_status",
    "source",
    "region",
    "product",
    "handoff_link",
    "completion_link",
)
WORKLIST = _struct([(c, TS if c == "due_at" else S) for c in WORKLIST_COLUMNS])

# Table name -> declared schema, for the tables a run reads or writes.
TABLE_SCHEMAS = {
    "leads": LEADS,
    "responses": RESPONSES,
    "stage2_responses": STAGE2_RESPONSES,
    "holidays": HOLIDAYS,
    "partners": PARTNERS,
    "partner_leads": LEADS,
    "funnel": FUNNEL,
    "latest_responses": LATEST,
    "latest_versions": LATEST_VERSIONS,
    "run_log": RUN_LOG,
    "run_writes": RUN_WRITES,
    "worklist": WORKLIST,
}
