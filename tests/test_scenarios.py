"""Hand-made scenarios of the funnel rules, including multi-run state behaviour."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import (
    CAPTURE,
    PARTNER,
    empty_state,
    funnel_rows,
    inputs,
    lead,
    materialize,
)
from leadflow.functions.workdays import next_working_days, nth_within
from leadflow.operators.worklist import build_worklist
from leadflow.plans.refresh import ingest, plan
from leadflow.sources.tables import FunnelState


def run(spark, inp, state):
    """One run with pure functions; returns (next state, worklist rows)."""
    res = ingest(inp, state)
    funnel = materialize(plan(res.funnel, inp.holidays))
    nxt = FunnelState(funnel=funnel, latest_responses=materialize(res.latest_responses), partner_leads=materialize(res.partner_leads))
    return nxt, build_worklist(funnel).collect()


def only(rows):
    assert len(rows) == 1, rows
    return rows[0]


@pytest.mark.parametrize(
    "anchor,n,expected",
    [
        (datetime(2024, 1, 5, 10, 30, 45), 1, date(2024, 1, 8)),
        (datetime(2024, 1, 6, 23, 59, 59), 1, date(2024, 1, 8)),
        (datetime(2024, 1, 12, 8, 0, 0), 1, date(2024, 1, 16)),
        (datetime(2024, 1, 15, 0, 0, 0), 1, date(2024, 1, 16)),
        (datetime(2024, 1, 9, 14, 0, 59), 5, date(2024, 1, 17)),
        (datetime(2024, 1, 13, 9, 5, 0), 5, date(2024, 1, 22)),
        (datetime(2023, 12, 29, 17, 20, 0), 1, date(2024, 1, 2)),
        (datetime(2024, 2, 28, 12, 0, 0), 1, date(2024, 2, 29)),
    ],
)
def test_working_days(spark, anchor, n, expected):
    hol = spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 1, 15),), (date(2024, 1, 15),), (None,)], "holiday date")
    anchors = spark.createDataFrame([(anchor.date(),)], "anchor_date date")
    look = next_working_days(anchors, hol, 60, 5)
    got = look.select(nth_within(F.col("days"), F.col("anchor_date"), n, 60 if n == 5 else 30).alias("d")).collect()
    assert got[0]["d"] == expected


def test_no_working_day_in_horizon(spark):
    # every day of the horizon is a holiday
    hol = spark.createDataFrame([(date(2024, 3, d),) for d in range(2, 32)] + [(date(2024, 4, 1),)], "holiday date")
    anchors = spark.createDataFrame([(date(2024, 3, 1),)], "anchor_date date")
    look = next_working_days(anchors, hol, 30, 1)
    assert look.count() == 0


def test_one_lead_through_five_runs(spark):
    answers = []
    stage2 = []
    state = empty_state(spark)
    steps = [
        (None, "LC1", datetime(2024, 1, 8, 10, 30), "No Status Updated"),
        (("L1", "LC1", datetime(2024, 1, 8, 9, 15, 10), "Qualified", None), "LC2", datetime(2024, 1, 9, 9, 15), "Qualified"),
        (("L1", datetime(2024, 1, 9, 14, 0, 59), "Qualified", None), "LC3", datetime(2024, 1, 17, 14, 0), "Qualified"),
        (("L1", "LC3", datetime(2024, 1, 17, 16, 45), "Qualified", None), "LC4", datetime(2024, 1, 18, 16, 45), "Qualified"),
        (("L1", "LC4", datetime(2024, 1, 18, 11, 0), "Won", None), None, None, "Won"),
    ]
    for i, (new, step, due, final) in enumerate(steps, start=1):
        if new is not None:
            (stage2 if len(new) == 4 else answers).append(new)
        state, work = run(spark, inputs(spark, [lead()], answers, stage2), state)
        row = only(state.funnel.collect())
        assert row["final_status"] == final, i
        if step is None:
            assert work == []
            continue
        task = only(work)
        assert task["current_step"] == step and task["due_at"] == due
        if step == "LC1":
            assert task["handoff_link"] == ""
        if step == "LC2":
            assert task["completion_link"] == "https://forms.example.com/stage2-update?prefill=1&lead_id=L1&step=LC2"
        if step == "LC4":
            link = task["handoff_link"]
            assert link.startswith("https://forms.example.com/handoff-full?prefill=1&lead_id=L1&company=Acme Ltd")
            assert link.count("&") == 14 and link.endswith("&customer_type=customer_type-x")


def test_routing_exact_partner_names(spark):
    rows = [
        lead(lead_id="P1", company=PARTNER),
        lead(lead_id="P2", company=PARTNER.upper()),
        lead(lead_id="P3", company=PARTNER + " "),
        lead(lead_id="P4", company=PARTNER, created_at=None),
        lead(lead_id="P5", company=None),
    ]
    res = ingest(inputs(spark, rows), empty_state(spark))
    assert sorted(r["lead_id"] for r in res.partner_leads.collect()) == ["P1"]
    assert sorted(r["lead_id"] for r in res.funnel.collect()) == ["P2", "P3"]


def test_lc2_in_main_log_is_ignored(spark):
    inp = inputs(spark, [lead()], [("L1", "LC2", datetime(2024, 1, 8), "Qualified", None)])
    res = ingest(inp, empty_state(spark))
    assert res.latest_responses.count() == 0


def test_untracked_type_never_progresses(spark):
    inp = inputs(spark, [lead(lead_type="nbd-in")], [("L1", "LC1", datetime(2024, 1, 8), "Qualified", None)])
    state, work = run(spark, inp, empty_state(spark))
    row = only(state.funnel.collect())
    assert row["stage1_actual_at"] is None and row["stage1_planned_at"] is None and work == []


def test_short_lead_is_planned_at_stage3(spark):
    state, work = run(spark, inputs(spark, [lead(lead_type="NBD-CRR-IN")]), empty_state(spark))
    row = only(state.funnel.collect())
    assert row["stage3_planned_at"] == datetime(2024, 1, 12, 10, 30)
    assert row["final_status"] == "No Status Updated"
    assert only(work)["current_step"] == "LC3"


def test_null_id_is_added_every_run(spark):
    inp = inputs(spark, [lead(lead_id=None)])
    state, work = run(spark, inp, empty_state(spark))
    state, work = run(spark, inp, state)
    rows = state.funnel.collect()
    assert len(rows) == 2 and all(r["stage1_planned_at"] is None for r in rows) and work == []


def test_versions_of_one_key(spark):
    a = lead(phone="111")
    b = lead(phone="222")
    state, _ = run(spark, inputs(spark, [a, a, b]), empty_state(spark))
    assert sorted(r["phone"] for r in state.funnel.collect()) == ["111", "222"]
    c = lead(lead_id="L2", phone="333")
    state, _ = run(spark, inputs(spark, [c]), empty_state(spark))
    state, _ = run(spark, inputs(spark, [lead(lead_id="L2", phone="444")]), state)
    assert [r["phone"] for r in state.funnel.collect()] == ["333"]


def test_tie_goes_to_greater_status(spark):
    t = datetime(2024, 1, 8, 9, 0)
    inp = inputs(spark, [lead()], [("L1", "LC1", t, "Lost", None), ("L1", "LC1", t, "Qualified", None)])
    res = ingest(inp, empty_state(spark))
    assert only(res.latest_responses.collect())["status"] == "Qualified"


def test_older_candidate_overwrites_when_status_differs(spark):
    from builders import latest_df
    from leadflow.operators.responses import merge_latest_responses, pick_latest_responses

    stored = latest_df(spark, ("L1", "LC1", datetime(2024, 1, 9), "Qualified", None))
    inp = inputs(spark, [lead()], [("L1", "LC1", datetime(2024, 1, 8), "Lost", None)])
    merged = merge_latest_responses(stored, pick_latest_responses(inp.responses, inp.stage2_responses))
    row = only(merged.collect())
    assert (row["responded_at"], row["status"]) == (datetime(2024, 1, 8), "Lost")

    same = datetime(2024, 1, 9)
    for stored_row, cand in [
        (("L1", "LC1", same, None, None), ("L1", "LC1", same, "Qualified", None)),
        (("L1", "LC1", same, "Qualified", None), ("L1", "LC1", same, "Qualified", "")),
    ]:
        inp = inputs(spark, [lead()], [cand])
        merged = merge_latest_responses(latest_df(spark, stored_row), pick_latest_responses(inp.responses, inp.stage2_responses))
        assert tuple(only(merged.collect())) == stored_row


def test_stage_cells_are_write_once(spark):
    first = [("L1", "LC1", datetime(2024, 1, 8, 9, 0), "Qualified", None)]
    state, _ = run(spark, inputs(spark, [lead()], first), empty_state(spark))
    later = first + [("L1", "LC1", datetime(2024, 1, 9, 9, 0), "Lost", "price")]
    state, _ = run(spark, inputs(spark, [lead()], later), state)
    row = only(state.funnel.collect())
    assert row["stage1_actual_at"] == datetime(2024, 1, 8, 9, 0)
    assert row["stage1_status"] == "Qualified" and row["stage1_reason"] == "price"
    assert only(state.latest_responses.collect())["status"] == "Lost"


def test_entry_status_missing_is_never_filled(spark):
    e = lead(lead_type="CRR-NG")
    state, _ = run(spark, inputs(spark, [e], [("L1", "LC4", datetime(2024, 1, 8), None, None)]), empty_state(spark))
    answers = [("L1", "LC4", datetime(2024, 1, 8), None, None), ("L1", "LC4", datetime(2024, 1, 9), "Won", None)]
    state, work = run(spark, inputs(spark, [e], answers), state)
    row = only(state.funnel.collect())
    assert row["stage4_status"] is None and row["final_status"] == "Completed" and work == []


def test_plans_never_move(spark):
    state, _ = run(spark, inputs(spark, [lead()]), empty_state(spark))
    inp = inputs(spark, [lead()], holidays=[date(2024, 1, 1), date(2024, 1, 15), date(2024, 1, 8)])
    state, _ = run(spark, inp, state)
    assert only(state.funnel.collect())["stage1_planned_at"] == datetime(2024, 1, 8, 10, 30)


@pytest.mark.parametrize("s2,planned", [("Unqualified", True), ("Lost", False), (None, False)])
def test_stage3_opens_unless_lost(spark, s2, planned):
    answers = [("L1", "LC1", datetime(2024, 1, 8, 9, 0), "Qualified", None)]
    stage2 = [("L1", datetime(2024, 1, 9, 14, 0), s2, None)]
    state, work = run(spark, inputs(spark, [lead()], answers, stage2), empty_state(spark))
    row = only(state.funnel.collect())
    assert (row["stage3_planned_at"] is not None) == planned
    assert (len(work) == 1 and work[0]["current_step"] == "LC3") == planned


def test_skipped_stage_keeps_first_pass_status(spark):
    state, _ = run(spark, inputs(spark, [lead()]), empty_state(spark))
    answers = [("L1", "LC1", datetime(2024, 1, 8, 9, 0), "Unqualified", None)]
    stage2 = [("L1", datetime(2024, 1, 9, 14, 0), "Qualified", None)]
    state, work = run(spark, inputs(spark, [lead()], answers, stage2), state)
    row = only(state.funnel.collect())
    assert [row[f"stage{n}_planned_at"] is not None for n in (1, 2, 3, 4)] == [True, False, True, False]
    assert row["final_status"] == "Unqualified" and work == []
    # the same answers present from the first run: the first pass sees no plans
    state, _ = run(spark, inputs(spark, [lead()], answers, stage2), empty_state(spark))
    assert only(state.funnel.collect())["final_status"] is None


def test_entry_lead_without_answers(spark):
    state, work = run(spark, inputs(spark, [lead(lead_type="CRR-NG")]), empty_state(spark))
    row = only(state.funnel.collect())
    assert row["stage4_planned_at"] == datetime(2024, 1, 8, 10, 30) and row["final_status"] == "Completed"
    task = only(work)
    assert task["current_step"] == "LC4" and "&lead_type=NBD-CRR-IN&" in task["handoff_link"]
    assert task["handoff_link"].startswith("https://forms.example.com/handoff-entry?prefill=1")


def test_entry_lead_with_stage3_status_is_never_planned(spark):
    answers = [("L1", "LC3", datetime(2024, 1, 8, 9, 0), "Qualified", None)]
    state, work = run(spark, inputs(spark, [lead(lead_type="CRR-NG")], answers), empty_state(spark))
    row = only(state.funnel.collect())
    assert row["stage4_planned_at"] is None and row["final_status"] is None and work == []


def test_recaptured_full_lead_pools_stage1(spark):
    rows = [lead(), lead(created_at=datetime(2024, 1, 10, 12, 0, 30))]
    state, work = run(spark, inputs(spark, rows), empty_state(spark))
    got = sorted(r["stage1_planned_at"] for r in state.funnel.collect())
    assert got == [datetime(2024, 1, 8, 10, 30), datetime(2024, 1, 8, 12, 0)]
    assert len(work) == 2 and {w["lead_id"] for w in work} == {"L1"}


def test_recaptured_short_lead_fails(spark):
    rows = [lead(lead_type="NBD-CRR-IN"), lead(lead_type="NBD-CRR-IN", created_at=datetime(2024, 1, 10, 12, 0))]
    with pytest.raises(Exception, match="several stage-3 plans"):
        run(spark, inputs(spark, rows), empty_state(spark))


def test_stage4_types_conflict_fails(spark):
    rows = [lead(lead_type="CRR-NG"), lead(lead_type="NBD-CRR-OUT", created_at=datetime(2024, 1, 9, 8, 0))]
    answers = [("L1", "LC3", datetime(2024, 1, 9, 9, 0), "Qualified", None)]
    with pytest.raises(Exception, match="several lead types"):
        run(spark, inputs(spark, rows, answers), empty_state(spark))


def test_skipped_stage2_is_listed_unknown(spark):
    answers = [
        ("L1", "LC1", datetime(2024, 1, 8, 9, 0), "Qualified", None),
        ("L1", "LC3", datetime(2024, 1, 9, 9, 0), "Qualified", None),
    ]
    state, work = run(spark, inputs(spark, [lead()], answers), empty_state(spark))
    row = only(state.funnel.collect())
    assert [row[f"stage{n}_planned_at"] is not None for n in (1, 2, 3, 4)] == [True, True, False, True]
    task = only(work)
    assert task["current_step"] == "Unknown" and task["due_at"] is None and task["handoff_link"] != ""


def test_stage4_answer_does_not_close_open_stage1(spark):
    answers = [("L1", "LC4", datetime(2024, 1, 8, 9, 0), "Won", None)]
    _, work = run(spark, inputs(spark, [lead()], answers), empty_state(spark))
    assert only(work)["current_step"] == "LC1"


def test_completed_row_has_null_due_time(spark):
    t = datetime(2024, 1, 8, 9, 0)
    row = {
        "lead_id": "L9", "created_at": CAPTURE, "company": "Acme", "lead_type": "NBD-IN",
        "stage1_planned_at": t, "stage2_planned_at": t, "stage3_planned_at": t, "stage4_planned_at": t,
        "stage1_actual_at": t, "stage2_actual_at": t, "stage4_actual_at": t,
    }
    task = only(build_worklist(funnel_rows(spark, row)).collect())
    assert task["current_step"] == "Completed" and task["due_at"] is None


def test_link_values_are_not_escaped(spark):
    e = lead(lead_type="CRR-NG", company="A & B", phone=None)
    _, work = run(spark, inputs(spark, [e]), empty_state(spark))
    link = only(work)["handoff_link"]
    assert "&company=A & B&" in link and "&phone=&" in link


def test_rerun_on_own_output_adds_only_null_id_rows(spark):
    leads = [
        lead(),
        lead(lead_id="L2", lead_type="NBD-CRR-IN"),
        lead(lead_id="L3", lead_type="CRR-NG"),
        lead(lead_id=None),
    ]
    answers = [("L1", "LC1", datetime(2024, 1, 8, 9, 0), "Qualified", None), ("L2", "LC3", datetime(2024, 1, 9, 9, 0), "Lost", "price")]
    inp = inputs(spark, leads, answers)
    once, _ = run(spark, inp, empty_state(spark))
    twice, _ = run(spark, inp, once)

    def keyed(state):
        return sorted(tuple(r) for r in state.funnel.where(F.col("lead_id").isNotNull()).collect())

    assert keyed(once) == keyed(twice)
    assert twice.funnel.where(F.col("lead_id").isNull()).count() == 2 * once.funnel.where(F.col("lead_id").isNull()).count()
    assert sorted(map(tuple, once.latest_responses.collect())) == sorted(map(tuple, twice.latest_responses.collect()))
