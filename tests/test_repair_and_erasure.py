"""Repairing a stored funnel and erasing people from all tables. People and answers are made up."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import CAPTURE, funnel_rows, holidays_df, latest_df, lead, leads_df, responses_df, stage2_df
from compare import canon
from leadflow import jobs
from leadflow.operators.repair import repair_funnel
from leadflow.sources.schemas import TABLE_SCHEMAS
from leadflow.sources.tables import load_table, table_path

ANSWERED = datetime(2024, 1, 8, 9, 20, 30)  # a Monday


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_second_repair_changes_nothing(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rest = [load_table(spark, folder, name) for name in ("responses", "stage2_responses", "holidays")]
    once = jobs.repair_funnel(spark, folder)
    assert canon(repair_funnel(once, *rest).collect()) == canon(once.collect())


def test_repaired_cells(spark, tmp_path):
    old = {"created_at": CAPTURE, "stage1_planned_at": datetime(2020, 1, 1), "stage1_reason": "old", "final_status": "kept"}
    rows = funnel_rows(
        spark,
        {"lead_id": "full", "lead_type": "NBD-IN", **old},
        {"lead_id": "entry", "lead_type": "CRR-NG", **old},
        {"lead_id": "short", "lead_type": "NBD-CRR-IN", "stage3_status": "Qualified", "stage3_actual_at": ANSWERED, **old},
        {"lead_id": "other", "lead_type": "nbd-in", **old},
        {"lead_id": None, "lead_type": "NBD-IN", **old},
    )
    answers = responses_df(
        spark,
        ("full", "LC1", ANSWERED, "Qualified", None),
        ("full", "LC1", datetime(2024, 1, 6), "Lost", "corrected later"),
        ("entry", "LC3", ANSWERED, "Qualified", None),
        ("entry", "LC1", ANSWERED, "Qualified", None),  # no stage of this track
        ("short", "LC3", None, "Lost", "without a time"),
        ("other", "LC1", ANSWERED, "Qualified", None),
    )
    got = {r["lead_id"]: r for r in repair_funnel(rows, answers, stage2_df(spark), holidays_df(spark, [date(2024, 1, 9)])).collect()}
    full = got["full"]
    assert (full["stage1_actual_at"], full["stage1_status"], full["stage1_reason"]) == (ANSWERED, "Qualified", None)
    assert full["stage1_planned_at"] == datetime(2024, 1, 8, 10, 30)  # the Monday after a Friday
    assert full["stage2_planned_at"] == datetime(2024, 1, 10, 9, 20)  # the 9th is a holiday
    assert full["stage3_planned_at"] is None and full["final_status"] == "Qualified"
    entry = got["entry"]
    assert entry["stage4_planned_at"] == datetime(2024, 1, 8, 10, 30) and entry["stage3_status"] == "Qualified"
    assert entry["stage1_planned_at"] is None and entry["stage1_status"] is None and entry["final_status"] == "Completed"
    short = got["short"]
    assert short["stage3_status"] == "Qualified" and short["stage3_planned_at"] == datetime(2024, 1, 15, 10, 30)
    assert short["stage4_planned_at"] == datetime(2024, 1, 10, 9, 20)
    for lead_id in ("other", None):
        assert (got[lead_id]["stage1_planned_at"], got[lead_id]["stage1_status"], got[lead_id]["final_status"]) == (datetime(2020, 1, 1), None, "kept")


def _store(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))


def test_erased_people_are_gone_from_all_tables(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    answer = (ANSWERED, "Qualified", "she is ill")
    _store(
        src,
        leads=leads_df(spark, lead(lead_id="A", email=" Ann@Corp.invalid "), lead(lead_id="A", email="other@corp.invalid"), lead(lead_id="B", email="  "), lead(lead_id=None, email="ann@corp.invalid"), lead(lead_id=None, email=None)),
        partner_leads=leads_df(spark, lead(lead_id="C", email="ANN@corp.invalid")),
        funnel=funnel_rows(spark, {"lead_id": "A", "email": None, "phone": "1", "stage1_reason": "ill", "company": "Acme"}, {"lead_id": "B", "phone": "2"}),
        responses=responses_df(spark, ("A", "LC1", *answer), ("B", "LC1", *answer), (None, "LC1", *answer)),
        stage2_responses=stage2_df(spark, ("C", *answer), ("C", *answer)),
        latest_responses=latest_df(spark, ("A", "LC1", *answer)),
        latest_versions=spark.createDataFrame([], TABLE_SCHEMAS["latest_versions"]),
    )
    requests = spark.createDataFrame([("ann@corp.invalid ",), ("ANN@corp.invalid",), (None,), (" ",)], "email string")
    report = jobs.erase_personal_data(spark, src, requests, out)
    assert canon(report.collect()) == canon(
        [("leads", "A", 2), ("leads", None, 1), ("partner_leads", "C", 1), ("funnel", "A", 1), ("responses", "A", 1), ("stage2_responses", "C", 2), ("latest_responses", "A", 1)]
    )
    personal = {"contact_name", "phone", "email", "description", "reason", *[f"stage{n}_reason" for n in (1, 2, 3, 4)]}
    for name in jobs.PERSONAL_TABLES:
        before, after = load_table(spark, src, name), load_table(spark, out, name)
        rest = [c for c in before.columns if c not in personal]
        assert canon(after.select(*rest).collect()) == canon(before.select(*rest).collect())
        if "email" in after.columns:
            assert after.where(F.lower(F.trim("email")) == "ann@corp.invalid").count() == 0
        hit = after.where(F.col("lead_id").isin("A", "C")).select(*[c for c in after.columns if c in personal])
        assert all(v is None for r in hit.collect() for v in r)
    assert [r["reason"] for r in load_table(spark, out, "responses").where("lead_id is null or lead_id = 'B'").collect()] == ["she is ill"] * 2
    assert load_table(spark, out, "leads").where("lead_id is null and phone is not null").count() == 1


def test_nobody_asks(spark, small, tmp_path):
    nobody = spark.createDataFrame([], "email string")
    assert jobs.erase_personal_data(spark, small, nobody, str(tmp_path / "out")).count() == 0
    assert canon(load_table(spark, str(tmp_path / "out"), "funnel").collect()) == canon(load_table(spark, small, "funnel").collect())
