"""Leads that would stop a run are set aside so that it finishes, and copies for analysts still join."""

import datetime as dt

import pytest
from compare import canon
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.operators.planning import several_plans
from leadflow.operators.worklist import build_worklist
from leadflow.plans.refresh import ingest
from leadflow.sources.tables import FunnelInputs, FunnelState, load_table


@pytest.fixture(scope="module")
def cleaned(spark, medium, tmp_path_factory):
    """The tables without the ids that stop a run."""
    out, folder = (str(tmp_path_factory.mktemp(n)) for n in ("apart", "cleaned"))
    listed = jobs.run_blocking_leads(spark, medium, out)
    assert listed.count() and listed.groupBy("lead_id", "stage").count().where("count > 1").count() == 0
    with pytest.raises(PySparkException, match="several stage-3 plans"):
        jobs.refresh_funnel(spark, medium)
    leads = load_table(spark, medium, "leads")
    apart, rest = load_table(spark, f"{out}/blocked", "leads"), load_table(spark, f"{out}/input", "leads")
    assert canon(apart.union(rest).collect()) == canon(leads.collect())
    rest.write.parquet(f"{folder}/leads.parquet")
    load_table(spark, medium, "funnel").join(listed, "lead_id", "left_anti").write.parquet(f"{folder}/funnel.parquet")
    for name in set(jobs.RUN_TABLES) - {"leads", "funnel"}:
        load_table(spark, medium, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_run_finishes_without_them(spark, cleaned):
    assert jobs.run_blocking_leads(spark, cleaned).count() == 0
    new = jobs.refresh_funnel(spark, cleaned)
    assert new.count() > load_table(spark, cleaned, "funnel").count()
    resumed = jobs.resume_interrupted_refresh(spark, cleaned)
    assert canon(resumed.collect()) == canon(new.collect())
    assert jobs.funnel_changes_audit(spark, cleaned).count()
    before, after = ({(r["lead_id"], r["current_step"]) for r in build_worklist(f).collect()} for f in (load_table(spark, cleaned, "funnel"), new))
    want = [(*task, "opened") for task in after - before] + [(*task, "closed") for task in before - after]
    assert want and canon(jobs.worklist_diff(spark, cleaned).collect()) == canon(want)


def test_a_stream_over_all_rows_equals_one_run(spark, cleaned):
    assert canon(jobs.stream_funnel_refresh(spark, cleaned).collect()) == canon(jobs.refresh_funnel(spark, cleaned).collect())


def test_the_first_run_takes_every_lead(spark, cleaned, tmp_path):
    inputs, none = FunnelInputs.load(spark, cleaned), FunnelState.empty(spark)
    stops = several_plans(ingest(inputs, none).funnel, inputs.holidays)
    for name in jobs.RUN_TABLES:
        table = load_table(spark, cleaned, name)
        (table.join(stops, "lead_id", "left_anti") if name == "leads" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.initial_load(spark, str(tmp_path))
    leads, partners = load_table(spark, str(tmp_path), "leads"), load_table(spark, str(tmp_path), "partners")
    want = leads.where("created_at is not null and company is not null").distinct().join(partners, "company", "left_anti")
    assert canon(got.select("lead_id", "created_at", "phone").collect()) == canon(want.select("lead_id", "created_at", "phone").collect())
    assert got.where("stage1_planned_at is not null").count() and got.where("stage4_actual_at is not null").count()


def test_copies_join_like_the_originals(spark, small, tmp_path):
    secret = b"made up for this test"
    copy = jobs.analytics_copy(spark, small, secret, str(tmp_path))
    funnel, answers = load_table(spark, small, "funnel"), load_table(spark, small, "responses")
    hidden = spark.read.parquet(f"{tmp_path}/responses.parquet")
    assert hidden.columns == ["lead_key", "step", "responded_at", "status"]
    assert not {"contact_name", "phone", "email", "description", "stage1_reason", "lead_id"} & set(copy.columns)
    assert copy.join(hidden, "lead_key").count() == funnel.join(answers, "lead_id").count()
    assert copy.where("lead_key is null").count() == funnel.where("lead_id is null").count()
    assert copy.agg(F.count_distinct("lead_key")).first() == funnel.agg(F.count_distinct("lead_id")).first()
    assert canon(jobs.analytics_copy(spark, small, secret).collect()) == canon(copy.collect())
    assert not set(r[0] for r in jobs.analytics_copy(spark, small).where("lead_key is not null").select("lead_key").collect()) & set(r[0] for r in copy.select("lead_key").collect())
