"""Work survives its session, late answers don't win, and broken rules always stop a job."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

import pytest
from builders import funnel_rows, lead
from compare import canon
from pyspark.errors import PySparkException

from leadflow import jobs
from leadflow.operators.reports import stage_punctuality
from leadflow.sources.tables import load_table

ANOTHER_SESSION = """
import sys
from leadflow import jobs
from leadflow.session import build_session
spark = build_session("earlier", master="local[2]", **{"spark.checkpoint.dir": sys.argv[1], "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
jobs.stream_hourly_response_counts(spark, sys.argv[2]).count()
"""


def test_changed_tables_start_a_new_state(spark, small, tmp_path):
    folder = str(tmp_path)
    table = load_table(spark, small, "partners")
    table.write.parquet(f"{folder}/partners.parquet")
    first = jobs.kept_folder(spark, "resume", folder, "partners")
    assert jobs.kept_folder(spark, "resume", folder, "partners") == first
    table.limit(3).write.mode("overwrite").parquet(f"{folder}/partners.parquet")
    assert jobs.kept_folder(spark, "resume", folder, "partners") != first


def test_several_plans_stop_the_job_whatever_is_read(spark, odd):
    with pytest.raises(PySparkException, match="several stage-3 plans"):
        jobs.plan_stage3(spark, odd).count()


def test_punctuality_counts_stages_outside_the_track(spark):
    day = dt.datetime(2024, 5, 1)
    row = dict(lead_id="A", lead_type="NBD-CRR-IN", stage1_planned_at=day, stage1_actual_at=day)
    got = stage_punctuality(funnel_rows(spark, row)).collect()
    assert [(r["track"], r["stage"], r["answered"]) for r in got] == [("SHORT", 1, 1)]


def test_a_new_worklist_replaces_the_stored_one(spark, small, tmp_path):
    folder = str(tmp_path)
    funnel = load_table(spark, small, "funnel")
    funnel.write.parquet(f"{folder}/funnel.parquet")
    first = jobs.build_worklist(spark, folder)
    assert first.count() and canon(jobs.stored_worklist(spark, folder).collect()) == canon(first.collect())
    funnel.where("false").write.mode("overwrite").parquet(f"{folder}/funnel.parquet")
    assert jobs.build_worklist(spark, folder).count() == 0
    assert jobs.stored_worklist(spark, folder).count() == 0
