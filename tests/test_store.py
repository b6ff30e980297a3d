"""Runs publish all four outputs together, or nothing."""

from datetime import datetime

import pytest

from builders import  lead
from leadflow.plans.refresh import resume_refresh, run_refresh


def test_overwrite_of_own_input_is_refused(spark, tmp_path):
    from leadflow.sources.tables import write_table

    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(path), path, mode="overwrite")
