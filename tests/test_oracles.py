"""Every job with a reference statement agrees with DuckDB on the same tables."""

import pytest

from compare import diff, duck
from leadflow import jobs
from leadflow.oracles import oracle_queries

ORACLES = oracle_queries()
ORDERED = {"step_durations"}


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_matches_reference(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    sql = ORACLES[name]
    try:
        duck(folder, sql)
        expected_error = None
    except Exception as e:
        expected_error = e
    if expected_error is not None:
        # Both engines must refuse the input, and for the same reason: a plan with several matches.
        assert "several" in str(expected_error).lower() or "more than one row" in str(expected_error).lower(), expected_error
        with pytest.raises(Exception, match="several stage-3 plans|stage-4 plans of several"):
            _job(name)(spark, folder).collect()
        return
    assert diff(_job(name)(spark, folder), folder, sql, ordered=name in ORDERED) == ""
