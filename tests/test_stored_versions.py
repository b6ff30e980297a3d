"""Questions about stored versions are answered alike for busy and ordinary leads, and rows are shuffled once.
Leads and answers are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from builders import latest_df
from compare import canon

from leadflow.operators.history import lead_state_history
from leadflow.operators.skew import busy_leads
from leadflow.operators.stored_state import answers_with_stored_state
from leadflow.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1, 9)


def versions_df(spark, *rows):
    """rows of (lead_id, step, responded_at, status, reason, run_id, stored_at)."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS["latest_versions"])


def at(days, hours=0):
    return START + timedelta(days=days, hours=hours)


def shuffled_rows(df) -> int:
    """Rows that all shuffles of the plan wrote."""
    df.collect()

    def visit(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return visit(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(visit(node.children().apply(i)) for i in range(node.children().size()))

    return visit(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def many(spark):
    """One version of each of 5,000 leads, and 1,000 versions of one lead on ten days."""
    ordinary = [(f"L{n}", "LC1", at(0), "Qualified", None, 1, at(n % 9)) for n in range(5000)]
    busy = [("BUSY", "LC1", at(0), "Lost", f"r{n}", n, at(n % 10) + timedelta(seconds=n)) for n in range(1000)]
    return versions_df(spark, *ordinary, *busy).repartition(4).localCheckpoint()


def test_busy_leads_are_found(spark, many):
    assert "BUSY" in busy_leads(many) and len(busy_leads(many)) <= 200
    assert busy_leads(versions_df(spark)) == []


@pytest.mark.parametrize("listed", [None, []])
def test_history_of_odd_rows(spark, monkeypatch, listed):
    if listed is not None:
        monkeypatch.setattr("leadflow.operators.history.busy_leads", lambda rows: listed)
    versions = versions_df(
        spark,
        ("A", "LC1", at(0), "Lost", "x", 1, at(0)),
        ("A", "LC1", at(0), "Lost", "x", 1, at(0)),  # a repeated row
        ("A", "LC1", at(0), "Lost", None, 1, at(0)),  # stored at the same time
        ("A", "LC1", None, None, None, 2, at(2)),
        ("A", "LC1", at(-5), "Qualified", None, 3, at(2, 1)),  # later on the same day, though an older answer
        ("B", None, at(0), "", "", 1, at(3)),
        ("C", "LC1", at(0), "Lost", None, 1, None),
        (None, "LC1", at(0), "Lost", None, 1, at(4)),
    )
    day = lambda n: date(2024, 3, 1 + n)
    want = [("A", "LC1", day(n), at(0), "Lost", "x") for n in (0, 1)] + [("A", "LC1", day(n), at(-5), "Qualified", None) for n in (2, 3, 4)]
    want += [("B", None, day(n), at(0), "", "") for n in (3, 4)]
    assert canon(lead_state_history(versions).collect()) == canon(want)
    assert lead_state_history(versions.limit(0)).collect() == []


def test_history_shuffles_ordinary_leads_once(many):
    assert shuffled_rows(lead_state_history(many)) < 1.2 * 5000


@pytest.mark.parametrize("listed", [["A", "B"], []])
def test_stored_state_of_odd_answers(spark, monkeypatch, listed):
    monkeypatch.setattr("leadflow.operators.stored_state.busy_leads", lambda rows: listed)
    midnight = datetime(2024, 3, 3)
    versions = versions_df(
        spark,
        ("A", "LC1", at(0), "Lost", None, 1, at(0)),
        ("A", "LC1", at(0), "Lost", None, 1, at(0)),  # a repeated row
        ("A", "LC1", None, "Won", None, 9, at(0)),  # stored at the same time, without an answer time
        ("A", "LC1", at(-5), None, None, 2, midnight),  # an older answer
        ("B", None, at(0), "Lost", None, 1, at(0)),
        ("C", "LC1", at(0), "Lost", None, 1, None),
        (None, "LC1", at(0), "Lost", None, 1, at(0)),
    )
    first, second, none = (1, at(0), "Lost", None), (2, at(-5), None, None), (None,) * 4
    want = [
        ("A", "LC1", at(0), "x", None, *none),  # given when the first version was stored
        ("A", "LC1", at(0, 1), "x", None, *first),
        ("A", "LC1", at(0, 1), "x", None, *first),
        ("A", "LC1", midnight, None, "y", *first),
        ("A", "LC1", at(6), "x", None, *second),
        ("A", "LC2", at(6), "x", None, *none),
        ("C", "LC1", at(6), "x", None, *none),
    ]
    answers = latest_df(spark, *[row[:5] for row in want], (None, "LC1", at(6), "x", None), ("A", "LC1", None, "x", None))
    assert canon(answers_with_stored_state(answers, versions).collect()) == canon(want)
    assert answers_with_stored_state(answers.limit(0), versions).collect() == []
    assert canon(answers_with_stored_state(answers, versions.limit(0)).collect()) == canon([(*row[:5], *none) for row in want])


def test_stored_state_shuffles_ordinary_leads_once(many):
    answers = many.select("lead_id", "step", "responded_at", "status", "reason").where("lead_id != 'BUSY'")
    assert shuffled_rows(answers_with_stored_state(answers, many)) < 1.2 * (5000 + 6000)
