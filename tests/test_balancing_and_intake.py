"""Even shares of open tasks with the fewest moves, and leads consolidated for the next run."""

from collections import Counter

import pytest
from builders import CAPTURE, funnel_rows, lead, leads_df, partners_df
from compare import canon

from leadflow import jobs
from leadflow.operators.balancing import TASK, balance_open_tasks
from leadflow.operators.intake import consolidate_leads, unusual_intake_days
from leadflow.operators.worklist import build_worklist
from leadflow.sources.tables import load_table


def most_that_can_stay(counts, people):
    """Salespeople keep up to their new count; the larger ones go where they keep a task."""
    total = sum(counts.values())
    base, more = divmod(total, len(people))
    own = [counts[p] for p in people]
    return sum(min(n, base) for n in own) + min(more, sum(n > base for n in own))


@pytest.mark.parametrize("tasks", [{"Ann": 7, "Bob": 1, None: 3, "Cleo": 0}, {"Ann": 2}, {"Ann": 5, "Bob": 4, "Cleo": 4}, {None: 4, "Ann": 0, "Bob": 0}, {"Ann": 0}])
def test_shares_are_even_and_few_tasks_move(spark, tasks):
    """Made-up salespeople; those without a task have an answered lead only."""
    open_ = {"created_at": CAPTURE, "lead_type": "NBD-IN", "stage1_planned_at": CAPTURE}
    rows = [{**open_, "lead_id": f"L{i % 3}", "salesperson": who} for who, n in tasks.items() for i in range(n)]
    rows += [{**open_, "lead_id": "done", "salesperson": who, "stage1_actual_at": CAPTURE} for who in tasks if who]
    check(spark, funnel_rows(spark, *rows))


def check(spark, funnel):
    got = balance_open_tasks(funnel).collect()
    assert canon(tuple(r)[:4] for r in got) == canon(build_worklist(funnel).select(*TASK).collect())
    people = {r[0] for r in funnel.select("salesperson").distinct().collect()} - {None}
    shares = Counter({p: 0 for p in people}) | Counter(r["assigned_to"] for r in got)
    assert set(shares) <= people
    each = [shares[p] for p in people]
    assert max(each) - min(each) <= 1
    assert sum(r["salesperson"] == r["assigned_to"] for r in got) == most_that_can_stay(Counter(r["salesperson"] for r in got), people)
    assert canon(balance_open_tasks(funnel.repartition(5)).collect()) == canon(got)


def test_the_saved_funnel_is_shared_out(spark, medium, odd):
    for folder in (medium, odd):
        check(spark, load_table(spark, folder, "funnel"))


def test_nobody_to_share_with(spark):
    funnel = funnel_rows(spark, {"lead_id": "L", "created_at": CAPTURE, "lead_type": "NBD-IN", "stage1_planned_at": CAPTURE})
    assert [r["assigned_to"] for r in balance_open_tasks(funnel).collect()] == [None]


def test_consolidated_leads_stay_as_they_are_and_run(spark, medium, odd, tmp_path):
    for number, folder in enumerate((medium, odd)):
        out = f"{tmp_path}/{number}"
        once = jobs.consolidate_leads(spark, folder, out)
        partners = load_table(spark, folder, "partners")
        assert canon(consolidate_leads(once, partners).collect()) == canon(once.collect())
        for name in set(jobs.RUN_TABLES) - {"leads"}:
            load_table(spark, folder, name).write.parquet(f"{out}/{name}.parquet")
        assert jobs.initial_load(spark, out).count()


def test_spelling_of_types_and_partners(spark):
    """Made-up leads whose type and company are spelt in other ways."""
    rows = [lead(lead_id="A", lead_type=" nbd-in ", company="PARTNER CO "), lead(lead_id="B", lead_type="other", company="Partner & Co"), lead(lead_id=None, lead_type="crr-ng"), lead(lead_id=None, lead_type="CRR-NG ")]
    got = consolidate_leads(leads_df(spark, *rows), partners_df(spark)).collect()
    assert Counter((r["lead_id"], r["lead_type"], r["company"]) for r in got) == {("A", "NBD-IN", "Partner Co"): 1, ("B", "other", "Partner & Co"): 1, (None, "CRR-NG", "Acme Ltd"): 1}


def test_no_leads(spark):
    none = leads_df(spark)
    assert unusual_intake_days(none).collect() == [] and consolidate_leads(none, partners_df(spark)).collect() == []
