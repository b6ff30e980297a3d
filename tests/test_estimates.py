"""Estimates stay within their stated tolerance of exact answers; samples are whole and reproducible."""

from pyspark.sql import functions as F

from compare import duck
from leadflow import jobs


def test_distinct_leads_per_month(spark, medium):
    exact = dict(
        duck(
            medium,
            "SELECT CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT lead_id) FROM leads "
            "WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1",
        )[1]
    )
    est = {r["month"]: r["est_leads"] for r in jobs.approx_distinct_leads_per_month(spark, medium).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_latency_quantiles(spark, medium):
    sql = """
    WITH valid AS (
        SELECT lead_id, step, responded_at FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
        UNION ALL SELECT lead_id, 'LC2', responded_at FROM stage2_responses),
    cap AS (SELECT lead_id, min(created_at) AS c FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
    SELECT step, epoch_us(responded_at - c) / 3600000000.0 AS h
    FROM valid JOIN cap USING (lead_id) WHERE responded_at IS NOT NULL"""
    values = {}
    for step, h in duck(medium, sql)[1]:
        values.setdefault(step, []).append(h)
    got = {(r["step"], r["q"]): r["hours"] for r in jobs.approx_latency_quantiles(spark, medium).collect()}
    for step, hs in values.items():
        hs.sort()
        for q in (0.5, 0.9, 0.99):
            k = next(i for i in range(len(hs)) if i + 1 >= q * len(hs))
            exact = hs[k]
            assert abs(got[(step, q)] - exact) <= 0.01 * abs(exact) + 1e-9, (step, q)


def test_top_companies(spark, medium):
    rows = duck(medium, "SELECT company, count(*) FROM leads WHERE company IS NOT NULL GROUP BY 1 ORDER BY 2 DESC")[1]
    n = sum(c for _, c in rows)
    exact = dict(rows)
    twentieth = rows[19][1]
    got = {r["company"]: r["est_rows"] for r in jobs.approx_top_companies(spark, medium).collect()}
    assert len(got) <= 20
    for company, est in got.items():
        assert abs(est - exact[company]) <= 0.001 * n
    for company, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert company in got


def test_audit_sample_whole_leads_and_reproducible(spark, medium):
    a = jobs.audit_sample(spark, medium, seed=7)
    b = jobs.audit_sample(spark, medium, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    funnel = jobs._t(spark, medium, "funnel")
    ids = a.select("lead_id").distinct()
    assert funnel.join(ids, "lead_id").count() == a.count()
    k = funnel.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().count()
    chosen = ids.count()
    assert abs(chosen - 0.01 * k) <= 4 * (0.0099 * k) ** 0.5
    assert a.where(F.col("lead_id").isNull()).count() == 0
