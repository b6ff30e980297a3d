"""Near-duplicate groups equal those of all pairs; scores equal a direct computation."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.operators.resolution import name_sound, near_duplicate_leads
from leadflow.operators.scoring import ATTRIBUTES, HISTORY, qualification_propensity, training_answers


def test_groups_equal_all_pairs(spark, small):
    leads = [r for r in jobs._t(spark, small, "leads").collect() if r["lead_id"]]

    def contact(r):
        phone, email = r["phone"] or "", (r["email"] or "").strip().lower()
        digits = "".join(c for c in phone if c.isdigit())
        return (digits if phone.strip().startswith("+") else "1" + digits) if len(digits) >= 7 else None, email or None

    sounds = {r[0]: r[1] for r in jobs._t(spark, small, "leads").select("contact_name", name_sound(F.col("contact_name"))).distinct().collect()}
    rows = [(r["lead_id"], *contact(r), sounds[r["contact_name"]]) for r in leads]
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (x, phone, email, sound) in enumerate(rows):
        for y, phone2, email2, sound2 in rows[:i]:
            if sound and sound == sound2 and (phone and phone == phone2 or email and email == email2):
                a, b = find(x), find(y)
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for x in parent:
        comps[find(x)].add(x)
    want = {(min(c), x, len(c)) for c in comps.values() if len(c) >= 2 for x in c}
    got = {(r["group_id"], r["lead_id"], r["group_size"]) for r in near_duplicate_leads(jobs._t(spark, small, "leads")).collect()}
    assert got == want


def test_made_up_contacts(spark):
    from builders import lead, leads_df

    # made-up contacts
    df = leads_df(
        spark,
        lead(lead_id="A", phone="+1 (555) 010-2000", email="x@a.test", contact_name="Ann Lindqvist", company="Acme"),
        lead(lead_id="B", phone="555.010.2000", email="y@b.test", contact_name="LINDQUIST, Ann", company="Beta"),
        lead(lead_id="C", phone=None, email="Y@B.TEST ", contact_name="Anne Lindqvist", company="Gamma"),
        # strangers: same name and company, other phone and email; same phone, other name; other country
        lead(lead_id="D", phone="+1 555 010 2001", email="z@a.test", contact_name="Ann Lindqvist", company="Acme"),
        lead(lead_id="E", phone="+1 555 010 2000", email="e@a.test", contact_name="Bob Szabo", company="Acme"),
        lead(lead_id="F", phone="+44 555 010 2000", email="f@a.test", contact_name="Ann Lindqvist", company="Acme"),
        lead(lead_id="G", phone="12", email="not-an-email", contact_name="Ann Lindqvist", company="Acme"),
        lead(lead_id="H", phone="12", email="not-an-email", contact_name="Ann Lindqvist", company="Acme"),
        lead(lead_id="I", phone=None, email="asha.da silva@c.test", contact_name="Asha da Silva", company="Acme"),
        lead(lead_id="J", phone="555 010 2002", email=" Asha.da Silva@C.test", contact_name="Asha da Silva", company="Beta"),
        lead(lead_id="K", phone=None, email="@c.test", contact_name="Asha da Silva", company="Acme"),
        lead(lead_id="L", phone=None, email="@c.test", contact_name="Asha da Silva", company="Acme"),
    )
    got = {(r["group_id"], r["lead_id"]) for r in near_duplicate_leads(df).collect()}
    assert got == {("A", "A"), ("A", "B"), ("A", "C"), ("I", "I"), ("I", "J")}


def test_leads_without_a_name_need_phone_and_email(spark):
    from builders import lead, leads_df

    # made-up contacts
    df = leads_df(
        spark,
        lead(lead_id="A", phone="+1 555 010 2000", email="x@a.test", contact_name="Ann Lindqvist"),
        lead(lead_id="B", phone="555 010 2000", email="X@a.test", contact_name=None),
        lead(lead_id="C", phone="555 010 2000", email="c@a.test", contact_name=None),
        lead(lead_id="D", phone="555 010 2001", email="x@a.test", contact_name=None),
        # an extension counts together with an email
        lead(lead_id="E", phone="12", email="y@a.test", contact_name=None),
        lead(lead_id="F", phone="12", email="y@a.test", contact_name=" "),
        lead(lead_id="G", phone="13", email="y@a.test", contact_name=None),
        # colleagues with one switchboard and mailbox: whose lead the nameless one is can't be told
        lead(lead_id="H", phone="555 010 2002", email="info@b.test", contact_name="Ann Lindqvist"),
        lead(lead_id="I", phone="555 010 2002", email="info@b.test", contact_name="Bob Szabo"),
        lead(lead_id="J", phone="555 010 2002", email="info@b.test", contact_name=None),
    )
    got = {(r["group_id"], r["lead_id"]) for r in near_duplicate_leads(df).collect()}
    assert got == {("A", "A"), ("A", "B"), ("E", "E"), ("E", "F")}


def test_scores_equal_direct_computation(spark, medium):
    funnel, latest, leads = (jobs._t(spark, medium, n) for n in ("funnel", "latest_responses", "leads"))
    train = training_answers(latest, leads).collect()
    base = defaultdict(list)
    per = defaultdict(lambda: [0.0, 0])
    for r in train:
        base[r["step"]].append(r["y"])
        for a in (*ATTRIBUTES, *HISTORY):
            if r[a] is not None:
                per[(r["step"], a, str(r[a]))][0] += r["y"]
                per[(r["step"], a, str(r[a]))][1] += 1
    rate = {s: sum(v) / len(v) for s, v in base.items()}

    def logit(p):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return math.log(p / (1 - p))

    got = qualification_propensity(funnel, latest, leads).where(F.col("score").isNotNull()).limit(200).collect()
    assert got
    attrs = {(r["lead_id"], r["created_at"]): r for r in funnel.collect()}
    answers = {(r["lead_id"], r["step"]): r["status"] for r in latest.where("status is not null").collect()}
    for g in got:
        row = attrs[(g["lead_id"], g["created_at"])].asDict()
        for name, earlier in HISTORY.items():
            known = answers.get((g["lead_id"], earlier)) if earlier < g["current_step"] else None
            row[name] = known and known.strip(" ").lower()
        step = g["current_step"]
        z = logit(rate[step])
        for a in (*ATTRIBUTES, *HISTORY):
            key = (step, a, None if row[a] is None else str(row[a]))
            if key in per:
                q, n = per[key]
                z += logit((q + 10 * rate[step]) / (n + 10)) - logit(rate[step])
        assert abs(g["score"] - 1 / (1 + math.exp(-z))) < 1e-9


def test_earlier_answers_beat_the_base_rate_on_held_back_ones(spark):
    from builders import CAPTURE, funnel_rows, latest_df, lead, leads_df

    # made-up answers: who qualifies at the first step does so at the second in 9 of 10 cases, others in 2 of 10
    leads, answers, tasks, held_back = [], [], [], {}
    for i in range(400):
        name, first = f"L{i:03d}", i % 2 == 0
        second = i // 2 % 10 < (9 if first else 2)
        leads.append(lead(lead_id=name))
        answers.append((name, "LC1", CAPTURE, "Qualified" if first else "On Hold ", None))
        if i < 200:
            answers.append((name, "LC2", CAPTURE, "Qualified" if second else "Lost", None))
        else:
            held_back[name] = float(second)
            tasks.append(dict(lead_id=name, created_at=CAPTURE, lead_type="NBD-IN", stage1_planned_at=CAPTURE, stage1_actual_at=CAPTURE, stage2_planned_at=CAPTURE))
    got = qualification_propensity(funnel_rows(spark, *tasks), latest_df(spark, *answers), leads_df(spark, *leads)).collect()
    assert {r["lead_id"] for r in got} == set(held_back) and {r["current_step"] for r in got} == {"LC2"}
    error = sum((r["score"] - held_back[r["lead_id"]]) ** 2 for r in got) / len(got)
    base = 0.55  # share of all answers to the second step
    assert error < 0.7 * sum((base - y) ** 2 for y in held_back.values()) / len(held_back)
