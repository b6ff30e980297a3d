"""All NULL patterns of planned and actual times, per track, against the rule tables."""

from datetime import datetime
from itertools import product

import pytest

from builders import funnel_rows
from leadflow.operators.status import resolve_final_status
from leadflow.operators.worklist import build_worklist

TYPES = {"FULL": "NBD-IN", "SHORT": "NBD-CRR-OUT", "ENTRY": "CRR-NG"}
T = datetime(2024, 2, 1, 9, 0)


def python_open(track, p, a):
    p1, p2, p3, p4 = p
    a1, a2, a3, a4 = a
    full, short, entry = track == "FULL", track == "SHORT", track == "ENTRY"
    return (
        (full and p1 and not a1 and not p2 and not p3 and not p4)
        or (full and a1 and p2 and not a2 and not p3 and not p4)
        or (full and p1 and p2 and a2 and p3 and not a3)
        or (full and p1 and p2 and a3 and p4 and not a4)
        or (short and not p1 and not p2 and p3 and not a3)
        or ((short or full) and not p1 and not p2 and a3 and p4 and not a4)
        or (entry and not p1 and not p2 and not p3 and p4 and not a4)
    )


def python_step(track, p, a):
    p1, p2, p3, p4 = p
    a1, a2, a3, a4 = a
    full, short, entry = track == "FULL", track == "SHORT", track == "ENTRY"
    if full and p1 and not a1 and not p2 and not p3 and not p4:
        return "LC1"
    if full and a1 and p2 and not a2 and not p3 and not p4:
        return "LC2"
    if (full and a1 and a2 and p3 and not a3 and not p4) or (short and not p1 and not p2 and p3 and not a3):
        return "LC3"
    if (full and a1 and a2 and a3 and p4 and not a4) or (entry and not p1 and not p2 and not p3 and p4 and not a4) or (
        short and not p1 and not p2 and a3 and p4 and not a4
    ):
        return "LC4"
    return "Completed" if a4 else "Unknown"


def python_status(track, p, s, stored):
    mask = "".join("1" if x else "0" for x in p)

    def first(*xs):
        return next((x for x in xs if x is not None), None)

    table = {
        ("FULL", "1000"): (s[0], "No Status Updated"),
        ("FULL", "1100"): (s[1], s[0], "Error"),
        ("FULL", "1110"): (s[2], s[1], s[0], "No Status Updated"),
        ("FULL", "1111"): (s[3], s[2], "error"),
        ("SHORT", "0010"): (s[2], "No Status Updated"),
        ("SHORT", "0011"): (s[3], s[2], "No Status Updated"),
        ("ENTRY", "0001"): (s[3], "Completed"),
    }
    return first(*table[(track, mask)]) if (track, mask) in table else stored


@pytest.fixture(scope="module")
def all_states(spark):
    rows, meta = [], []
    for track, bits in product(TYPES, product([0, 1], repeat=8)):
        p, a = bits[:4], bits[4:]
        lead_id = f"{track}-{''.join(map(str, bits))}"
        row = {"lead_id": lead_id, "created_at": T, "company": "Acme", "lead_type": TYPES[track], "final_status": "stored"}
        for n in range(4):
            if p[n]:
                row[f"stage{n + 1}_planned_at"] = T
            if a[n]:
                row[f"stage{n + 1}_actual_at"] = T
                row[f"stage{n + 1}_status"] = f"s{n + 1}" if (n + bits[0]) % 2 else None
        rows.append(row)
        meta.append((lead_id, track, p, a, row))
    return funnel_rows(spark, *rows), meta


def test_open_tasks_and_steps(all_states):
    df, meta = all_states
    work = {r["lead_id"]: r for r in build_worklist(df).collect()}
    expected_open = {m[0] for m in meta if python_open(m[1], m[2], m[3])}
    assert set(work) == expected_open and len(expected_open) == 72
    counts = {}
    for lead_id, track, p, a, _ in meta:
        if lead_id in work:
            step = python_step(track, p, a)
            assert work[lead_id]["current_step"] == step, lead_id
            counts[step] = counts.get(step, 0) + 1
    assert counts == {"LC1": 8, "LC2": 8, "LC3": 18, "LC4": 20, "Completed": 3, "Unknown": 15}


def test_final_status(all_states):
    df, meta = all_states
    got = {r["lead_id"]: r["final_status"] for r in resolve_final_status(df).collect()}
    for lead_id, track, p, a, row in meta:
        s = [row.get(f"stage{n}_status") for n in (1, 2, 3, 4)]
        assert got[lead_id] == python_status(track, p, s, "stored"), lead_id
