"""Repaired conversations against a plain search of the cheapest edits. All turns are made up for the tests."""

import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
from hypothesis import given, settings, strategies as st

from leadflow.llm import conversation_repair
from leadflow.llm.conversation_repair import least_audits, plan_repairs, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """(cost, audit, final roles' initials) of turns given as (initial, fault), by trying every edit."""

    @lru_cache(None)
    def best(i, last, inserted):
        found = []
        if i == len(turns) and last in ("", "a"):
            found.append((0, "", ""))
        if inserted < 2:
            cost, audit, roles = best(i, NEXT[last], inserted + 1)
            found.append((cost + 5, "I" + audit, NEXT[last] + roles))
        if i < len(turns):
            initial, fault = turns[i]
            cost, audit, roles = best(i + 1, last, 0)
            found.append((cost + 2, "D" + audit, roles))
            if fault in (0, 3):
                extra = 5 if fault == 3 else 0
                if initial == NEXT[last] or (initial == "s" and last == ""):
                    cost, audit, roles = best(i + 1, initial, 0)
                    found.append((cost + extra, "K" + audit, initial + roles))
                cost, audit, roles = best(i + 1, NEXT[last], 0)
                found.append((cost + extra + 1, "R" + audit, NEXT[last] + roles))
        return min(found) if found else (10**9, "", "")

    return best(0, "", 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from("sua?"), st.integers(0, 3)), max_size=12), min_size=1, max_size=6))
def test_audits_are_the_least_of_the_cheapest(talks):
    turns = [t for talk in talks for t in talk]
    initial, fault = np.array(["sua?".index(i) for i, _ in turns], int), np.array([f for _, f in turns], int)
    cost, audit = least_audits(initial, fault, np.array(list(map(len, talks))))
    assert list(zip(cost.tolist(), audit)) == [plain_repair(tuple(talk))[:2] for talk in talks]


def talks(count=60):
    r = random.Random(5)
    rows = []
    for talk in range(count):
        for turn in range(r.choice([1, 2, 3, 5, 8, 40])):
            role = r.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"]) if r.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = r.choice(["Yes.", "No!\n ", "Why? ", "and then", "", None, " \t", f"Turn {turn}.", f"Turn {turn}", "é😀."])
            rows.append((talk * 10**16, r.choice([turn, turn, turn, turn + 5, None]), role, text, "k"))
    rows += [rows[0], rows[0], rows[9], (None, 1, "user", "Hello.", "k"), (None, 2, "assistant", "Hello.", "k"), (7, None, None, None, "k"), (8, 3, "user", "Long. " * 50_000, "k")]
    return rows


def in_order(rows):
    """Turns of each conversation by number, role and text, as far as the tests' texts need it."""
    found = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        found[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    return {conv: [(t if known else None, role, text) for known, t, role, text in sorted(turns)] for conv, turns in found.items()}


def plain_plan(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        faults.append(1 if not visible else 2 if (role, text) in seen else 3 if visible[-1] not in ".!?" else 0)
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(k) for k in (1, 2, 3)), illegal), tuple(zip(initials, faults))


def test_plans_and_repaired_turns(spark):
    rows = talks()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5)
    plans = plan_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    want = in_order(rows)
    assert got.keys() == want.keys()
    after = defaultdict(list)
    for r in repaired_turns(turns, plans).collect():
        assert r["number"] == len(after[r["conv_id"]])
        after[r["conv_id"]].append((r["role"], r["text"]))
    for conv, talk in want.items():
        counts, marks = plain_plan(talk)
        cost, audit, roles = plain_repair(marks)
        assert got[conv] == (*counts, cost, audit)
        assert [role[:1] for role, _ in after[conv]] == list(roles) and re.fullmatch("(s?(ua)+)?", roles)
        kept = [text for (_, _, text), edit in zip(talk, audit.replace("I", "")) if edit != "D"]
        assert [text for _, text in after[conv] if text] == kept


def test_conversations_are_planned_in_parts(spark, monkeypatch):
    turns = spark.createDataFrame(talks(), "conv_id long, turn long, role string, text string, key string")
    whole = sorted(map(str, plan_repairs(turns).collect()))
    planned = conversation_repair._plan_batches

    def small_parts(batches):
        conversation_repair.TURNS_AT_ONCE = 3
        return planned(batches)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(conversation_repair, "_plan_batches", small_parts)
    try:
        assert sorted(map(str, plan_repairs(turns).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plans = plan_repairs(turns)
    assert plans.collect() == [] and repaired_turns(turns, plans).collect() == []
