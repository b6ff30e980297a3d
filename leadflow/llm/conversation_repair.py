"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Edits lead there: ``K`` keeps a turn, ``R`` gives it to the user or
the assistant, ``D`` deletes it, ``I`` inserts an empty turn. The initials of a
conversation's edits are its audit. The cheapest edits are taken, and of equally cheap
ones those with the least audit in ASCII order.

1. A pass from the last turn to the first gives the least cost from every node, that is
   from every turn and every state of the conversation before it.
2. The edits on cheapest ways, called arcs, are ranked by the audits that begin with them,
   first by one letter, then by 2, 4, 8 and so on: an audit of double length is two known
   ones, so its rank follows from theirs. Each arc also points to the arc that comes as
   many letters later.
3. The least arc from the start begins the result, and the doubled pointers give all others
   on its way at once.

The first pass over the turns sees only short marks of them, so a task holds some 1,500 bytes
for each turn of the longest conversation, however long its texts are. A second pass
applies the edits to the texts as they stream by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LETTERS = "DIKR"  # delete, insert, keep, rerole: in the order that settles ties
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
TURNS_AT_ONCE = 50_000
NEVER = 1 << 40

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
FOLLOWS = np.array([2, 2, 3, 2])  # state after the only role that may be inserted or assigned
ROLES = {2: "user", 3: "assistant"}
ENDS = np.array([0, NEVER, NEVER, 0])
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])  # by initial (s, u, a, other) and state
FINE, BLANK, REPEATED, TRUNCATED = range(4)

PLAN = "key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """(target state, cost) by letter, initial, fault and state. Inserting stays before the same turn."""
    target, cost = np.zeros((4, 4, 4, 4), np.int64), np.zeros((4, 4, 4, 4), np.int64)
    target[0], cost[0] = np.arange(4), DELETE
    target[1], cost[1] = FOLLOWS, INSERT
    target[2], cost[2] = np.maximum(KEPT, 0)[:, None, :], np.where(KEPT < 0, NEVER, 0)[:, None, :]
    target[3], cost[3] = FOLLOWS, REROLE
    cost[2:, :, TRUNCATED] += CUT_OFF
    cost[2:, :, [BLANK, REPEATED]] = NEVER
    return target, cost


TARGET, COST = _steps()


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Least cost by state if up to two turns are inserted first; more never pay."""
    once = np.minimum(cost, INSERT + cost[..., FOLLOWS])
    return np.minimum(once, INSERT + once[..., FOLLOWS])


def _moves() -> np.ndarray:
    """Cost of one turn by initial, fault, state before and state after it, inserts before it included."""
    moves = np.full((4, 4, 4, 4), NEVER)
    for letter in (0, 2, 3):
        for state in range(4):
            for after in range(4):
                way = np.where(TARGET[letter, :, :, state] == after, COST[letter, :, :, state], NEVER)
                moves[:, :, state, after] = np.minimum(moves[:, :, state, after], way)
    return np.moveaxis(_with_inserts(np.moveaxis(moves, 2, 3)), 3, 2)


MOVES = _moves()


def costs(initial: np.ndarray, fault: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Least cost to the end by node and state; each conversation has a node before every turn and one after the last."""
    out = np.empty((len(initial) + len(count), 4), np.int64)
    moves, at, end = MOVES[initial, fault], len(out), len(initial)
    for n in count[::-1].tolist():
        at -= 1
        out[at] = left = _with_inserts(ENDS)
        for turn in range(end - 1, end - n - 1, -1):
            at -= 1
            out[at] = left = (moves[turn] + left).min(axis=1)
        end -= n
    return out


def least_audits(initial: np.ndarray, fault: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """(cost, audit) of conversations with ``count`` turns each, whose turns follow each other in ``initial`` and ``fault``."""
    left = costs(initial, fault, count)
    nodes = len(left)
    last = np.cumsum(count + 1) - 1
    turn = np.ones(nodes, bool)
    turn[last] = False
    step, price = np.zeros((4, nodes, 4), np.int64), np.full((4, nodes, 4), NEVER)
    step[:, turn], price[:, turn] = TARGET[:, initial, fault], COST[:, initial, fault]
    step[1], price[1] = FOLLOWS, INSERT
    ahead = np.minimum(np.arange(nodes)[:, None] + 1, nodes - 1)
    to = np.stack([(np.arange(nodes)[:, None] if letter == 1 else ahead) * 4 + step[letter] for letter in range(4)])
    letter, node, state = np.nonzero(price + left.ravel()[to] == left)
    start, to = node * 4 + state, to[letter, node, state]

    # The arc behind all others stands for the end of an audit, which comes before any letter.
    end = len(letter)
    rank = np.r_[letter + 1, 0]

    def least_from(rank: np.ndarray) -> np.ndarray:
        """For each node and state the arc of least rank."""
        order = np.lexsort((rank[:end], start))
        new = np.r_[True, np.diff(start[order]) > 0][: len(order)]
        first = np.full(nodes * 4, end)
        first[start[order[new]]] = order[new]
        return first

    jumps = [np.r_[least_from(rank)[to], end]]
    while (jumps[-1] != end).any():
        _, rank = np.unique(rank * (end + 5) + rank[jumps[-1]], return_inverse=True)
        jumps.append(jumps[-1][jumps[-1]])

    arc = least_from(rank)[(last - count) * 4]
    talk, place = np.arange(len(count)), np.zeros(len(count), np.int64)
    for k in reversed(range(len(jumps))):
        talk, place, arc = np.r_[talk, talk], np.r_[place, place + (1 << k)], np.r_[arc, jumps[k][arc]]
        on = arc != end
        talk, place, arc = talk[on], place[on], arc[on]
    order = np.lexsort((place, talk))
    text = np.frombuffer(LETTERS.encode(), np.uint8)[letter[arc[order]]].tobytes().decode()
    ends = np.cumsum(np.bincount(talk, minlength=len(count))).tolist()
    return left[last - count, 0], [text[a:b] for a, b in zip([0, *ends], ends)]


def _plans(df: pd.DataFrame) -> pd.DataFrame:
    """One row per conversation of ``df``, which holds whole conversations in order."""
    new = df["new"].to_numpy(bool)
    first = np.flatnonzero(new)
    count, talk = np.diff(np.r_[first, len(df)]), np.cumsum(new) - 1
    copy = pd.DataFrame({"talk": talk, "h1": df["h1"], "h2": df["h2"]}).duplicated().to_numpy()
    fault = np.select([df["blank"], copy, df["cut_off"]], [BLANK, REPEATED, TRUNCATED], FINE)
    initial = df["initial"].map({"s": 0, "u": 1, "a": 2}).fillna(3).to_numpy(np.int64)
    pair = initial[:-1] * 4 + initial[1:]
    illegal = ~np.isin(pair, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]) & ~new[1:]
    cost, audit = least_audits(initial, fault, count)
    turns = df["turn"].groupby(talk).agg(["min", "max", "nunique"])
    faults = {name: np.bincount(talk[fault == k], minlength=len(count)) for name, k in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED))}
    return pd.DataFrame(
        {
            "key": df["key"].to_numpy()[first],
            "gaps": (turns["max"] - turns["min"] + 1 - turns["nunique"]).fillna(0).astype("int64").to_numpy(),
            **faults,
            "illegal": np.bincount(talk[1:][illegal], minlength=len(count)),
            "cost": cost,
            "audit": audit,
        }
    )


def _plan_batches(batches: Iterator) -> Iterator:
    """Plans of the conversations in a sorted partition, many at a time but each one whole."""
    import pyarrow as pa

    held: list[pd.DataFrame] = []
    last = None

    def planned() -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(_plans(pd.concat(held, ignore_index=True)), preserve_index=False)

    for batch in batches:
        if not batch.num_rows:
            continue
        df = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)  # numbers stay whole beside nulls
        key = df["key"].to_numpy()
        df["new"] = np.r_[key[0] != last, key[1:] != key[:-1]]
        last = key[-1]
        if sum(map(len, held)) >= TURNS_AT_ONCE and df["new"].any():
            cut = int(df["new"].to_numpy().argmax())
            held.append(df.iloc[:cut])
            yield planned()
            held.clear()
            df = df.iloc[cut:]
        held.append(df)
    if held:
        yield planned()


def _key(id_col: str) -> Column:
    """The id as text, also where it is null."""
    return F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))


def _with_id(rows: DataFrame, turns: DataFrame, conv_col: str) -> DataFrame:
    """``rows`` with the id that ``key`` stands for in its place."""
    own = F.when(F.col("key") != "", F.expr("substring(key, 2)")).cast(turns.schema[conv_col].dataType)
    return rows.select(own.alias(conv_col), *[c for c in rows.columns if c != "key"])


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    plain = turns.select(
        _key(conv_col).alias("key"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col), F.lit(" ")).alias("text")
    )
    return plain.withColumns({"start": F.substring("text", 1, 32), "h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "text", "role")})


ORDER = ("turn", "role", "start", "h1", "h2")


def plan_repairs(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``.

    Turns are taken by number, those without one first; several with one number by role and
    text. ``gaps`` counts the numbers missing between the first and the last.
    Every turn counts with its first fault: ``blank`` (only white space), ``duplicate`` (role
    and text came before) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles don't follow each other. Null roles and texts
    count as a space, and turns without a conversation id form one conversation. Other
    columns are ignored.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    seen = F.rtrim("text", F.lit(SPACE))
    marks = rows.select(
        "key", *ORDER, F.substring("role", 1, 1).alias("initial"), (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("cut_off")
    )
    in_order = marks.repartition("key").sortWithinPartitions("key", *ORDER)
    return _with_id(in_order.mapInArrow(_plan_batches, PLAN), turns, conv_col)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns of a sorted partition, in which each conversation's audit precedes its turns."""
    audit, at, state, number, talk = "", 0, 0, 0, None
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, state, number
        while audit[at : at + 1] == "I":
            state = int(FOLLOWS[state])
            out.append((talk, number, ROLES[state], ""))
            at, number = at + 1, number + 1

    for batch in batches:
        for key, plan, role, text in zip(batch["key"], batch["audit"], batch["role"], batch["text"]):
            if plan is not None:
                insert()
                audit, at, state, number, talk = plan, 0, 0, 0, key
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                state = 1 if edit == "K" and role[0] == "s" else int(FOLLOWS[state])
                out.append((talk, number, role if edit == "K" else ROLES[state], text))
                number += 1
        yield pd.DataFrame(out, columns=["key", "number", "role", "text"])
        out.clear()
    insert()
    yield pd.DataFrame(out, columns=["key", "number", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the edits in ``plans``: id, ``number`` from 0, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` over the same turns. The turns of a
    conversation are in one partition and follow each other in order.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select(_key(conv_col).alias("key"), "audit")
    both = rows.unionByName(audits, allowMissingColumns=True)
    in_order = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER)
    done = in_order.select("key", "audit", "role", "text").mapInPandas(_apply, "key string, number long, role string, text string")
    return _with_id(done, turns, conv_col)
