"""Credentials in texts, found through an inverted index of trigrams.

From each rule's pattern follows which three-letter sequences a match must contain: a
list of clauses, each with alternatives, each a set of trigrams. One pass over the
texts writes the postings of these trigrams. Intersecting them gives the texts that
can match a rule, and only those are searched with its pattern. Rules without such
trigrams, like long hexadecimal strings, search every text. Texts enter the index
under their hash, so that copies share their postings; two texts with one hash only
mean one search more.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch, small_side
from .spans import Kind, find_spans, joined

ASSIGNED = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"

# The first three kinds are counted; all others only add spans.
BASE_KINDS = (
    Kind("assign", ASSIGNED, lambda v: F.length(F.regexp_extract(v, ASSIGNED, 2)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]+", lambda v: F.length(v) >= 16),
    Kind("hex", r"[0-9a-f]{32,}"),
)
MORE_KINDS = (
    Kind("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Kind("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Kind("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("cloud_api_key", r"AIza[0-9A-Za-z_-]{35}"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Kind("url_login", r"://[^/\s:@]++:[^/\s:@]{3,}+@"),
)

MOST_STRINGS = 64  # beyond this many possible strings, a part of a pattern demands nothing


def _strings(node) -> set[str] | None:
    """All strings that a part of a parsed pattern can match, if they are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN":
        chars = set()
        for k, v in value:
            if str(k) == "LITERAL":
                chars.add(chr(v))
            elif str(k) == "RANGE" and v[1] - v[0] < 8:
                chars |= {chr(c) for c in range(v[0], v[1] + 1)}
            else:
                return None
        return chars if len(chars) <= 8 else None
    if kind == "SUBPATTERN":
        return _sequence_strings(value[3])
    if kind == "BRANCH":
        options = [_sequence_strings(b) for b in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(out) * len(part) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, part)}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that every matching text fulfils: in each, all trigrams of some alternative occur.

    Trigrams are in lower case. An empty list means that the pattern demands none.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(run: set[str]) -> None:
        sets = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:  # a set that contains another one adds nothing
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    run = {""}
    for node in re._parser.parse(pattern):
        part = _strings(node)
        if part is None or len(run) * len(part) > MOST_STRINGS:
            close(run)
            run = {""} if part is None else part
        else:
            run = {a + b for a, b in product(run, part)}
    close(run)
    return clauses


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def candidates(docs: DataFrame, text_col: str, kinds: Sequence[Kind], scratch: Scratch) -> DataFrame:
    """(hash, kinds): for each text that can match a kind with mandatory trigrams, the names of those kinds."""
    demands = [(k.name, c, a, t, len(alternative)) for k in kinds for c, clause in enumerate(trigram_query(k.pattern)) for a, alternative in enumerate(clause) for t in sorted(alternative)]
    trigrams = sorted({d[3] for d in demands})
    low = docs.select(_text_hash(text_col).alias("hash"), F.lower(F.col(text_col)).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams]))
    postings = scratch.save(low.select("hash", F.explode(present).alias("trigram")), "postings")
    fields = ("kind", "clause", "alternative", "trigram", "needed")
    table = docs.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, d)]) for d in demands])))
    met = (
        postings.distinct()
        .join(F.broadcast(table), "trigram")  # as many rows as the patterns have trigrams
        .groupBy("hash", "kind", "clause", "alternative")
        .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
    )
    clauses = F.create_map(*[F.lit(x) for k in kinds for x in (k.name, len(trigram_query(k.pattern)))])
    full = met.groupBy("hash", "kind").agg(F.count_distinct("clause").alias("n")).where(F.col("n") == clauses[F.col("kind")])
    return scratch.save(full.groupBy("hash").agg(F.collect_set("kind").alias("kinds")), "candidates")


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", more_kinds: Sequence[Kind] = MORE_KINDS) -> DataFrame:
    """One row per document: id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` of all kinds by start, then by kind;
    ``base_sha256`` is the digest of that list for the three counted kinds. Null texts
    count as empty. Repeated rows and rows without an id get a result each. Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    kinds = (*BASE_KINDS, *more_kinds)
    indexed = {k.name for k in kinds if trigram_query(k.pattern)}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = small_side(candidates(texts, "text", [k for k in kinds if k.name in indexed], scratch))
    searched = texts.withColumn("hash", _text_hash("text")).join(found, "hash", "left")
    spans = find_spans(searched, "id", "text", kinds, lambda k: F.array_contains("kinds", k.name) if k.name in indexed else F.lit(True), scratch)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    counts = [F.count_if(F.coalesce(F.col("kind") == i, F.lit(False))).alias(f"n_{k.name}") for i, k in enumerate(BASE_KINDS)]
    rows = spans.groupBy("row").agg(F.first("id").alias(id_col), *counts, F.array_sort(F.collect_list(span)).alias("all"))
    base = F.filter("all", lambda s: s["kind"] < len(BASE_KINDS))
    return rows.select(id_col, *[f"n_{k.name}" for k in BASE_KINDS], F.sha2(joined(base, kinds), 256).alias("base_sha256"), joined(F.col("all"), kinds).alias("spans"))
