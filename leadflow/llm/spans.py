"""Places of pattern matches in texts, with Spark SQL functions only.

Spark returns the matches of a pattern but not where they are. The positions follow
from what lies between: splitting a text at a pattern gives the gaps around the same
matches, so a match starts after all earlier gaps and matches. These sums are taken in
a window per text and kind, so a text with very many matches costs no more per match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

CONTEXT = 40  # characters before a match that are kept with it


@dataclass(frozen=True)
class Kind:
    """A kind of span. ``valid`` takes the matched string; matches it refuses are dropped."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    hint: str | None = None  # a string that every match contains; texts without it are skipped


def _matches(text: Column, kind: Kind, wanted: Column) -> Column:
    if kind.hint:
        wanted = wanted & text.contains(kind.hint)
    return F.when(wanted, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))


def find_spans(docs: DataFrame, id_col: str, text_col: str, kinds: Sequence[Kind], wanted: Callable[[Kind], Column] | None = None, scratch: Scratch | None = None) -> DataFrame:
    """(row, id, kind, start, end, value, before): one row per valid match, or one of NULLs for a text without any.

    ``kind`` is the place in ``kinds``; ``start`` and ``end`` count characters, end
    exclusive; ``before`` is the text just ahead of the match. ``row`` tells documents
    apart, whatever their ids. ``wanted`` may limit a kind to some texts. Give ``scratch``
    where ``docs`` comes from a shuffle: the matches are then saved with their row numbers,
    which a repeated task could not give again.
    """
    text = F.col("text")
    always = F.lit(True)
    base = docs.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    found = base.select(F.col(id_col).alias("id"), "text", *[_matches(text, k, wanted(k) if wanted else always).alias(f"m{i}") for i, k in enumerate(kinds)])

    def parts(i: int, kind: Kind) -> Column:
        some = F.size(f"m{i}") > 0
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(f"m{i}"))
        each = F.zip_with(gaps, F.col(f"m{i}"), lambda gap, value: F.struct(F.lit(i).alias("kind"), F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before")))
        return F.coalesce(F.when(some, each), F.array().cast("array<struct<kind:int,gap:int,value:string,before:string>>"))

    numbered = found.select(F.monotonically_increasing_id().alias("row"), "id", F.concat(*[parts(i, k) for i, k in enumerate(kinds)]).alias("parts"))
    rows = scratch.save(numbered, "matches") if scratch else numbered
    each = rows.select("row", "id", F.posexplode_outer("parts").alias("at", "part")).select("row", "id", "at", "part.*").repartition("row")
    order = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    valid = F.lit(False)
    for i, k in enumerate(kinds):
        valid = F.when(F.col("kind") == i, k.valid(F.col("value"))).otherwise(valid)
    placed = each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).withColumn("valid", F.coalesce(valid, F.lit(False)))
    return placed.select("row", "id", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("kind", "start", "end", "value", "before")])


def joined(spans: Column, kinds: Sequence[Kind], extra: Callable[[Column], Column] | None = None) -> Column:
    """``kind:start:end`` for each struct of an array, comma-joined in its order."""
    names = F.array(*[F.lit(k.name) for k in kinds])

    def one(s: Column) -> Column:
        fields = [F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")]
        return F.concat_ws(":", *fields, *([extra(s)] if extra else []))

    return F.array_join(F.transform(spans, one), ",")
