"""Prefilled form links: a base URL followed by ordered ``&key=value`` pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefilled_url(base: str, params: list[tuple[str, Column]], encode: bool = False) -> Column:
    """Concatenate ``base`` and ``&key=value`` for each pair; NULL values become empty.

    Values are inserted as stored unless ``encode`` is set, in which case they are
    percent-encoded.
    """
    parts: list[Column] = [F.lit(base)]
    for key, value in params:
        v = F.coalesce(value.cast("string"), F.lit(""))
        if encode:
            v = F.url_encode(v)
        parts += [F.lit(f"&{key}="), v]
    return F.concat(*parts)
