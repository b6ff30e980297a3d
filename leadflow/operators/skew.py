"""Finding the leads that are too large to be handled in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busy_leads(rows: DataFrame) -> list[str]:
    """Leads that hold more than about a five-hundredth of ``rows``, at most 200 of them.

    Shares are estimated in one pass without a shuffle of the rows, and in small tables
    ordinary leads are listed too. So the list may decide how work is split, but never a result.
    """
    top = rows.where(F.col("lead_id").isNotNull()).agg(F.expr("approx_top_k(lead_id, 200, 2000)")).first()[0]
    return [lead["item"] for lead in top or ()]
