"""Overall status of a funnel row from its track, planned stages and statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.tracks import is_entry, is_full, is_short, null_pattern, planned, status
from ..sources.schemas import FUNNEL_COLUMNS

# Fallback statuses, written when no stage status is set.
NO_STATUS = "No Status Updated"
ERROR = "Error"
ERROR_LOWER = "error"
COMPLETED = "Completed"


def final_status_expr(cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """The status rule; a mask lists which of stages 1-4 have a planned time.

    FULL 1000: s1 | 'No Status Updated'; 1100: s2, s1 | 'Error'; 1110: s3, s2, s1 |
    'No Status Updated'; 1111: s4, s3 | 'error'. SHORT 0010: s3 | 'No Status
    Updated'; 0011: s4, s3 | 'No Status Updated'. ENTRY 0001: s4 | 'Completed'.
    Any other mask or track, or a NULL id, keeps the stored value.
    """
    p = [planned(n) for n in (1, 2, 3, 4)]

    def mask(m):
        return null_pattern(p, m)

    full, short, entry = is_full(cfg), is_short(cfg), is_entry(cfg)
    return (
        F.when(F.col("lead_id").isNull(), F.col("final_status"))
        .when(full & mask("1000"), F.coalesce(status(1), F.lit(NO_STATUS)))
        .when(full & mask("1100"), F.coalesce(status(2), status(1), F.lit(ERROR)))
        .when(full & mask("1110"), F.coalesce(status(3), status(2), status(1), F.lit(NO_STATUS)))
        .when(full & mask("1111"), F.coalesce(status(4), status(3), F.lit(ERROR_LOWER)))
        .when(short & mask("0010"), F.coalesce(status(3), F.lit(NO_STATUS)))
        .when(short & mask("0011"), F.coalesce(status(4), status(3), F.lit(NO_STATUS)))
        .when(entry & mask("0001"), F.coalesce(status(4), F.lit(COMPLETED)))
        .otherwise(F.col("final_status"))
    )


def resolve_final_status(funnel: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One pass of the status rule; every other column is unchanged."""
    return funnel.select(*[final_status_expr(cfg).alias(c) if c == "final_status" else F.col(c) for c in FUNNEL_COLUMNS])


# Plan masks the status rule covers, per track.
COVERED_MASKS = {"FULL": ("1000", "1100", "1110", "1111"), "SHORT": ("0010", "0011"), "ENTRY": ("0001",)}
