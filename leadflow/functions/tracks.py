"""Column expressions for tracks, steps and stage cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig


def is_full(cfg: FunnelConfig = DEFAULT_CONFIG, col: str = "lead_type") -> Column:
    return F.col(col).isin(*cfg.full_types)


def is_short(cfg: FunnelConfig = DEFAULT_CONFIG, col: str = "lead_type") -> Column:
    return F.col(col).isin(*cfg.short_types)


def is_entry(cfg: FunnelConfig = DEFAULT_CONFIG, col: str = "lead_type") -> Column:
    return F.col(col).isin(*cfg.entry_types)


def track(cfg: FunnelConfig = DEFAULT_CONFIG, col: str = "lead_type") -> Column:
    """FULL, SHORT or ENTRY by the exact lead type; NULL for any other value."""
    return (
        F.when(is_full(cfg, col), F.lit("FULL"))
        .when(is_short(cfg, col), F.lit("SHORT"))
        .when(is_entry(cfg, col), F.lit("ENTRY"))
    )


def planned(n: int) -> Column:
    return F.col(f"stage{n}_planned_at")


def actual(n: int) -> Column:
    return F.col(f"stage{n}_actual_at")


def status(n: int) -> Column:
    return F.col(f"stage{n}_status")


def reason(n: int) -> Column:
    return F.col(f"stage{n}_reason")


def null_pattern(cols: list[Column], pattern: str) -> Column:
    """True when the set/unset pattern of ``cols`` matches, '1' = non-NULL, '0' = NULL."""
    cond = F.lit(True)
    for c, bit in zip(cols, pattern):
        cond = cond & (c.isNotNull() if bit == "1" else c.isNull())
    return cond


def plan_mask(n_stages: int = 4) -> Column:
    """Four characters, 1 where stageN_planned_at is set."""
    return F.concat(*[F.when(planned(n).isNotNull(), F.lit("1")).otherwise(F.lit("0")) for n in range(1, n_stages + 1)])
