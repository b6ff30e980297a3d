"""Business configuration of the lead funnel.

Tracks, stage rules, task labels and form templates are data, so that a team can
run the same jobs for another funnel by passing its own :class:`FunnelConfig`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Lead types of each track, matched exactly (case and blanks matter).
FULL_TYPES = ("NBD-IN", "NBD-OUT")  # stages LC1-LC4
SHORT_TYPES = ("NBD-CRR-IN", "NBD-CRR-OUT")  # stages LC3-LC4
ENTRY_TYPES = ("CRR-NG",)  # stage LC4 only
TRACK_TYPES = FULL_TYPES + SHORT_TYPES + ENTRY_TYPES

# Stages each track passes through.
TRACK_STAGES = {"FULL": (1, 2, 3, 4), "SHORT": (3, 4), "ENTRY": (4,)}

STEPS = ("LC1", "LC2", "LC3", "LC4")
# Steps answered in the main response log; LC2 answers have a log of their own.
MAIN_LOG_STEPS = ("LC1", "LC3", "LC4")

QUALIFIED = "Qualified"
LOST = "Lost"

# Task title and instruction shown for each pending step.
STEP_NAMES = {
    "LC1": "L1 ACCOUNT QUALIFICATION",
    "LC2": "INTRO MEETING",
    "LC3": "FK & FEASIBILITY",
    "LC4": "COMPLETE DATA ENTRY",
}
STEP_INSTRUCTIONS = {
    "LC1": "CHECK ACCOUNT DETAILS",
    "LC2": "GET INTRO MEETING",
    "LC3": "CHECK PRODUCT FEASIBILITY",
    "LC4": "PUSH DATA IN FUNNEL",
}

# Fields of the stage-4 hand-off form, in the order the form expects them.
HANDOFF_FIELDS = (
    "lead_id",
    "company",
    "contact_name",
    "product",
    "description",
    "phone",
    "email",
    "region",
    "lead_type",
    "source",
    "coordinator",
    "salesperson",
)
# Extra hand-off fields of the FULL track.
HANDOFF_FULL_EXTRA = ("industry", "customer_type")
# Lead type written into the hand-off form of ENTRY leads.
ENTRY_HANDOFF_TYPE = "NBD-CRR-IN"


@dataclass(frozen=True)
class LinkTemplates:
    """Base URLs of the prefilled forms; each already carries a query string."""

    handoff_short: str = "https://forms.example.com/handoff-short?prefill=1"
    handoff_full: str = "https://forms.example.com/handoff-full?prefill=1"
    handoff_entry: str = "https://forms.example.com/handoff-entry?prefill=1"
    stage2_update: str = "https://forms.example.com/stage2-update?prefill=1"
    step_update: str = "https://forms.example.com/step-update?prefill=1"


@dataclass(frozen=True)
class PlanRule:
    """Working-day planning rule of one stage: n-th working day within a horizon."""

    stage: int
    n: int
    horizon_days: int


@dataclass(frozen=True)
class FunnelConfig:
    full_types: tuple[str, ...] = FULL_TYPES
    short_types: tuple[str, ...] = SHORT_TYPES
    entry_types: tuple[str, ...] = ENTRY_TYPES
    plan_rules: tuple[PlanRule, ...] = (
        PlanRule(1, 1, 30),
        PlanRule(2, 1, 30),
        PlanRule(3, 5, 60),
        PlanRule(4, 1, 30),
    )
    # Day-of-week numbers (Spark's dayofweek: 1 = Sunday, 7 = Saturday) that never work.
    weekend_days: tuple[int, ...] = (1, 7)
    links: LinkTemplates = field(default_factory=LinkTemplates)
    # Percent-encode form values; off by default, so links carry values as stored.
    encode_link_values: bool = False
    # Reference time for overdue reports: the date of the saved state.
    as_of: datetime = datetime(2024, 9, 30)

    def rule(self, stage: int) -> PlanRule:
        for r in self.plan_rules:
            if r.stage == stage:
                return r
        raise KeyError(stage)

    @property
    def longest_horizon(self) -> int:
        return max(r.horizon_days for r in self.plan_rules)


DEFAULT_CONFIG = FunnelConfig()
