"""Funnel definitions, including the loan application funnel.

A `Funnel` is plain configuration. The stage table, fact table, duration columns and status checks
are all generated from it, so each stage is declared only once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Stage:
    """An event log status and the columns it contributes to the stage table.

    Attributes:
        status: The normalised status value.
        label: Short name for this stage, used in step names.
        first_at: Column for the first event's timestamp. Repeats are retries and do not update it.
        last_at: Column for the last event's timestamp, for stages where repeats are meaningful.
        count: Column for the event count.
        latest: (output column, event field) pairs populated from the stage's latest event.
    """

    status: str
    label: str
    first_at: str
    last_at: str | None = None
    count: str | None = None
    latest: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        optional_cols = [name for name in (self.last_at, self.count) if name]
        return [self.first_at, *optional_cols, *(name for name, _ in self.latest)]


@dataclass(frozen=True)
class Step:
    """The interval from the source stage's `last_at` (or `first_at`) to the target's `first_at`."""

    source: Stage
    target: Stage

    @property
    def name(self) -> str:
        return f"{self.source.label}_to_{self.target.label}"

    @property
    def hours(self) -> str:
        return f"hours_{self.name}"

    @property
    def start(self) -> str:
        return self.source.last_at or self.source.first_at

    @property
    def end(self) -> str:
        return self.target.first_at


@dataclass(frozen=True)
class Funnel:
    """The stages of a lifecycle and the event log columns that record them.

    Attributes:
        key: Event columns that identify the entity moving through the funnel.
        stages: The happy path, in order.
        exits: Statuses that leave the happy path.
        steps: Stage-to-stage intervals whose duration is measured in hours.
        status: Event column holding the status.
        time: Event column holding the event timestamp.
        tie_breakers: Event columns that order events with the same timestamp.
        current_status: Output column for the status of the entity's latest event.
    """

    key: tuple[str, ...]
    stages: tuple[Stage, ...]
    exits: tuple[Stage, ...] = ()
    steps: tuple[Step, ...] = ()
    status: str = "status"
    time: str = "status_at"
    tie_breakers: tuple[str, ...] = ("event_id",)
    current_status: str = "current_status"

    @property
    def current_status_at(self) -> str:
        return f"{self.current_status}_at"

    @property
    def statuses(self) -> tuple[str, ...]:
        return tuple(stage.status for stage in self.stages + self.exits)

    @property
    def partial_steps(self) -> tuple[Step, ...]:
        """All steps except the end-to-end one."""
        return tuple(
            step for step in self.steps if step != Step(self.stages[0], self.stages[-1])
        )

    @property
    def columns(self) -> list[str]:
        """The stage table's non-key columns."""
        stage_cols = [
            name for stage in self.stages + self.exits for name in stage.columns
        ]
        return [*stage_cols, self.current_status, self.current_status_at]

    def with_stage(self, stage: Stage, *, after: Stage) -> Funnel:
        """Return a copy with `stage` and steps to its neighbours added. Existing steps are kept."""
        if stage.status in self.statuses:
            raise ValueError(f"the funnel already has the status {stage.status}")
        position = self.stages.index(after) + 1
        later_stages = self.stages[position:]
        steps = (
            Step(after, stage),
            *(Step(stage, next_stage) for next_stage in later_stages[:1]),
        )
        stages = (*self.stages[:position], stage, *later_stages)
        return replace(self, stages=stages, steps=self.steps + steps)


# The statuses, decision outcomes and intake channels of the origination system.
SUBMITTED = Stage("SUBMITTED", "submitted", "submitted_at")
UNDERWRITING = Stage("UNDERWRITING", "underwriting", "underwriting_started_at")
DECISIONED = Stage(
    "DECISIONED",
    "decision",
    "first_decisioned_at",
    last_at="final_decision_at",
    count="decision_count",
    latest=(
        ("final_decision_outcome", "decision_outcome"),
        ("final_decline_reason_code", "decline_reason_code"),
    ),
)
FUNDED = Stage("FUNDED", "funded", "funded_at")
WITHDRAWN = Stage("WITHDRAWN", "withdrawn", "withdrawn_at")
EXPIRED = Stage("EXPIRED", "expired", "expired_at")
OUTCOMES = ("APPROVED", "DECLINED")
CHANNELS = ("web", "mobile", "branch", "partner")

LOAN_FUNNEL = Funnel(
    key=("application_id",),
    stages=(SUBMITTED, UNDERWRITING, DECISIONED, FUNDED),
    exits=(WITHDRAWN, EXPIRED),
    steps=(
        Step(SUBMITTED, UNDERWRITING),
        Step(UNDERWRITING, DECISIONED),
        Step(DECISIONED, FUNDED),
        Step(SUBMITTED, FUNDED),
    ),
)

LOAN_FUNNEL_WITH_OFFER = LOAN_FUNNEL.with_stage(
    Stage("OFFER_PRESENTED", "offer", "offer_presented_at"), after=UNDERWRITING
)

# The same model applied to clickstream events: funnel progress per user per day.
VISIT_FUNNEL = Funnel(
    key=("user_id", "day"),
    stages=(
        Stage("signup", "signup", "signup_at"),
        Stage("view", "view", "view_at"),
        Stage("click", "click", "click_at", count="click_count"),
        Stage("purchase", "purchase", "purchase_at"),
    ),
    status="event_type",
    time="ts",
    current_status="current_type",
)

# Application state machine: the statuses that may follow each status. Any status may also
# repeat, and only a new decision may follow a decline.
START = "START"
ALLOWED_TRANSITIONS = {
    START: ("SUBMITTED",),
    "SUBMITTED": ("UNDERWRITING", "WITHDRAWN", "EXPIRED"),
    "UNDERWRITING": ("DECISIONED", "WITHDRAWN", "EXPIRED"),
    "DECISIONED": ("FUNDED", "WITHDRAWN"),
}
