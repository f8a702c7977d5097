"""Run settings and the default reporting period for built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from stagetrail.lifecycle import LOAN_FUNNEL, Funnel

STALE_DAYS = 14
LOOKBACK_DAYS = 3
GAP_TOLERANCE_MINUTES = 5

# The default reporting period is the first half of 2025. Queries take these as keyword arguments
# and never read the system clock, so reports are reproducible.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 6, 30)
PERIOD_CLOSE = datetime(2025, 7, 1)
PREVIOUS_CLOSE = datetime(2025, 6, 1)
MONTH_CLOSES = tuple(datetime(2025, month, 1) for month in range(2, 8))
TRAINING_CUTOFF = datetime(2025, 5, 1)
EXAMPLE_APPLICATION = "LN-0000000042"


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a single build or refresh.

    Attributes:
        run_at: The reference time for staleness checks.
        stale_days: An open application without an event for longer than this is stale.
        lookback_days: The refresh lookback window before the high-water mark; may be fractional.
        funnel: The stages to build.
    """

    run_at: datetime
    stale_days: float = STALE_DAYS
    lookback_days: float = LOOKBACK_DAYS
    funnel: Funnel = LOAN_FUNNEL

    def __post_init__(self) -> None:
        if self.stale_days < 0 or self.lookback_days < 0:
            raise ValueError("stale_days and lookback_days must not be negative")


def now() -> datetime:
    """The present on the warehouse's clock: UTC, without a zone."""
    return datetime.now(UTC).replace(tzinfo=None)
