"""Business parameters for a warehouse build."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

# The date range of the marketplace extract, and the start time of the following nightly run.
FIRST_TRADING_DAY = date(2016, 9, 4)
EXTRACT_DAY = date(2018, 10, 17)
EXTRACT_TIMESTAMP = datetime(2018, 10, 18, 2, tzinfo=UTC)

# Estimated customer acquisition cost (CAC) in the states where competition raises it above the default.
ACQUISITION_COST_BY_STATE = {
    "SP": 60.0,
    "RJ": 60.0,
    "MG": 60.0,
    "PR": 50.0,
    "SC": 50.0,
    "RS": 50.0,
}


class Period(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date


@dataclass(frozen=True)
class CostAssumptions:
    """Customer acquisition cost and gross margin assumptions."""

    cac_by_state: Mapping[str, float] = field(
        default_factory=ACQUISITION_COST_BY_STATE.copy
    )
    default_cac: float = 40.0
    gross_margin: float = 0.45
    source: str = "PLACEHOLDER - Replace with actual marketing spend data"


@dataclass(frozen=True)
class Settings:
    """Parameters of a build.

    Attributes:
        as_of: Reference date for recency metrics.
        calendar_start: First date of the calendar used by `dim_date` and the sales marts.
        calendar_end: Exclusive end date of the calendar; `as_of` if None.
        costs: Cost assumptions for the unit economics mart.
        lookback_days: Number of days before the high-water mark from which an incremental fact load re-reads orders.
        built_at: Build timestamp added to materialized rows; the current time if None.
        run_number: Run identifier added to the fact rows that this build writes.
    """

    as_of: date = EXTRACT_DAY
    calendar_start: date = FIRST_TRADING_DAY
    calendar_end: date | None = None
    costs: CostAssumptions = field(default_factory=CostAssumptions)
    lookback_days: int = 0
    built_at: datetime | None = None
    run_number: int = 1

    @property
    def calendar(self) -> Period:
        return Period(self.calendar_start, self.calendar_end or self.as_of)
