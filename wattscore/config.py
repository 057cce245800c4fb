"""Codes, defaults and run parameters shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Meter statuses that count as active.
ACTIVE_STATUSES = (1, 2, 4)

# Series and document type codes.
TYPE_AVAILABILITY_DOC = 9
TYPE_GRID_LIMIT_DOC = 10
TYPE_AVAILABILITY_EVENT = 11
TYPE_CAPACITY_DOC = 16

# Forecast types: P50 scaled by availability, and P50 already adjusted.
FORECAST_P50 = 3
FORECAST_P50_ADJUSTED = 6

# Availability (percent) assumed when nothing is known.
FULL_AVAILABILITY = 100.0
# Grid limit used for capping when a group has none.
NO_LIMIT = 1.7976931348623157e308

# Intraday planning sessions: cutoff hour after local midnight.
INTRADAY_CUTOFF_HOURS = (6, 8, 12, 16, 18)
# All planning cutoffs, day-ahead first.
CUTOFFS = ("da", "i6", "i8", "i12", "i16", "i18")
# Local-hour bands: band 1 is the document's own day, band 2 the next day.
BANDS = {1: (0, 23), 2: (24, 48)}

# Horizon blends: list of (cutoff, first local hour, end local hour); hours
# outside every listed range use the day-ahead view.
HORIZON_SESSIONS = {
    "i2": (("i12", 12, 24),),
    "i3": (("i8", 8, 16), ("i16", 16, 24)),
    "i4": (("i6", 6, 12), ("i12", 12, 18), ("i18", 18, 24)),
}

# Forecast horizons scored by the report, in report order.
HORIZONS = ("baf", "da", "i2", "i3", "i4")
ADJUSTED_HORIZONS = ("da", "i2", "i3", "i4")


@dataclass(frozen=True)
class RunWindow:
    """Parameters of one report run.

    ``start`` and ``end`` bound the closed window of forecast hours.
    ``doc_start`` and ``doc_end`` bound the days of the documents read for
    them; unset, they are the same.  A short restatement needs a wider
    document window, as a document may begin before the hours it covers.
    ``since`` selects metered documents changed at or
    after it.  Values are UTC wall-clock texts or ``datetime`` objects.
    """

    start: str | datetime = "2025-03-03 00:00:00"
    end: str | datetime = "2025-04-28 00:00:00"
    since: str | datetime | None = "2025-03-05 00:00:00"
    doc_start: str | datetime | None = None
    doc_end: str | datetime | None = None

    @property
    def documents(self) -> "RunWindow":
        """The window for reading documents."""
        return RunWindow(self.doc_start or self.start, self.doc_end or self.end, self.since)

    def with_since(self, since) -> "RunWindow":
        return replace(self, since=since)


DEFAULT_WINDOW = RunWindow()
# Instant used by point-in-time plan views when none is given.
DEFAULT_AS_OF = "2025-04-01 00:00:00"
