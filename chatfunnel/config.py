"""Report parameters.

Every report of the library is parameterised by one frozen :class:`FunnelConfig`.
The defaults are the figures the original reports were written for: tenant 8,
bookings whose source contains ``assistant``, ad traffic whose origin contains
``ctwa``, a 0.6 similarity threshold, the months January to June 2026, a 30-day
trailing window and a fixed reporting clock of 2026-07-01 00:00.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from fractions import Fraction

# First days of the six calendar months the monthly calendar reports on.
FIRST_HALF_2026 = tuple(date(2026, month, 1) for month in range(1, 7))


@dataclass(frozen=True)
class FunnelConfig:
    """Parameters shared by the funnel, calendar and exclusion operators.

    ``as_of`` is a clock, not a cut-off: time windows start at ``as_of`` minus
    ``trailing_days`` and have no upper end, so rows after ``as_of`` count.
    ``similarity_threshold`` is a fraction so that score comparisons stay in
    integers (``num * union <= den * intersection``).
    """

    tenant_id: int = 8
    booking_pattern: str = "%assistant%"
    origin_pattern: str = "%CTWA%"
    bot_sender: str = "bot"
    lead_sender: str = "lead"
    similarity_threshold: Fraction = Fraction(3, 5)
    months: tuple[date, ...] = FIRST_HALF_2026
    trailing_days: int = 30
    as_of: datetime = datetime(2026, 7, 1)
    # Largest row count a catalogue-sized side may have to be broadcast.
    broadcast_row_limit: int = 1_000_000
    # Number of salt buckets used when a catalogue side is too large to broadcast.
    salt_buckets: int = 64

    @property
    def month_columns(self) -> list[str]:
        """Output column names of the calendar months, e.g. ``m_2026_01``."""
        return [f"m_{m.year:04d}_{m.month:02d}" for m in self.months]

    def at_present(self) -> FunnelConfig:
        """The same parameters with the clock set to now, once for a whole run."""
        return replace(self, as_of=datetime.now())

    @property
    def threshold_fraction(self) -> Fraction:
        return Fraction(self.similarity_threshold).limit_denominator(10_000)


DEFAULT_CONFIG = FunnelConfig()
