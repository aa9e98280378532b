"""Requests, windows and the default summer-campaign parameters.

Windows are inclusive calendar-day ranges. They become literal predicates on
the raw timestamp or day column, so Spark can prune partitions and push the
filter into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Window:
    """An inclusive range of calendar days."""

    start: dt.date
    end: dt.date

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.end < self.start:
            raise ValueError(f"reversed window {self.start}..{self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def end_exclusive(self) -> dt.datetime:
        """Midnight after the last day, for half-open timestamp predicates."""
        return dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time())

    @property
    def start_int(self) -> int:
        return int(self.start.strftime("%Y%m%d"))

    @property
    def end_int(self) -> int:
        return int(self.end.strftime("%Y%m%d"))

    def shifted_years(self, years: int) -> "Window":
        """The same calendar dates ``years`` earlier; a 29 February end point is rejected."""
        for d in (self.start, self.end):
            if d.month == 2 and d.day == 29:
                raise ValueError(f"29 February cannot be shifted by years: {d}")
        return Window(self.start.replace(year=self.start.year - years), self.end.replace(year=self.end.year - years))

    def label(self) -> str:
        return f"{self.start.isoformat()}~{self.end.isoformat()}"


@dataclass(frozen=True)
class CampaignRequest:
    """What a campaign review needs: two periods, a target and optional source windows."""

    name: str
    current: Window
    last_year: Window
    target: float
    as_of: dt.date
    deposit_source: Window | None = None
    reservoir_source: Window | None = None
    deposit_source_last_year: Window | None = None
    reservoir_source_last_year: Window | None = None
    periods: tuple = field(default=("current", "last_year"))

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_date(self.as_of))
        for w in (self.current, self.last_year):
            for d in (w.start, w.end):
                if d.month == 2 and d.day == 29:
                    raise ValueError(f"a campaign window may not start or end on 29 February: {d}")
        if self.current.days != self.last_year.days:
            raise ValueError("the current and last-year windows must have the same length")
        if not (self.last_year.end < self.current.start or self.current.end < self.last_year.start):
            raise ValueError("the current and last-year windows overlap")

    @classmethod
    def create(cls, name, start, end, target, as_of, deposit_source=None, reservoir_source=None):
        """Build a request whose last-year period is the same dates one year earlier."""
        current = Window(start, end)
        dep = Window(*deposit_source) if deposit_source else None
        res = Window(*reservoir_source) if reservoir_source else None
        return cls(
            name=name,
            current=current,
            last_year=current.shifted_years(1),
            target=float(target),
            as_of=as_date(as_of),
            deposit_source=dep,
            reservoir_source=res,
            deposit_source_last_year=_shift_unchecked(dep),
            reservoir_source_last_year=_shift_unchecked(res),
        )

    def window(self, period: str) -> Window:
        return self.current if period == "current" else self.last_year

    def source_window(self, kind: str, period: str) -> Window | None:
        if kind == "deposit":
            return self.deposit_source if period == "current" else self.deposit_source_last_year
        return self.reservoir_source if period == "current" else self.reservoir_source_last_year

    def period_windows(self) -> list[tuple[str, Window]]:
        return [("current", self.current), ("last_year", self.last_year)]


def _shift_unchecked(w: Window | None) -> Window | None:
    """Source windows move one year back; 29 February becomes 28 February."""
    if w is None:
        return None

    def back(d: dt.date) -> dt.date:
        try:
            return d.replace(year=d.year - 1)
        except ValueError:
            return d.replace(year=d.year - 1, day=28)

    return Window(back(w.start), back(w.end))


# The summer 2026 campaign used by the packaged jobs.
SUMMER_2026 = CampaignRequest.create(
    name="summer_2026",
    start="2026-07-01",
    end="2026-08-31",
    target=150_000_000,
    as_of="2026-08-10",
    deposit_source=("2026-05-01", "2026-06-30"),
    reservoir_source=("2026-04-01", "2026-06-30"),
)
