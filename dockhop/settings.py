"""Configuration of a planning run: schedule, area, pricing and limits."""

import math
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from enum import Enum

MICROSECOND = timedelta(microseconds=1)

# Pairs of (fill ratio to exceed, percent to move). The percentage applies to the bikes at a
# surplus station, or to the free docks at a deficit station.
TIERS = ((0.9, 33), (0.75, 25), (0.5, 10))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Area:
    """An inclusive latitude/longitude bounding box. Defaults to the study area."""

    min_lat: float = 40.702070
    max_lat: float = 40.768077
    min_lon: float = -74.008304
    max_lon: float = -73.972417

    def __post_init__(self):
        _require(
            -90 <= self.min_lat <= self.max_lat <= 90,
            "latitudes must rise within -90..90",
        )
        _require(
            -180 <= self.min_lon <= self.max_lon <= 180,
            "longitudes must rise within -180..180",
        )


@dataclass(frozen=True)
class Schedule:
    """Planning windows that start every ``step`` from ``first`` up to, but excluding, ``stop``.

    Each window covers ``[start, start + length]``, both ends inclusive. Times are local and
    timezone-naive. Windows overlap if ``length >= step`` and leave gaps if ``length`` is shorter.
    """

    first: datetime = datetime(2014, 5, 1, 0, 1)
    stop: datetime = datetime(2014, 7, 31, 11, 59)
    step: timedelta = timedelta(minutes=60)
    length: timedelta = timedelta(minutes=59)

    def __post_init__(self):
        _require(self.step > timedelta(0), "the step between windows must be positive")
        _require(self.length >= timedelta(0), "a window cannot end before it starts")
        _require(
            not (self.first.tzinfo or self.stop.tzinfo), "times must not have a zone"
        )

    @classmethod
    def single(cls, start: datetime, end: datetime) -> "Schedule":
        """Create a schedule with a single window from ``start`` to ``end``."""
        return cls(
            start, start + MICROSECOND, abs(end - start) + MICROSECOND, end - start
        )

    @property
    def count(self) -> int:
        """The number of windows."""
        return max(0, -((self.first - self.stop) // self.step))

    @property
    def next_start(self) -> datetime:
        """The start of the first window after the schedule ends."""
        return self.first + self.count * self.step

    @property
    def last_instant(self) -> datetime:
        """The end of the last window."""
        return self.next_start - self.step + self.length

    @property
    def span(self) -> tuple[datetime, datetime]:
        """The time range from the start of the first window to the end of the last."""
        return self.first, self.last_instant

    @property
    def days(self) -> set[str]:
        """The dates covered by ``span``, formatted as yyyy-MM-dd."""
        start_date = self.first.date()
        end_date = self.last_instant.date()
        return {
            str(start_date + timedelta(days=n))
            for n in range((end_date - start_date).days + 1)
        }

    def gap_free(self) -> "Schedule":
        """Return a copy with tumbling windows, each ending just before the next one starts."""
        return replace(self, length=self.step - MICROSECOND)


@dataclass(frozen=True)
class Terms:
    """Revenue per bike delivered ($), taxi capacity (bikes) and cost per detour mile ($)."""

    price: float = 2.0
    capacity: int = 4
    vot: float = 6.0

    def __post_init__(self):
        _require(self.capacity >= 1, "a taxi must hold at least one bike")
        _require(
            math.isfinite(self.price) and math.isfinite(self.vot),
            "prices must be finite",
        )


class LoadRule(Enum):
    """Whether a taxi carries exactly its capacity or any number of bikes up to it."""

    FIXED = "fixed"
    VARIABLE = "variable"

    def least_load(self, terms: Terms) -> int:
        """Return the minimum number of bikes that a selected tour must carry."""
        return terms.capacity if self is LoadRule.FIXED else 1

    @property
    def default_gap(self) -> float:
        """The default optimality gap, relative to the proven upper bound."""
        return 0.02 if self is LoadRule.FIXED else 0.05


@dataclass(frozen=True)
class Settings:
    """All parameters that determine a plan.

    ``depth`` is the number of tours shortlisted per station. ``passengers`` keeps only trips with
    that passenger count. ``exact_status`` keeps only readings whose state equals ``Active``
    instead of all that contain the word. ``max_gap`` is the allowed relative optimality gap:
    0 requires an optimal plan, and ``None`` uses the load rule's default.
    """

    schedule: Schedule = Schedule()
    area: Area = Area()
    terms: Terms = Terms()
    max_pair_miles: float = 1.0
    max_detour_miles: float = 1.0
    depth: int = 50
    tiers: tuple[tuple[float, int], ...] = TIERS
    passengers: int | None = None
    exact_status: bool = False
    max_gap: float | None = None

    def __post_init__(self):
        for miles in (self.max_pair_miles, self.max_detour_miles):
            _require(
                0 <= miles < math.inf, "distance limits must be finite and not negative"
            )
        _require(
            min(self.terms.price, self.terms.vot) >= 0, "prices must not be negative"
        )
        _require(
            self.depth >= 1, "the shortlist must keep at least one tour per station"
        )
        _require(len(self.tiers) > 0, "at least one tier is needed")
        _require(
            self.max_gap is None or 0 <= self.max_gap < 1, "max_gap must be in [0, 1)"
        )

    def described(self) -> dict[str, str]:
        """Flatten the settings to a dict of strings, with keys like ``depth`` and ``terms.price``."""
        flattened = {}
        for name, value in asdict(self).items():
            nested = value if isinstance(value, dict) else {"": value}
            flattened |= {
                f"{name}.{subkey}".rstrip("."): str(subvalue)
                for subkey, subvalue in nested.items()
            }
        return flattened


# The default window for single-window runs.
SHOWCASE_WINDOW = Schedule.single(
    datetime(2014, 8, 27, 11, 4), datetime(2014, 8, 27, 12, 49)
)
