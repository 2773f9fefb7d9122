"""Injectable clocks for reproducible runs and reports."""

from collections.abc import Callable
from datetime import UTC, datetime

Clock = Callable[[], datetime]


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns `timestamp`."""
    return lambda: timestamp


# Default "now" for file-based queries. They read a static extract, so using the system clock
# would make every load look stale. For other extracts, pass their extraction time instead.
EXTRACT_TIME = utc(2025, 7, 1, 9)
