"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``to_timestamp`` convert through the session time zone, where the hour skipped
by daylight saving time merges with the next one and would join to two weather rows. These
expressions avoid that conversion.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from heapq import nlargest
from itertools import chain, pairwise
from typing import NamedTuple

from kerbside.functions.sql import any_of, literal


class Month(NamedTuple):
    """A calendar month, the granularity at which tables are partitioned and refreshed."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def following(self) -> "Month":
        return (
            Month(self.year + 1, 1)
            if self.month == 12
            else Month(self.year, self.month + 1)
        )


def time_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def truncate_to_day(time: str) -> str:
    return f"CAST(CAST({time} AS date) AS timestamp_ntz)"


def truncate_to_hour(time: str) -> str:
    return f"({truncate_to_day(time)} + make_dt_interval(0, hour({time})))"


def truncate_to_month(time: str) -> str:
    return f"CAST(trunc(CAST({time} AS date), 'month') AS timestamp_ntz)"


def whole_seconds(time: str) -> str:
    """Return wall-clock seconds since the epoch, dropping fractional seconds."""
    epoch_days = f"unix_date(CAST({time} AS date))"
    return f"(86400L * {epoch_days} + 3600 * hour({time}) + 60 * minute({time}) + second({time}))"


def timestamp_from_components(year: str, month: str, day: str, hour: str) -> str:
    """Build an on-the-hour timestamp from integer components, or null if they are invalid."""
    timestamp = f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, 0, 0)"
    return f"if({year} BETWEEN 1 AND 9999, {timestamp}, NULL)"


def timestamp_from_text(parts: Sequence[str], pattern: str) -> str:
    """Parse the space-joined parts as a timestamp using ``pattern``, or return null on failure."""
    # Spark has no null-on-error parser for timestamp_ntz, so parse the string as a UTC instant.
    utc_text = " || ' ' || ".join(
        [*(f"CAST({part} AS string)" for part in parts), "'Z'"]
    )
    return to_local_time(f"try_to_timestamp({utc_text}, {literal(pattern + ' X')})")


def to_local_time(instant: str, zone: str = "UTC") -> str:
    """Convert an instant to wall-clock time in the given time zone."""
    utc = (
        f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return utc if zone == "UTC" else f"convert_timezone('UTC', {literal(zone)}, {utc})"


def within_months(time: str, months: Iterable[Month]) -> str:
    """Build a range predicate for the given months that supports Parquet predicate pushdown."""
    ranges: list[tuple[Month, Month]] = []
    for month in sorted(set(months)):
        start = ranges.pop()[0] if ranges and ranges[-1][1] == month else month
        ranges.append((start, month.following()))
    return any_of(
        f"{time} >= {_month_start_literal(start)} AND {time} < {_month_start_literal(end)}"
        for start, end in ranges
    )


def hours_since_epoch(time: str) -> str:
    """Return whole wall-clock hours since the epoch."""
    time = f"CAST({time} AS timestamp_ntz)"
    return f"(24L * unix_date(CAST({time} AS date)) + hour({time}))"


def within_hours(time: str, epoch_hours: Iterable[int], max_ranges: int = 32) -> str:
    """Build a range predicate covering ``epoch_hours`` that supports Parquet predicate pushdown.

    Only the widest gaps are excluded, so other hours may also match. This keeps the predicate
    small enough for the JVM to compile it together with the downstream operators.
    """
    epoch_hours = sorted(epoch_hours)
    gaps = [
        (prev_hour + 1, next_hour)
        for prev_hour, next_hour in pairwise(epoch_hours)
        if prev_hour + 1 < next_hour
    ]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [epoch_hours[0], *chain(*widest_gaps), epoch_hours[-1] + 1]
        if epoch_hours
        else []
    )
    timestamps = [
        f"timestampadd(HOUR, {bound}, TIMESTAMP_NTZ '1970-01-01')" for bound in bounds
    ]
    ranges = zip(timestamps[::2], timestamps[1::2], strict=True)
    return any_of(f"{time} >= {start} AND {time} < {end}" for start, end in ranges)


def _month_start_literal(month: Month) -> str:
    return f"make_timestamp_ntz({month.year}, {month.month}, 1, 0, 0, 0)"
