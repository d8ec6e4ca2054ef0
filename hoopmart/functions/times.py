"""SQL expressions over timezone-naive UTC timestamps (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestampdiff` convert their arguments through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that
conversion. They take and return SQL strings, so they can be nested in `selectExpr` and `where`.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, time

TimestampLike = datetime | date | str


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_datetime(value: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime. Dates map to midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp(value: TimestampLike) -> str:
    """Format `value` as a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(' ')}'"


def within(
    ts: str,
    start: TimestampLike | None,
    end: TimestampLike | None,
    to_literal: Callable[..., str] = timestamp,
) -> str:
    """Build a predicate for `start <= ts <= end`. A missing bound leaves that side unbounded."""
    conditions = [
        f"{ts} {op} {to_literal(bound)}"
        for op, bound in ((">=", start), ("<=", end))
        if bound
    ]
    return f"({' AND '.join(conditions) or 'true'})"


def truncate_to_second(ts: str) -> str:
    """Truncate `ts` to whole seconds."""
    parts = ("year", "month", "day", "hour", "minute", "second")
    return f"make_timestamp_ntz({', '.join(f'{part}({ts})' for part in parts)})"


def truncate_to_hour(ts: str) -> str:
    """Truncate `ts` to the start of the hour."""
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def truncate_to_month(ts: str) -> str:
    """Truncate `ts` to the first day of the month, as a date."""
    return f"trunc(date({ts}), 'month')"


def time_key(ts: str) -> str:
    """Encode `ts` as a numeric yyyyMMddHHmmss key."""
    date_key = f"bigint(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"
    return f"({date_key} * 1000000 + hour({ts}) * 10000 + minute({ts}) * 100 + second({ts}))"


def micros_between(start: str, end: str) -> str:
    """Compute the exact number of microseconds from `start` to `end`."""
    return f"bigint(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000)"
