"""UTC time arithmetic that doesn't depend on the session's time zone."""

HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return SQL for the number of whole periods between the Unix epoch and ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Return SQL that truncates ``timestamp`` to the start of its period, such as its UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, period_seconds)} * {period_seconds})"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST({period_number(timestamp, DAY)} AS INT))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def exact_seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, with microsecond precision."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND})"


def time_text(timestamp: str) -> str:
    """Return SQL that formats ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to whole seconds."""
    return f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * unix_seconds({timestamp}) AS STRING)"
