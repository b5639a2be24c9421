"""Timestamp parsing: ISO-8601 instants and HTTP (RFC 7231 / e-mail) dates.

Both return UTC instants (the session zone is UTC) and null for text that does not
parse, so a bad header or control field never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, time, optional fraction, optional 'Z' or +-HH:MM zone.
ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Optional weekday and comma, day, English month name, year, time, optional zone.
HTTP_DATE_PATTERN = (
    r"(?i)\A\s*(?:[a-z]+,?\s+)?([0-9]{1,2})\s+([a-z]{3})\s+([0-9]{4})\s+"
    r"([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\s+(GMT|UTC|UT|Z|[+-][0-9]{4}))?\s*\z"
)

# English month abbreviations, January to December.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c: str | Column) -> Column:
    """ISO-8601 date-time text to a UTC timestamp; no zone means UTC; else null."""
    c = _col(c)
    # Timestamps hold microseconds; further digits are cut.
    known = F.regexp_replace(F.regexp_replace(c, " ", "T"), r"(\.[0-9]{6})[0-9]+", "$1")
    return F.when(c.rlike(ISO_INSTANT_PATTERN), known.try_cast("timestamp"))


def parse_http_date(c: str | Column) -> Column:
    """HTTP Last-Modified text to a UTC timestamp; the weekday is ignored; else null."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, HTTP_DATE_PATTERN, i)

    month_map = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = month_map[F.lower(part(2))]
    zone = F.upper(part(7))
    offset = F.when(zone.rlike(r"\A[+-][0-9]{4}\z"),
                    F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
    tz = F.coalesce(offset, F.lit("UTC"))
    ts = F.try_make_timestamp(
        part(3).cast("int"), month, part(1).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"), tz,
    )
    return F.when(c.rlike(HTTP_DATE_PATTERN) & month.isNotNull(), ts)
