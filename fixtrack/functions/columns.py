"""Column expressions shared by the issue and contributor jobs.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses the tracker uses for finished work, and the one resolution that
# means the work was actually fixed.
FIXED_STATUSES = ("Closed", "Resolved")
FIXED_RESOLUTION = "Fixed"

# First day counted by the reports and by the nightly extract.
DEFAULT_SINCE = datetime.date(2010, 10, 1)

# Marker for a missing field in tab-separated text.
NULL_MARKER = "\\N"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+\z", "")


def parse_id(c: str | Column) -> Column:
    """Read an id written as an optional sign and base-ten digits.

    Outer white space is ignored. Anything else, including the empty string
    and values that do not fit 64 bits, gives NULL.
    """
    t = strip_outer_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def day_of(c: str | Column) -> Column:
    """Calendar day of a timestamp, with no time-zone shift for TIMESTAMP_NTZ."""
    return F.to_date(col(c))


def day_text(c: str | Column) -> Column:
    """A date written as YYYY-MM-DD."""
    return F.date_format(col(c), "yyyy-MM-dd")


def start_of_day(day: datetime.date) -> Column:
    """Midnight at the start of ``day`` as TIMESTAMP_NTZ."""
    return F.lit(day).cast("timestamp_ntz")


def email_domain(c: str | Column) -> Column:
    """Text between the first and the second @ of an address.

    NULL when the address is NULL or has no @; the empty string when nothing
    follows the @. Case and spaces are kept.
    """
    e = col(c)
    return F.when(F.instr(e, "@") > 0, F.get(F.split(e, "@", -1), 1))


def with_label(c: str | Column, label: str | None) -> Column:
    """The value as text, or ``label`` when it is missing."""
    v = col(c).cast("string")
    return v if label is None else F.coalesce(v, F.lit(label))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ safe)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end``, rounded down (so -0.5 days is -1)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


def escape_field(c: str | Column) -> Column:
    """Write one field for tab-separated text that can be parsed back exactly.

    Backslash, tab, newline and carriage return become two-character escapes
    and NULL becomes ``\\N``.
    """
    v = col(c).cast("string")
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit("\t"), F.lit("\\t"))
    v = F.replace(v, F.lit("\n"), F.lit("\\n"))
    v = F.replace(v, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(v, F.lit(NULL_MARKER))


def unescape_field(c: str | Column) -> Column:
    """Inverse of :func:`escape_field` for one already split field."""
    v = col(c)
    # Cut at escaped backslashes first, so that an escaped backslash followed
    # by a t stays a backslash and a t; decode the pieces; join them back.
    pieces = F.split(v, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(
            F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
            F.lit("\\r"),
            F.lit("\r"),
        ),
    )
    return F.when(v == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(
        F.array_join(decoded, "\\")
    )


def strict_day(c: str | Column) -> Column:
    """A day written exactly as YYYY-MM-DD and valid on the calendar, else NULL."""
    v = col(c)
    return F.when(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd")
    )


def nulls_last_key(c: str | Column) -> Column:
    """Struct that sorts NULL after every value when ordered ascending."""
    v = col(c)
    return F.struct(v.isNull().alias("missing"), v.alias("value"))
