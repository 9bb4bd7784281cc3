"""Column expressions for reading delivered text: missing markers, trimming,
strict number and timestamp parsing.

Every function here returns a Spark ``Column`` built only from built-in SQL
functions, so it stays inside whole-stage code generation and never leaves the
JVM. All parsing uses the ``try_`` forms: bad text becomes null instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in delivered records, compared exactly.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# A finite decimal number: optional sign, digits with an optional point, and an
# optional exponent. No thousands separators, units, words or white space.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd HH:mm:ss, 'T' allowed for the space, optional fraction of 1-9 digits.
ISO_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?\z"
)
# MM/dd/yyyy HH:mm
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

# Unicode White_Space at either end of a text (Java's (?U)\s).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is null or one of the missing markers."""
    c = as_col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def is_missing_double(c: Column | str) -> Column:
    """True when a double is null or NaN."""
    c = as_col(c)
    return c.isNull() | F.isnan(c)


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends.

    Spark's ``trim`` removes only the ASCII space, so a regular expression is
    used instead.
    """
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def parse_number(c: Column | str) -> Column:
    """Parse a finite decimal number; anything else (missing markers, commas,
    units, words, infinities, overflow) becomes null."""
    c = as_col(c)
    value = c.try_cast("double")
    return F.when(
        c.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value
    )


def parse_timestamp(c: Column | str) -> Column:
    """Parse a local time without zone into ``timestamp_ntz``.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), with an optional fraction
    of up to nine digits truncated to microseconds, and ``MM/dd/yyyy HH:mm``.
    Impossible dates and times give null.

    A strict pattern decides the form; the conversion itself is Spark's own
    string-to-timestamp cast, which validates the calendar and truncates the
    fraction. The US form is rewritten to the ISO form first.
    """
    c = as_col(c)
    us_as_iso = F.regexp_replace(c, US_TIME_PATTERN, "$3-$1-$2 $4:$5:00")
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz")).when(
        c.rlike(US_TIME_PATTERN), us_as_iso.try_cast("timestamp_ntz")
    )


def month_text(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(as_col(ts), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds. Subtracting local times involves no time
    zone, so a clock change between them adds or removes nothing."""
    seconds = (as_col(end) - as_col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours, fractions kept, computed without any time zone."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """end - start in minutes, fractions kept, computed without any time zone."""
    return micros_between(start, end) / F.lit(60_000_000.0)
