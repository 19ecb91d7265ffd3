"""Column expressions for event fields.

Every helper returns a Column built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Unknown"
MICROS_PER_DAY = 86_400_000_000

# Roots of the event-code taxonomy: the first two digits of a code.
KNOWN_ROOTS = [f"{i:02d}" for i in range(1, 21)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_country(c: Column | str) -> Column:
    """NULL or empty becomes 'Unknown'; white space alone is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_COUNTRY)).otherwise(c)


def clean_country(c: Column | str) -> Column:
    """Default an empty country, then turn each comma into one space."""
    return F.translate(default_country(c), ",", " ")


def event_root(code: Column | str) -> Column:
    """First two characters of an event code ('' stays '', '9' stays '9')."""
    return F.substring(_col(code), 1, 2)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """A date as the timestamp of its 00:00 UTC."""
    days = F.unix_date(_col(d)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def month_text(d: Column | str) -> Column:
    """A date rendered as yyyy-MM."""
    return F.date_format(_col(d), "yyyy-MM")


def strict_ymd_date(text: Column | str) -> Column:
    """Parse year-month-day with a 4-digit year and 1- or 2-digit month and day.

    Anything else, including impossible days such as 1995-02-30, is NULL.
    """
    text = _col(text)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def ascii_only(c: Column | str) -> Column:
    """Delete every non-ASCII character."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def exact_mean(c: Column | str) -> Column:
    """Mean of a DOUBLE column summed as DECIMAL, so it is exact for decimal-valued
    data (such as one-decimal scores) and independent of summation order.
    Ranks and thresholds on means then do not depend on partitioning."""
    return F.avg(_col(c).cast("decimal(30,12)")).cast("double")
