"""Column expressions that turn delivered order text into typed values.

Each parser returns null for text it does not accept, so a bad field never
fails a job; the cleaning rules decide what a null means.  All of them are
built-in Spark expressions (one regular-expression test per field at most),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space in numeric and time fields.
WHITESPACE = " \t\n\r\f\u000b"

# Patterns the text of a field must match before it is converted.  Numeric
# patterns allow surrounding white space, which Spark's casts ignore.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

# Amounts at or beyond this magnitude are treated as unparseable.
AMOUNT_LIMIT = 1e14

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_bigint(c: Column | str) -> Column:
    """Base-10 integer text (optional sign) within 64 bits, else null."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Base-10 integer text (optional sign) within 32 bits, else null."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Plain decimal text with absolute value below 1e14, else null.

    Exponents, NaN, infinities, thousands separators and words are rejected.
    """
    t = _col(c)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(AMOUNT_LIMIT)), v)


def parse_timestamp(c: Column | str) -> Column:
    """ISO-style date or date-time text as a UTC instant, else null.

    Accepts ``YYYY-MM-DD`` optionally followed by ``T`` or one space and
    ``HH:MM:SS`` with a 1 to 6 digit fraction, optionally ending in ``Z`` or a
    ``+HH:MM``/``-HH:MM`` offset.  The text must name a real calendar time:
    February 30, hour 24 and second 60 give null.  An offset is converted to
    UTC and no offset means UTC, whatever the session time zone.

    The pattern check guards Spark's native string-to-timestamp cast, which
    is far cheaper per row than a formatter but accepts more forms.
    """
    t = stripped(c)
    zoned = t.endswith("Z") | (F.substring(t, -6, 1).isin("+", "-") & (F.length(t) >= 25))
    body = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    with_zone = F.when(zoned, t).otherwise(F.concat(body, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_TEXT), with_zone.try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, the fraction of a second dropped."""
    return F.unix_seconds(_col(ts))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    s = epoch_seconds(ts)
    whole_days = (s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def ntz_as_utc(c: Column | str) -> Column:
    """A wall-clock timestamp (without zone) read as a UTC instant."""
    return parse_timestamp(_col(c).cast("string"))
