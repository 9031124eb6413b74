"""Column expressions for cleansing and keys.

Every helper returns a built-in Spark ``Column`` so the work stays in the JVM,
inside whole-stage code generation, and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from periodmart.spec import FeedSpec

SEPARATOR = "||"
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_name(raw: Column | str) -> Column:
    """Header field as written -> name: drop a leading byte-order mark, trim
    outer white space and turn each inner space into ``_``.  Case is kept."""
    name = F.regexp_replace(_col(raw), "^" + BOM, "")
    name = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.replace(name, F.lit(" "), F.lit("_"))


def canonical_name(raw: Column | str) -> Column:
    """Header field as written -> the canonical (upper-case) field name."""
    return F.upper(header_name(raw))


def trim_spaces(value: Column | str) -> Column:
    """Trim U+0020 only from both ends; tabs and no-break spaces stay and an
    all-space value becomes ``''``."""
    return F.btrim(_col(value), F.lit(" "))


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _date_parts(d: Column) -> tuple[Column, Column, Column]:
    """Day, month and year of a ``dd/MM/yyyy`` text, as integers."""
    return _int(F.substring(d, 1, 2)), _int(F.substring(d, 4, 2)), _int(F.substring(d, 7, 4))


def event_date(date_text: Column | str, spec: FeedSpec) -> Column:
    """Strict event date: exactly the spec's form (``dd/MM/yyyy``), a real
    calendar day, untrimmed; anything else is NULL.

    After the shape check the parts are read as integers and the day is
    validated against the month's length, which is much cheaper per row than
    a formatter."""
    d = _col(date_text)
    day, month, year = _date_parts(d)
    ok = d.rlike(spec.date_regex) & month.between(1, 12) & (year >= 1)
    first = F.make_date(year, month, F.lit(1))
    in_month = day.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(ok, F.when(in_month, F.date_add(first, day - 1)))


def event_ts(date_text: Column | str, time_text: Column | str, spec: FeedSpec) -> Column:
    """Strict wall-clock event time from a date and an ``HH:mm`` time, as
    ``timestamp_ntz`` (no zone, so no daylight-saving shift).  A missing or
    malformed time, ``24:00`` or added seconds give NULL."""
    t = _col(time_text)
    day = event_date(date_text, spec)
    hour = _int(F.substring(t, 1, 2))
    minute = _int(F.substring(t, 4, 2))
    ok = day.isNotNull() & t.rlike(spec.time_regex) & (hour <= 23) & (minute <= 59)
    d, m, y = _date_parts(_col(date_text))
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, hour, minute, F.lit(0)))


def key_text(c: Column) -> Column:
    """Text form used inside hash keys: dates ``yyyy-MM-dd``, timestamps
    ``yyyy-MM-dd HH:mm:ss``, NULL as ``''``."""
    return F.coalesce(c.cast("string"), F.lit(""))


def hash_key(*cols: Column | str) -> Column:
    """Deterministic surrogate key: lower-case hex SHA-256 of the values as
    text joined by ``||``.  NULL and ``''`` give the same key."""
    parts = [key_text(_col(c)) for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def digits(value: Column | str) -> Column:
    return F.regexp_replace(_col(value), "[^0-9]", "")


def phone(value: Column | str, spec: FeedSpec) -> Column:
    """Normalized phone: digits only, then a leading country code is dropped
    from a number of country-code-plus-subscriber length.  NULL stays NULL,
    no digits give ``''`` and other lengths are kept."""
    d = digits(value)
    cc = spec.country_code
    full = len(cc) + spec.phone_length
    return F.when(
        (F.length(d) == full) & d.startswith(cc), F.substring(d, len(cc) + 1, spec.phone_length)
    ).otherwise(d)


def money(value: Column | str, scale: int = 2) -> Column:
    """Amount text -> decimal(18, scale): trimmed, blank is NULL, every comma
    becomes a dot, rounded half away from zero; unparsable text is NULL.
    Thousands separators are not guessed (``1,234`` is 1.23)."""
    v = trim_spaces(value)
    v = F.when(v != "", F.replace(v, F.lit(","), F.lit(".")))
    return v.try_cast(DecimalType(18, scale))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 × part / whole for counts, rounded half up to ``places``, as a
    double; NULL when whole is 0.  Integer arithmetic, so the rounding is
    exact at any count."""
    scale = 10**places
    num = part.cast("long") * (200 * scale) + whole.cast("long")
    den = whole.cast("long") * 2
    return F.when(whole != 0, F.call_function("div", num, den) / F.lit(scale))


def month_index(period: Column | str) -> Column:
    """``yyyy-MM`` -> months since year 0, so period arithmetic is integer."""
    p = _col(period)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def period_of_index(idx: Column) -> Column:
    """Inverse of ``month_index``."""
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)
