"""Column-level cleaning functions.

Every function takes and returns ``Column`` objects built only from Spark built-ins, so they stay inside
whole-stage code generation and never call Python per row. All parsing is lenient: text that cannot be
read gives NULL instead of failing the job, which matters because Spark runs with ANSI casts on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch used to turn zone-less timestamps into microsecond counts without touching the session zone.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped by ``trim_ws``: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace of any kind (``trim`` alone strips spaces only)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_code(c: Column | str) -> Column:
    """Flight number in canonical form: only ASCII letters and digits, upper-cased."""
    # ``\P{Alnum}`` is the same class as ``[^a-zA-Z0-9]``, but is matched several times faster.
    return F.upper(F.regexp_replace(_col(c), r"\P{Alnum}", ""))


def flight_key(code: Column | str, day_text: Column | str) -> Column:
    """Surrogate flight key: lower-case hex MD5 of ``<normalized code>_<day text>``.

    The day text is used as given (callers trim or reformat it first). NULL if either part is NULL,
    which is why ``concat`` is used rather than ``concat_ws``.
    """
    return F.md5(F.concat(normalize_code(code), F.lit("_"), _col(day_text)))


def int_from_digits(c: Column | str) -> Column:
    """Keep only the digits of an id such as ``BK-00042`` and read them as an int (NULL if none)."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def int_from_suffix(c: Column | str, width: int = 5) -> Column:
    """Read the last ``width`` characters as an int; shorter text gives NULL."""
    c = _col(c)
    return F.when(F.length(c) >= width, F.substring(c, -width, width).try_cast("int"))


def strict_int(c: Column | str) -> Column:
    """Trimmed integer text as int; anything else (``2.0``, ``n/a``, empty, overflow) gives NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def integer_text(c: Column | str) -> Column:
    """Integer text (leading zeros ignored) read as a bigint; NULL for anything that is not one."""
    t = _col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def lenient_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed numeric text as decimal(precision, scale), rounded half up; junk or overflow gives NULL."""
    return trim_ws(c).try_cast(f"decimal({precision},{scale})")


def upper_label(c: Column | str, default: str | None = None) -> Column:
    """Trim and upper-case a label; NULL becomes ``default`` while blank text stays blank."""
    out = F.upper(trim_ws(c))
    return out if default is None else F.coalesce(out, F.lit(default))


def first_non_blank(*cols: Column | str) -> Column:
    """First argument that is non-empty after trimming, trimmed; NULL if none."""
    return F.coalesce(*[F.nullif(trim_ws(c), F.lit("")) for c in cols])


def round_to_millis(ts: Column | str) -> Column:
    """Round a zone-less timestamp half up to whole milliseconds, without any time-zone conversion."""
    ts = _col(ts)
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts)
    shift = F.lit(500) - F.pmod(micros + F.lit(500), F.lit(1000))
    return F.timestamp_add("MICROSECOND", shift, ts)


def iso_timestamp(c: Column | str) -> Column:
    """ISO date-time text with ``T`` or a space as separator, as a millisecond ``timestamp_ntz``."""
    text = F.regexp_replace(trim_ws(c), "T", " ")
    return round_to_millis(text.try_cast("timestamp_ntz"))


def day_to_midnight(c: Column | str) -> Column:
    """Day text (``yyyy-MM-dd``) as a zone-less midnight timestamp."""
    return trim_ws(c).try_cast("date").cast("timestamp_ntz")


def clock_timestamp(day: Column | str, time: Column | str) -> Column:
    """Join an ISO day and a wall-clock time into a timestamp.

    A time containing upper-case ``AM`` or ``PM`` is read on a 12-hour clock (``12:10 AM`` is 00:10),
    any other on a 24-hour clock; hours and minutes only. Invalid text gives NULL: the clock shape and
    the calendar day are checked first, so the parse itself can never fail.
    """
    d = trim_ws(day)
    t = trim_ws(time)
    text = F.concat(d, F.lit(" "), t)
    day_ok = F.try_to_date(d, "yyyy-M-d").isNotNull()
    twelve = t.contains("AM") | t.contains("PM")
    ok12 = t.rlike(r"^(0?[1-9]|1[0-2]):[0-5]?[0-9] (AM|PM)$")
    ok24 = t.rlike(r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]$")
    return (
        F.when(day_ok & twelve & ok12, F.to_timestamp_ntz(text, F.lit("yyyy-M-d h:m a")))
        .when(day_ok & ~twelve & ok24, F.to_timestamp_ntz(text, F.lit("yyyy-M-d H:m")))
    )


def schedule_departure(date_text: Column | str, time_text: Column | str) -> Column:
    """Departure time of a schedule row.

    The day is the trimmed date text up to its first space, day-first (``d/M/yyyy``) when it holds a
    ``/`` and ISO otherwise. The time is used only when it is a plain 24-hour ``H:mm``; anything else
    (``TBD``, NULL, seconds, AM/PM) means midnight.
    """
    raw = F.substring_index(trim_ws(date_text), " ", 1)
    day = F.when(raw.contains("/"), F.try_to_date(raw, "d/M/yyyy")).otherwise(F.try_to_date(raw, "yyyy-M-d"))
    t = trim_ws(time_text)
    clock = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"
    minutes = F.coalesce(
        F.regexp_extract(t, clock, 1).try_cast("int") * 60 + F.regexp_extract(t, clock, 2).try_cast("int"), F.lit(0)
    )
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def day_text_of(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a timestamp or date column."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def timestamp_text_to_day(c: Column | str) -> Column:
    """A day or a date-time text (``T`` or space separated) reduced to ``yyyy-MM-dd`` text."""
    text = F.regexp_replace(_col(c), "T", " ")
    return day_text_of(text.try_cast("timestamp_ntz").cast("date"))


# Shapes a booking's departure day may take; anything else is dropped.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
YEAR_FIRST_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def booking_day_shape_ok(c: Column | str) -> Column:
    """True when the trimmed text has one of the three accepted departure-day shapes."""
    t = trim_ws(c)
    return t.rlike(ISO_DAY) | t.rlike(DAY_FIRST_DASH) | t.rlike(YEAR_FIRST_SLASH)


def booking_day_text(c: Column | str, legacy_key: bool = False) -> Column:
    """A booking's departure day rewritten as ``yyyy-MM-dd``.

    ISO text passes through, ``yyyy/MM/dd`` has its slashes replaced and ``dd-MM-yyyy`` is read as a
    calendar date. With ``legacy_key`` the day-first form becomes ``yyyy-MM-dd 00:00:00.000``, the text
    older loads hashed into the flight key.
    """
    t = trim_ws(c)
    day_first = F.try_to_date(t, "dd-MM-yyyy")
    rendered = (
        F.date_format(day_first, "yyyy-MM-dd 00:00:00.000") if legacy_key else day_text_of(day_first)
    )
    return (
        F.when(t.rlike(ISO_DAY), t)
        .when(t.rlike(DAY_FIRST_DASH), rendered)
        .when(t.rlike(YEAR_FIRST_SLASH), F.regexp_replace(t, "/", "-"))
    )


def invert_rate(rate: Column | str) -> Column:
    """Shekels per foreign unit from foreign units per shekel, as decimal(10,5); zero stays zero."""
    r = _col(rate)
    return F.when(r == 0, F.lit(0).cast("decimal(10,5)")).otherwise(
        (F.lit(1.0) / r).try_cast("decimal(10,5)")
    )


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """Amount times rate rounded half up to 2 places; a missing rate counts as 1."""
    a = _col(amount)
    r = F.coalesce(_col(rate), F.lit(1).cast("decimal(10,5)"))
    return F.round(a * r, 2).cast("decimal(18,2)")


def whole_units_between(unit: str, start: Column | str, end: Column | str) -> Column:
    """Signed whole ``unit`` count from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))
