"""Column expressions: thresholds, rounding, time zones, text rendering.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# A decimal number with optional sign, fraction and exponent, e.g. "-5", "12.50", "4.1e+01".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted tick time text: date, time, up to six fraction digits, then a +HH:MM / -HH:MM offset.
TICK_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without the white space around it: blanks, tabs and all line breaks."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def finite(c) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def whole_object(text, members: str) -> Column:
    """The named members of a text that is one JSON object and nothing else; null for any other text.

    The parser stops at the end of the first value. So an empty object is put behind the text,
    and both must come out as the elements of one array: more or less text gives another number.
    """
    parsed = F.from_json(F.concat(F.lit("["), col(text), F.lit(",{}]")), f"array<struct<{members}>>",
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    # A filter names the parsed text once, so it is not parsed again for its result.
    return F.get(F.filter(F.array(parsed), lambda p: F.size(p) == 2), 0)[0]


def parse_threshold(price_text) -> Column:
    """A typed threshold as a double, or null when it is not a plain decimal number.

    Surrounding white space is removed; '$40', '1,020', 'abc', 'NaN', 'inf' and
    '' are invalid.
    """
    t = strip(price_text)
    parsed = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & finite(parsed), parsed)


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero on the shortest decimal form (Spark's ``round``)."""
    return F.round(col(c), digits)


def percent_change(new, base, digits: int = 2) -> Column:
    """round((new - base) / base * 100, digits); null for a zero or null base."""
    new, base = col(new), col(base)
    return F.when(base != 0, round_half_up(F.try_divide(new - base, base) * 100, digits))


def fixed2(c) -> Column:
    """Text with exactly two decimals and no thousands separator; null stays null."""
    c = col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f", round_half_up(c, 2)))


def wallclock(ts, tz: str, spark: SparkSession | None = None) -> Column:
    """Wall-clock time of an instant in ``tz``, as TIMESTAMP_NTZ.

    Independent of the session time zone: the instant is first read in the
    session zone, then converted to ``tz``.
    """
    spark = spark or SparkSession.getActiveSession()
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit(tz), col(ts).cast("timestamp_ntz"))


def local_date(ts, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(wallclock(ts, tz))


def instant(wall, tz: str) -> Column:
    """The instant at which clocks in ``tz`` show the wall-clock time ``wall``."""
    session_tz = SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(tz), F.lit(session_tz), col(wall).cast("timestamp_ntz")).cast("timestamp")


def published_instant(published_at) -> Column:
    """Instant of a UTC time written ``yyyy-MM-ddTHH:mm:ssZ``; null for any other text."""
    c = col(published_at)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"), c.try_cast("timestamp"))


def offset_text(ts, tz: str) -> Column:
    """The UTC offset of ``tz`` at an instant, as +HH:MM / -HH:MM."""
    local = wallclock(ts, tz)
    utc = wallclock(ts, "UTC")
    # Both wall-clock values are read in the same zone, so their difference is the offset.
    minutes = ((F.unix_micros(local.cast("timestamp")) - F.unix_micros(utc.cast("timestamp"))) / 60000000).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    return F.concat(sign, F.lpad((mag / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((mag % 60).cast("string"), 2, "0"))


def exchange_time_text(ts, tz: str = NEW_YORK) -> Column:
    """Wall-clock text in ``tz``: yyyy-MM-dd HH:mm:ss[.ffffff]+HH:MM, fraction only when non-zero."""
    local = wallclock(ts, tz)
    micros = F.unix_micros(col(ts)) % 1000000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.date_format(local, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), frac, offset_text(ts, tz))


def greeting_name(first_name) -> Column:
    """First character upper-cased, the rest unchanged; empty for null or empty names."""
    s = F.coalesce(col(first_name), F.lit(""))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))


def html_escape(c) -> Column:
    """Escape text for HTML; null becomes the empty string."""
    s = F.coalesce(col(c), F.lit(""))
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        s = F.replace(s, F.lit(raw), F.lit(esc))
    return s


def stable_id(*parts, prefix: str = "", length: int = 24) -> Column:
    """A deterministic hexadecimal identifier of the given columns."""
    payload = F.to_json(F.struct(*[col(p) for p in parts]))
    return F.substring(F.sha2(F.concat(F.lit(prefix), payload), 256), 1, length)
