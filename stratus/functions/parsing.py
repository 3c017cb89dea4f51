"""Text and number parsing as JVM-side column expressions.

All parsing is ANSI-safe: invalid text becomes NULL through ``try_cast``
guarded by a shape check, never an exception and never a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric measures and their plausibility limits (inclusive), in kelvin,
# hPa and percent.
NUMERIC_MEASURES = ("temperature", "pressure", "humidity")
DESCRIPTION_MEASURE = "weather_description"
ALL_MEASURES = NUMERIC_MEASURES + (DESCRIPTION_MEASURE,)
LIMITS = {
    "temperature": (220.0, 330.0),
    "pressure": (0.0, 1100.0),
    "humidity": (0.0, 100.0),
}
# A reading that lost its decimal point gets it back after this many digits.
POINT_AFTER_DIGITS = {"temperature": 3, "pressure": 4, "humidity": 3}

# The description that marks a clear hour, matched exactly.
CLEAR_LABEL = "sky is clear"

# White space stripped from text edges: ASCII controls and spaces plus the
# Unicode space separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
              "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WS_RUNS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DIGITS_ONLY = r"^[0-9]+$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip surrounding white space of any kind (tabs and Unicode spaces too)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return F.regexp_replace(trim_ws(c), _WS_RUNS, " ")


def _apart(raw: Column, function: Callable[[Column], Column]) -> Column:
    """``function(raw)`` for the few texts that need it.

    Inlined, such long expressions would make the code generated for every cell
    too large for the JVM to compile.
    """
    return F.get(F.transform(F.array(raw), function), F.lit(0))


def _finite_decimal(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL) & (F.abs(number) < F.lit(float("inf"))), number)


def plain_decimal(c: Column | str) -> Column:
    """The trimmed text read as a finite plain decimal (sign, digits, point), else NULL.

    Exponents, ``nan``, ``inf``, digit separators and type suffixes are all
    rejected, whatever a permissive cast would accept.
    """
    raw = col_of(c)
    # Most cells are already plain decimals or empty; they skip the trim. Up to 300 digits
    # are always finite, so the number, which is slow to read, is read only once.
    return F.when(raw.rlike(_PLAIN_DECIMAL) & (F.length(raw) <= 300), raw.try_cast("double")).when(
        raw != "", _apart(raw, lambda text: _finite_decimal(trim_ws(text))))


def strict_timestamp(c: Column | str) -> Column:
    """Text exactly of the form ``yyyy-MM-dd HH:mm:ss`` read as timestamp_ntz, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def _by_measure(measure: Column, values: dict) -> Column:
    expr = None
    for name, value in values.items():
        expr = (F.when(measure == name, F.lit(value)) if expr is None
                else expr.when(measure == name, F.lit(value)))
    return expr


def lower_limit(measure: Column | str) -> Column:
    return _by_measure(col_of(measure), {m: lo for m, (lo, _) in LIMITS.items()})


def upper_limit(measure: Column | str) -> Column:
    return _by_measure(col_of(measure), {m: hi for m, (_, hi) in LIMITS.items()})


def point_after_digits(measure: Column | str) -> Column:
    return _by_measure(col_of(measure), POINT_AFTER_DIGITS)


def is_repair_candidate(cell: Column | str, measure: Column | str) -> Column:
    """Digits only (no sign, no point) and above the measure's upper limit."""
    t = trim_ws(cell)
    return t.rlike(_DIGITS_ONLY) & (plain_decimal(cell) > upper_limit(measure))


def repaired_text(cell: Column | str, measure: Column | str) -> Column:
    """The trimmed text with a point put back after the measure's digit count."""
    t = trim_ws(cell)
    n = point_after_digits(measure)
    return F.concat(F.substring(t, F.lit(1), n), F.lit("."),
                    F.substring(t, n + 1, F.length(t)))


def cleaned_value(cell: Column | str, measure: Column | str) -> Column:
    """Decimal point restored where lost, then read as a finite decimal (no limits)."""
    raw = col_of(cell)

    def repaired(text: Column) -> Column:
        return F.when(is_repair_candidate(text, measure), plain_decimal(
            repaired_text(text, measure))).otherwise(plain_decimal(text))

    # Most cells are plain decimals up to the limit, or empty; they need no repair.
    direct = raw.try_cast("double")
    return F.when(raw.rlike(_PLAIN_DECIMAL) & (direct <= upper_limit(measure)), direct).when(
        raw != "", _apart(raw, repaired))


def cleaned_number(number: Column | str, cell: Column | str, measure: Column | str) -> Column:
    """``cleaned_value`` of a cell that has been read by ``plain_decimal`` as ``number``."""
    number = col_of(number)
    return F.when(number <= upper_limit(measure), number).when(
        number.isNotNull(), _apart(col_of(cell), lambda text: cleaned_value(text, measure)))


def within_limits(value: Column | str, measure: Column | str) -> Column:
    value = col_of(value)
    return value.between(lower_limit(measure), upper_limit(measure))


def measure_of_file(file_name: Column | str) -> Column:
    """A file's measure is its name before the last underscore."""
    return F.regexp_extract(col_of(file_name), r"^(.*)_[^_]*$", 1)


def normalise_header_name(name: Column | str) -> Column:
    """Header names are trimmed and an underscore reads as a space."""
    return F.regexp_replace(trim_ws(name), "_", " ")


def normalise_measure(measure: Column | str) -> Column:
    raw = col_of(measure)
    # Most names are written as they should be; they skip the trim.
    return F.when(raw.isin(*ALL_MEASURES), raw).otherwise(
        _apart(raw, lambda text: F.lower(trim_ws(text))))
