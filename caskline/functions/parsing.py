"""Parsers for the raw text fields of a sales record.

Each parser is a pair of column expressions: the typed value and whether the
text was acceptable. Null and the empty string are always acceptable and give
null, so a missing value never fails a load, while text that is present but
not a number does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, with spaces around.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Optional sign, digits with an optional fraction, optional exponent, with spaces around.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Four-digit year, one- or two-digit month and day.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# The coordinates member of a JSON object, if it is an array of exactly two numbers.
_TWO_NUMBERS = rf'"coordinates"\s*:\s*\[\s*({_JSON_NUMBER})\s*,\s*({_JSON_NUMBER})\s*\]'
# A whole JSON object that is sure to be valid: a type and the two numbers.
_PLAIN_POINT = rf'^\{{"type": *"[A-Za-z]*", *"coordinates": *\[{_JSON_NUMBER}, *{_JSON_NUMBER}\]\}}\z'

LONGEST_NUMBER = 100_000    # digits of a coordinate written without its exponent


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_or_null(c: Column | str) -> Column:
    """True for null or the empty string (a value of blanks is not empty)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def integer_value(c: Column | str) -> Column:
    """The 64-bit integer written in the text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def integer_valid(c: Column | str) -> Column:
    """Null or empty, or an integer that fits in 64 bits."""
    return is_blank_or_null(c) | integer_value(c).isNotNull()


def integer_fits(c: Column | str, digits: int) -> Column:
    """An integer of at most ``digits`` significant digits (leading zeros aside)."""
    return _col(c).rlike(rf"^ *[+-]?0*[0-9]{{1,{digits}}} *\z")


def decimal_numeric(c: Column | str) -> Column:
    """True when the text reads as a number at all, whatever its size."""
    return _col(c).rlike(DECIMAL_TEXT)


def decimal_value(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """The number rounded half away from zero to ``scale`` places, if it fits
    DECIMAL(precision, scale); else null.

    The cast parses the text exactly and rounds once, so no intermediate
    rounding can move a value across a half-way point; a value too large for
    the type gives null.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def decimal_valid(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Null or empty, or a number that fits DECIMAL(precision, scale) once rounded."""
    return is_blank_or_null(c) | decimal_value(c, precision, scale).isNotNull()


def sale_date(c: Column | str) -> Column:
    """Year-month-day from the first ten characters; null when they are not a real date."""
    head = F.substring(_col(c), 1, 10)
    ok = head.rlike(_DATE_TEXT) & (F.substring(head, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(head, "yyyy-M-d"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _without_exponent(text: Column) -> Column:
    """A JSON number with an exponent, written with its point where the exponent puts it."""

    def read(parts: Column) -> Column:
        digits = F.regexp_replace(parts[0], "[-.]", "")
        # Zero stays zero whatever its exponent.
        exponent = F.when(digits.rlike("[1-9]"), parts[1].try_cast("int")).otherwise(F.lit(0))
        return F.struct(digits.alias("digits"), (F.length(F.regexp_extract(parts[0], "[0-9]+", 0)) + exponent).alias("point"))

    def write(number: Column) -> Column:
        digits, point = number["digits"], number["point"]
        padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
        whole = F.greatest(point, F.lit(1))
        return _bound(padded, lambda p: F.concat(F.regexp_replace(F.substring(p, F.lit(1), whole), "^0+(?=.)", ""), F.lit("."),
                                                 F.substring(p, whole + 1, F.length(p))))

    number = _bound(F.split(text, "[eE]"), read)
    return F.concat(F.regexp_extract(text, "^-?", 0),
                    _bound(number, lambda n: F.when(F.abs(n["point"]) <= LONGEST_NUMBER, write(n))))


def plain_number(text: Column) -> Column:
    """Shortest exact decimal text of a JSON number: no exponent, no trailing zeros.

    Works on the digits, so none is lost however many there are. Null for a number that
    takes more than ``LONGEST_NUMBER`` digits to write out.
    """
    def trimmed(decimal: Column) -> Column:
        return F.rtrim(F.rtrim(decimal, F.lit("0")), F.lit("."))

    short = (F.when(text.rlike("[eE]"), trimmed(_without_exponent(text)))
             .when(text.contains("."), trimmed(text)).otherwise(text))
    return F.regexp_replace(short, r"^-0\z", "0")


def geojson_coordinates(c: Column | str) -> Column:
    """The two numbers of the ``coordinates`` member of a JSON object, as written; null for anything else.

    Quoted numbers are text and don't count. Only text that isn't a plain point goes through the JSON parser.
    """
    parsed = F.from_json(_col(c), "coordinates array<string>").getField("coordinates")
    return F.when(
        _col(c).rlike(_PLAIN_POINT) | ((F.size(parsed) == 2) & _col(c).rlike(_TWO_NUMBERS)),
        F.array(F.regexp_extract(_col(c), _TWO_NUMBERS, 1), F.regexp_extract(_col(c), _TWO_NUMBERS, 2)))


def point_parts(xy: Column) -> tuple[Column, Column, Column]:
    """(x text, y text, has exactly two numbers) of parsed coordinates."""
    x = plain_number(F.get(xy, 0))
    y = plain_number(F.get(xy, 1))
    return x, y, (F.size(xy) == 2) & x.isNotNull() & y.isNotNull()


def wkt_from_parts(c: Column | str, x: Column, y: Column, ok: Column) -> Column:
    """WKT for text ``c`` from its coordinate parts (see ``point_parts``)."""
    c = _col(c)
    point = F.when(ok, F.concat(F.lit("POINT ("), x, F.lit(" "), y, F.lit(")")))
    return F.when(c.startswith("{"), point).otherwise(c)


def wkt_from_coordinates(c: Column | str, xy: Column) -> Column:
    """WKT for text ``c`` whose parsed coordinates are ``xy``."""
    return wkt_from_parts(c, *point_parts(xy))


def geojson_to_wkt(c: Column | str) -> Column:
    """GeoJSON point text to WKT.

    An object whose ``coordinates`` holds exactly two numbers gives
    ``POINT (x y)``; any other object gives null; text that is not an object
    (WKT, empty) passes through unchanged. The ``type`` member is not read.
    Over many rows, ``caskline.operators.normalize.to_typed`` computes the
    parse and the two numbers once each, in separate projections.
    """
    return wkt_from_coordinates(c, geojson_coordinates(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """yyyy-MM of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def month_of(d: Column | str) -> Column:
    """yyyy-MM of a date, null for null."""
    return F.date_format(_col(d), "yyyy-MM")


def strip_leading_zeros(c: Column | str) -> Column:
    """County numbers written with or without leading zeros name one county."""
    return F.regexp_replace(_col(c), r"^0+(?=.)", "")
