"""Column expressions that decode message payloads and split them into fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM. ANSI mode stays on: nothing here can throw on bad input, because every cast is
a ``try_cast`` behind a pattern check and every array access is a ``get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the parsers accept it: optional surrounding white space, optional sign, then digits
# with an optional fraction and exponent, or NaN, or Infinity.
NUMBER_PATTERN = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"

# An id: an optional sign and ASCII digits, with nothing around them (not even a final line break).
ID_PATTERN = r"^[+-]?[0-9]+\z"

# A leniently read integer: white space around an optional sign and digits, optionally followed
# by a '.' and more digits that are dropped.
LENIENT_INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary payload as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def second_line(text: Column | str) -> Column:
    """The text between the first and second line feed, unchanged; null with fewer than two."""
    parts = F.split(_col(text), "\n", 3)
    return F.when(F.size(parts) == 3, F.get(parts, 1))


def split_exact(line: Column | str, n: int) -> Column:
    """Split at the first ``n - 1`` commas into exactly ``n`` fields, the last keeping the rest.

    There is no quoting, escaping or trimming. The result is null when the line is null or has
    fewer than ``n - 1`` commas.
    """
    if n < 2:
        raise ValueError("split_exact needs at least two fields")
    parts = F.split(_col(line), ",", n)
    return F.when(F.size(parts) == n, parts)


def comma_tokens(line: Column | str) -> Column:
    """Every comma-separated token of a line, empty ones included."""
    return F.split(_col(line), ",", -1)


def is_number(text: Column | str) -> Column:
    """True when the text is a number as the parsers accept it; false for null."""
    return F.coalesce(_col(text).rlike(NUMBER_PATTERN), F.lit(False))


# The same, capturing the number without its surrounding white space.
_NUMBER_CORE = r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity))\s*$"


def to_number(text: Column | str) -> Column:
    """The text as a double when it is a number, else null (one regular expression, then a cast)."""
    return F.regexp_extract(_col(text), _NUMBER_CORE, 1).try_cast("double")


def is_id(text: Column | str) -> Column:
    """True when the text is an optional sign and digits that fit a 64-bit integer."""
    c = _col(text)
    return F.coalesce(c.rlike(ID_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def to_id(text: Column | str) -> Column:
    """The text as a 64-bit id when :func:`is_id` holds, else null."""
    c = _col(text)
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def lenient_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Read an integer leniently: surrounding white space ignored, a fraction dropped.

    ``'2.0'`` and ``' 2.7 '`` give 2. Empty text, letters, null and values out of range give null.
    """
    c = _col(text)
    # Plain integers, the common case, need no regular expression: try_cast already ignores
    # surrounding white space and takes a sign. Only text it rejects is matched against the
    # lenient pattern, which also drops a fraction.
    digits = F.regexp_extract(c, LENIENT_INTEGER_PATTERN, 1)
    return F.coalesce(c.try_cast(data_type), digits.try_cast(data_type))


def count_char(text: Column | str, char: str) -> Column:
    """How many times a single character occurs in the text."""
    c = _col(text)
    return F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))
