"""Column expressions that clean and type raw incident fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and are pushed through the optimizer like any projection.

Rules shared by every analysis:

* Trimming strips the characters U+0000 to U+0020 at both ends.  Tabs and
  control characters go; a no-break space (U+00A0) stays.
* A key that is blank after trimming is null and forms its own group.
* An integer is an optional sign and digits after trimming, within 32 bits.
* A decimal is an optional sign, digits and an optional ``.digits``
  fraction after trimming: no exponent, separators, symbols, NaN or
  Infinity.  It is rounded half up to six places and may have up to 32
  digits before them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlens.schema import LOSS_TYPE

# Characters removed by trimming: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# ASCII white space, as a whitespace tokenizer splits on it:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value with U+0000..U+0020 removed at both ends (null stays null)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def key(c: str | Column, already_trimmed: bool = False) -> Column:
    """A grouping key: trimmed, with a blank value turned into null."""
    t = _col(c) if already_trimmed else trimmed(c)
    return F.when(t != "", t)


def present(c: str | Column) -> Column:
    """True when the raw field was delivered at all (not null)."""
    return _col(c).isNotNull()


def valid_int(c: str | Column, already_trimmed: bool = False) -> Column:
    """The field as a 32-bit integer, or null when it is not a valid one.

    Once trimmed, an ASCII value is accepted by Spark's ANSI integer cast
    exactly when it is a sign and digits within 32 bits, so no regular
    expression is needed; the checks keep out other Unicode spaces and
    U+007F, which the cast would strip.
    """
    t = _col(c) if already_trimmed else trimmed(c)
    return F.when((F.octet_length(t) == F.length(t)) & ~t.contains("\x7f"), t.try_cast("int"))


def valid_decimal(c: str | Column, data_type=LOSS_TYPE, already_trimmed: bool = False) -> Column:
    """The field as a decimal rounded half up to six places, or null.

    The pattern is needed: the decimal cast alone also takes exponents,
    ``.5`` and non-ASCII digits.
    """
    t = _col(c) if already_trimmed else trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(data_type))


def is_header(country: str | Column = "country") -> Column:
    """True for a repeated header row (its trimmed country is the header)."""
    from incidentlens.schema import HEADER_COUNTRY

    return F.coalesce(trimmed(country) == F.lit(HEADER_COUNTRY), F.lit(False))


def all_null(cols) -> Column:
    """True when every listed column is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNull()
    return cond


def has_delimiter_or_space(c: str | Column, delimiter: str) -> Column:
    """True when a raw value is empty or holds ASCII white space or the delimiter.

    Legacy keys were whitespace-separated tokens and could not hold such
    values; the legacy analyses leave those rows out on purpose.
    """
    col = _col(c)
    pattern = ASCII_WHITESPACE_CLASS[:-1] + "\\" + delimiter + "]"
    return col.isNull() | (col == "") | col.rlike(pattern)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in a form that orders exactly.

    Means compared as doubles can tie or cross through rounding.  This is the
    quotient to six places, followed by what the rounding left over, to 16.
    ``numerator`` is an exact sum: an integer, or a decimal of scale 6 (a sum
    of losses); any 64-bit count fits the denominator.
    """
    total, count = numerator.cast("decimal(38,6)"), denominator.cast("decimal(19,0)")
    quotient = (total / count).cast("decimal(38,6)")
    rest = (total - quotient * count).cast("decimal(28,6)") / count
    return F.struct(quotient.alias("quotient"), rest.alias("rest"))


def mean(sum_col: Column, count_col: Column) -> Column:
    """Sum divided by count, as a double (the sum is exact before dividing)."""
    return sum_col.cast("double") / count_col
