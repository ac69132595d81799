"""Report magnitudes of decimal amounts and of money held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent; nothing else (no blanks, separators or line ends).
TEXT_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The mantissa of a valid number that is zero (only zeros and a point).
_ZERO_MANTISSA = r"^[+-]?[0.]*([eE].*)?\z"


def magnitude(col: Column | str) -> Column:
    """Absolute value with the scale kept; NULL becomes 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.abs(c), F.lit(0))


def text_money_valid(col: Column | str) -> Column:
    """True when the text is blank (NULL or '') or a plain decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit("")) | c.rlike(TEXT_NUMBER_PATTERN)


def text_money(col: Column | str) -> Column:
    """Reported text money: blank gives '0'; a negative gives its magnitude.

    Zero and positive values pass verbatim ('+5', '007', '-0.00'). A nonzero
    negative loses its sign and leading zeros, keeping its scale
    ('-007.50' gives '7.50', '-.5' gives '0.5'). Malformed text gives NULL;
    use :func:`text_money_valid` to reject such rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    unsigned = F.regexp_replace(F.substring(c, 2, 1 << 30), r"^0+", "")
    magnitude_text = F.when(
        unsigned.startswith(".") | (unsigned == F.lit("")), F.concat(F.lit("0"), unsigned)
    ).otherwise(unsigned)
    negative = c.startswith("-") & ~c.rlike(_ZERO_MANTISSA)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit("0"))
        .when(~c.rlike(TEXT_NUMBER_PATTERN), F.lit(None).cast("string"))
        .when(negative, magnitude_text)
        .otherwise(c)
    )
