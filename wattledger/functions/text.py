"""Strict parsers for manually entered cells. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.schemas import QUANTITY

# The ideographic space, U+3000, is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_UNDERFLOW_THRESHOLD = 10.0 ** -(QUANTITY.scale + 1)
_OVERFLOW_THRESHOLD = 10.0 ** (QUANTITY.precision - QUANTITY.scale + 1)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_quantity(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as `QUANTITY`; null if invalid or on overflow."""
    quantity = text.try_cast(QUANTITY)
    # Check the magnitude as a double first: casting 1e-999999999 to decimal would take hours.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < _UNDERFLOW_THRESHOLD, F.lit(0).cast(QUANTITY)).when(
        magnitude < _OVERFLOW_THRESHOLD, quantity
    )
    return F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), quantity).when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}[eE][+-]?\d+\z"), scientific
    )
