"""Arithmetic on measured quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattledger.schemas import QUANTITY

# Average demand (MW) = daily energy (MU) * MWH_PER_MU / HOURS_PER_DAY.
MWH_PER_MU = 1000
HOURS_PER_DAY = 24

# Converts quantities to unscaled integers, which can be multiplied without losing precision.
SCALE_FACTOR = 10**QUANTITY.scale

_UNSCALED_DECIMAL = DecimalType(QUANTITY.precision, 0)
_WIDE_DECIMAL = DecimalType(38, QUANTITY.scale)


def to_unscaled(col_name: str) -> Column:
    """Convert a decimal quantity to its unscaled integer value."""
    return (F.col(col_name) * SCALE_FACTOR).cast(_UNSCALED_DECIMAL)


def from_unscaled(unscaled: Column) -> Column:
    """Convert an unscaled integer value back to a decimal quantity."""
    return (unscaled.cast(_UNSCALED_DECIMAL) / SCALE_FACTOR).cast(QUANTITY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0.

    Operands are cast to double because Spark keeps only six places when dividing wide decimals.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals or integers exactly, rounding half away from zero to `scale` places.

    Returns null if the denominator is 0. To avoid double rounding errors at ties, half a unit is
    added to the numerator and the quotient is truncated.
    """
    numerator = numerator.cast(_WIDE_DECIMAL)
    denominator = denominator.cast(_WIDE_DECIMAL)
    half_unit = F.signum(numerator).cast("int") * F.abs(denominator)
    dividend = numerator * (2 * 10**scale) + half_unit
    divisor = denominator * 2
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return unscaled.cast("double") / 10**scale


def sum_and_count(value: Column, prefix: str) -> list[Column]:
    """Build the `<prefix>_sum` and `<prefix>_count` aggregates needed for an exact mean."""
    return [
        F.sum(value).alias(f"{prefix}_sum"),
        F.count(value).alias(f"{prefix}_count"),
    ]


def get_sum_and_count_columns(prefix: str) -> tuple[Column, Column]:
    """Return the two columns produced by `sum_and_count`."""
    return F.col(f"{prefix}_sum"), F.col(f"{prefix}_count")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the final step before a result is output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
