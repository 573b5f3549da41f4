"""Decimal arithmetic on amounts that preserves all ten decimal places.

Spark reduces the scale of a result whose precision could exceed 38 digits. These helpers either narrow their operands
first or convert from decimal only in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import AMOUNT_SUM_TYPE


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def coalesce_zero(total: Column | str) -> Column:
    """Replace a null sum of amounts with 0."""
    return F.coalesce(total, F.lit(0).cast(AMOUNT_SUM_TYPE))


def multiply_by_quantity(amount: Column, quantity: Column) -> Column:
    """Multiply an amount by an integer quantity. Only products beyond 1e26 lose their tenth decimal place."""
    return F.coalesce(
        amount * quantity.try_cast("decimal(9,0)"),
        amount.try_cast("decimal(27,10)") * quantity,
        (amount * quantity).cast(AMOUNT_SUM_TYPE),
    )
