"""Ratios, percentages and costs with consistent half-up rounding.

Each value uses a single division of whole numbers to avoid intermediate floating-point error.
Exact ties, such as 5,053 / 20,000 = 25.265%, are therefore preserved and round away from zero.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from waymark.functions.columns import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Divide two columns, optionally rounding to ``digits``; null if the denominator is 0."""
    value = try_divide(as_column(numerator).cast("double"), denominator)
    return value if digits is None else F.round(value, digits)


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(as_column(numerator) * 100.0, denominator, digits)


def compute_cost(
    units: ColumnOrName,
    unit_price: float,
    per: ColumnOrName | None = None,
    digits: int | None = None,
) -> Column:
    """Compute the cost of ``units`` at ``unit_price``, optionally divided by ``per``."""
    price = Fraction(str(unit_price))
    divisor = lit(1) if per is None else as_column(per)
    scaled_cost = as_column(units) * float(price.numerator)
    return ratio(scaled_cost, divisor * float(price.denominator), digits)
