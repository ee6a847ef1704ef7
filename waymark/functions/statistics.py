"""Statistics based on the normal distribution, as column expressions."""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, ceil, exp, lit, sequence, sqrt, when

from waymark.functions.columns import ColumnOrName, as_column

MIN_P_VALUE = 1e-300
_NUM_TERMS = 100
_SERIES_LIMIT = 2.0


def flush_to_zero(p: Column) -> Column:
    """Replace probabilities below ``MIN_P_VALUE``, near double-precision underflow, with 0."""
    return when(p < MIN_P_VALUE, 0.0).otherwise(p)


def two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Spark has no error function. For small ``|z|`` this uses the power series of the central
    probability. Otherwise it computes the tail directly with Laplace's continued fraction, which
    keeps about 13 significant digits where ``1 - cdf`` would round to 0.
    """
    x = F.abs(as_column(z))
    twice_density = exp(-x * x / 2) * math.sqrt(2 / math.pi)
    term_indices = sequence(lit(_NUM_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, n: 1 + acc * x * x / (2 * n + 1)
    )
    continued_fraction = aggregate(term_indices, x, lambda acc, n: x + n / acc)
    return when(x < _SERIES_LIMIT, 1 - twice_density * x * series).otherwise(
        flush_to_zero(twice_density / continued_fraction)
    )


def required_sample_size_per_arm(
    baseline: Column, effect: float, alpha: float, power: float
) -> Column:
    """Return the users per arm a two-sided test needs to detect ``effect`` on a ``baseline`` rate.

    Returns null if ``baseline + effect`` is outside [0, 1].
    """
    if effect == 0 or not (0 < alpha < 1 and 0 < power < 1):
        raise ValueError(
            "effect must not be 0, and alpha and power must lie between 0 and 1"
        )
    quantile = NormalDist().inv_cdf
    target = baseline + effect
    pooled_rate = (baseline + target) / 2
    null_stddev = sqrt(2 * pooled_rate * (1 - pooled_rate))
    alt_stddev = sqrt(baseline * (1 - baseline) + target * (1 - target))
    numerator = quantile(1 - alpha / 2) * null_stddev + quantile(power) * alt_stddev
    return when(target.between(0, 1), ceil(F.pow(numerator / effect, 2)))
