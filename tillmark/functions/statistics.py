"""Aggregates and test statistics that safely handle empty, very small and constant groups.

The aggregates use fixed-size state per group and are combined map-side, so they scale to any group size.
Arguments are column names. Callers must replace NaN with null first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Integers are split into two digits in this base, so their products can be summed over many rows without
# decimal overflow.
_BASE = 10**9

# Trapezoidal rule grid for Student's t. The discretisation and truncation errors are both about 1e-13.
_STEPS_PER_UNIT = 6
_INTEGRATION_LIMIT = 31


def _is_non_constant_sql(column: str, other_column: str) -> str:
    # Merging partial moments introduces rounding error, so compare min and max to detect a constant column.
    pair_filter = f"FILTER (WHERE {other_column} IS NOT NULL)"
    return f"min({column}) {pair_filter} < max({column}) {pair_filter}"


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant over them."""
    r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
    clamped = "1D" if x == y else f"IF(abs({r}) > 1, sign({r}), {r})"
    return expr(
        f"CASE WHEN {_is_non_constant_sql(x, y)} AND {_is_non_constant_sql(y, x)} THEN {clamped} END"
    )


def regression_slope(x: str, y: str) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return expr(
        f"CASE WHEN {_is_non_constant_sql(x, y)} THEN IF({_is_non_constant_sql(y, x)}, regr_slope({y}, {x}), 0D) END"
    )


def regression_intercept(x: str, y: str) -> Column:
    """Compute the least-squares intercept of ``y`` on ``x``, or null if ``x`` is constant."""
    return expr(
        f"CASE WHEN {_is_non_constant_sql(x, y)} THEN regr_intercept({y}, {x}) END"
    )


def integer_variance(column: str) -> Column:
    """Compute the sample variance of 64-bit integers from exact sums, so equal variances tie when ranked."""

    def to_decimal(value: str) -> str:
        return f"CAST({value} AS DECIMAL(38, 0))"

    def co_moment(x: str, y: str) -> str:
        return f"({n} * sum({x} * {y}) - sum({x}) * sum({y}))"

    def carry(digit: str) -> str:
        return to_decimal(f"({digit} - pmod({digit}, {_BASE})) / {_BASE}")

    n, high, low = map(
        to_decimal, (f"count({column})", f"{column} div {_BASE}", f"{column} % {_BASE}")
    )
    # The three digits of n * sum(x * x) - sum(x) * sum(x). All are non-negative after carrying, which avoids
    # catastrophic cancellation.
    low_digit = co_moment(low, low)
    mid_digit = f"(2 * {co_moment(high, low)} + {carry(low_digit)})"
    high_digit = f"DOUBLE({co_moment(high, high)} + {carry(mid_digit)})"
    numerator = f"({high_digit} * {_BASE} + pmod({mid_digit}, {_BASE})) * {_BASE} + pmod({low_digit}, {_BASE})"
    return expr(f"try_divide({numerator}, DOUBLE({n} * ({n} - 1)))")


def two_sided_p_value(t: str, degrees_of_freedom: str) -> Column:
    """Compute the two-sided p-value of the statistic ``t`` under Student's t-distribution.

    Uses Craig's integral for the tail, mapped onto the real line, where the trapezoidal rule converges
    exponentially. It needs no gamma function, so its precision does not depend on the degrees of freedom.
    """
    nu = f"DOUBLE({degrees_of_freedom})"
    u = f"(_step / {_STEPS_PER_UNIT}D)"
    integrand = (
        f"exp(-{nu} / 2 * log1p(pow({t}, 2) * (1 + exp(2 * {u})) / {nu})) / cosh({u})"
    )
    steps = f"sequence(-{_INTEGRATION_LIMIT * _STEPS_PER_UNIT}, {_INTEGRATION_LIMIT * _STEPS_PER_UNIT})"
    integral = f"aggregate({steps}, 0D, (_area, _step) -> _area + {integrand}) / {_STEPS_PER_UNIT}"
    return expr(f"IF({t} IS NULL OR isnan({t}), NULL, least({integral} / pi(), 1D))")


def matthews_correlation(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn"
) -> Column:
    """Compute the Matthews correlation coefficient of a confusion matrix, or 0 if any marginal total is zero."""
    tp, fp, fn, tn = (f"DOUBLE({cell})" for cell in (tp, fp, fn, tn))
    marginal_product = f"({tp} + {fp}) * ({tp} + {fn}) * ({tn} + {fp}) * ({tn} + {fn})"
    mcc = (
        f"coalesce(try_divide({tp} * {tn} - {fp} * {fn}, sqrt({marginal_product})), 0D)"
    )
    return expr(f"greatest(-1D, least(1D, {mcc}))")
