"""Decimal arithmetic that rounds exactly once, half away from zero.

Spark's ``/`` and ``avg`` round to their own result scale first, so double rounding can turn 0.0049998
into 0.01. These helpers truncate the quotient one digit beyond the target scale and then round it.
"""

MONEY_TOTAL_TYPE = "decimal(22,2)"


def safe_divide(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return ``dividend / divisor`` as ``decimal(precision, scale)``, or null if the divisor is 0."""
    scaled_quotient = f"(({dividend}) * {10 ** (scale + 1)}L) div nullif({divisor}, 0)"
    return (
        f"CAST(({scaled_quotient}) * 0.{'0' * scale}1 AS decimal({precision},{scale}))"
    )


def percent(numerator: str, denominator: str, precision: int = 5) -> str:
    """Return the ratio as a percentage with 2 decimal places, or null if the denominator is 0."""
    return safe_divide(f"({numerator}) * 100", denominator, precision, 2)


def mean(column: str, precision: int, scale: int, where: str = "true") -> str:
    """Average the non-null values in rows matching ``where``; null if there are none."""
    values = f"IF({where}, {column}, NULL)"
    return safe_divide(f"sum({values})", f"count({values})", precision, scale)


def sum_money(column: str, where: str = "true") -> str:
    """Sum a monetary column over rows matching ``where``, defaulting to 0."""
    return f"CAST(coalesce(sum(IF({where}, {column}, NULL)), 0) AS {MONEY_TOTAL_TYPE})"


def sum_counts(column: str, where: str = "true") -> str:
    """Sum partial counts over rows matching ``where``, defaulting to 0."""
    return f"coalesce(sum(IF({where}, {column}, NULL)), 0)"
