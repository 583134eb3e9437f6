"""Exact arithmetic on monetary amounts, and salary raise validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raise must be strictly less than this percentage of the salary.
RAISE_LIMIT_PERCENT = 10


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def exact_ratio(total: Column, count: Column) -> Column:
    """Divide a monetary total by a count and return the nearest double, or null if the count is 0."""
    return F.try_divide(total.cast("decimal(22,2)"), count).cast("double")


def exact_mean(amount: Column) -> Column:
    """Return the mean of a monetary column. Avoids ``avg``, which keeps only a few decimal places."""
    return exact_ratio(F.sum(amount), F.count(amount))


def rejected_raise_salary_range(delta: Column) -> tuple[Column, Column]:
    """Return the inclusive salary range, in cents, for which a non-negative raise of ``delta`` is too large.

    Both amounts are truncated toward zero to integers, and the raise as a percentage of the salary must then be below
    the limit. The range therefore starts at -0.99, the lowest salary that truncates to 0, and ends just below the first
    integer salary that permits the raise. Salaries of -1 or less give a negative percentage, which is below the limit.
    """
    max_truncated_salary = F.call_function(
        "div", delta.cast("bigint") * 100, F.lit(RAISE_LIMIT_PERCENT)
    )
    return F.lit(-99), max_truncated_salary * 100 + 99


def raise_allowed(salary: Column, delta: Column) -> Column:
    """Check that ``delta`` is non-negative and below ten percent of ``salary``. Return false if either is null."""
    exceeds_limit = to_cents(salary).between(*rejected_raise_salary_range(delta))
    return F.coalesce((delta >= 0) & ~exceeds_limit, F.lit(False))
