"""Helper expressions for missing values, percentages and combining conditions."""

import sys
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, nanvl, try_divide, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(col_name: str) -> Column:
    """Return whether a column is finite, using a range check to allow predicate pushdown."""
    return col(col_name).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def normalize_zero(col_name: str) -> Column:
    """Replace -0.0 with 0.0, since ``collect_set`` treats them as distinct."""
    return col(col_name) + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a double; null if ``total`` is zero."""
    return try_divide(lit(100.0) * part, total)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a plain alias into every filter, where it is evaluated once per
    reference. Filters on a generator's output cannot be pushed down.
    """
    return explode(array(value))
