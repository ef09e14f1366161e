"""Validation checks for prices, which may be null, NaN, infinite, zero or negative. Checks never return null."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl


def is_finite(*col_names: str) -> Column:
    """Check whether all the given columns are non-null and finite."""
    return _all_finite_above(col_names, -math.inf)


def is_positive(*col_names: str) -> Column:
    """Check whether all the given columns are finite and greater than zero."""
    return _all_finite_above(col_names, 0.0)


def normalize_price(col_name: str) -> Column:
    """Canonicalize negative zero and NaN so that prices can be used in keys that are compared as bytes."""
    return nanvl(col(col_name) + 0.0, lit(math.nan)).alias(col_name)


def _all_finite_above(col_names: tuple[str, ...], lower_bound: float) -> Column:
    # Spark orders NaN above infinity, so plain comparisons exclude it and allow predicate pushdown.
    columns = map(col, col_names)
    return reduce(
        and_,
        (
            price.isNotNull() & (price > lower_bound) & (price < math.inf)
            for price in columns
        ),
    )
