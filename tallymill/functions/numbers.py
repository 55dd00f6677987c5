"""Predicates and conversions for numbers, including integers too large for any numeric type."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, ltrim, substring, when


def is_finite(*values: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite; otherwise false or null."""
    max_float = sys.float_info.max
    columns = (col(value) if isinstance(value, str) else value for value in values)
    # Spark orders NaN above infinity, and a simple range predicate is pushed down to Parquet.
    return reduce(
        operator.and_, (column.between(-max_float, max_float) for column in columns)
    )


def parity(integer: Column) -> Column:
    """Return 'even' or 'odd' for an integer or integer string of any sign and length."""
    last_digit = substring(integer.cast("string"), -1, 1)
    return when(last_digit.isin(*"02468"), "even").when(
        last_digit.isin(*"13579"), "odd"
    )


def normalize_integer_string(text: Column) -> Column:
    """Strip the plus sign and leading zeros from an integer string; '-0' becomes '0'."""
    digits = ltrim(text, lit("+-0"))
    return (
        when(digits == "", "0")
        .when(text.startswith("-"), concat(lit("-"), digits))
        .otherwise(digits)
    )


def exact_sum(column: str) -> Column:
    """Aggregate: the sum of a 64-bit column as decimal(38,0), which cannot overflow in practice."""
    return F.sum(col(column).cast("decimal(38,0)"))
