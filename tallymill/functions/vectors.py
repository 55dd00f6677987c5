"""Arithmetic on points and short vectors, unrolled so that it stays in generated code."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, concat_ws, expr, sqrt, when, zip_with


def total(terms: Iterable[Column]) -> Column:
    """The terms added from left to right."""
    return reduce(operator.add, terms)


def squared_distance(a: Sequence[Column], b: Sequence[Column | float]) -> Column:
    """Squared Euclidean distance between two points given coordinate by coordinate."""
    gaps = [left - right for left, right in zip(a, b, strict=True)]
    return total(gap * gap for gap in gaps)


def euclidean_distance(a: Sequence[Column], b: Sequence[Column | float]) -> Column:
    """Euclidean distance between two points given coordinate by coordinate."""
    return sqrt(squared_distance(a, b))


def dot(a: Column, b: Column, length: int) -> Column:
    """Dot product of two arrays of the given length; null if either is null."""
    return total(a[i] * b[i] for i in range(length))


def unit_vector(vector: Column, length: int) -> Column:
    """The array scaled to Euclidean length 1; an array of zeros stays as it is."""
    norm = sqrt(dot(vector, vector, length))
    return zip_with(
        vector,
        array_repeat(when(norm > 0, norm).otherwise(1.0), length),
        lambda v, n: v / n,
    )


def format_point(x: Column | str, y: Column | str) -> Column:
    """A point as 'x,y', with enough digits to be read back without loss."""
    return concat_ws(",", x, y)


def double_array_literal(values: Iterable) -> Column:
    """A constant array of doubles, or of such arrays.

    Generated code refers to an array constant instead of spelling it out. A loop that passes its
    changing parameters this way compiles its query once, not once per iteration.
    """

    def sql(value: Iterable | float) -> str:
        if isinstance(value, Iterable):
            return f"array({', '.join(map(sql, value))})"
        return f"double('{float(value)!r}')"

    return expr(sql(values))
