"""Numeric helpers with no built-in Spark equivalent."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def weighted_sum(terms: Iterable[Column], weights: Iterable[float]) -> Column:
    """Multiply each term by its weight and sum the results."""
    return sum(
        (term * float(weight) for term, weight in zip(terms, weights)), F.lit(0.0)
    )


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal from a single string, since ``lit`` makes one JVM call per element."""
    serialized = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(serialized), ",").try_cast("array<double>")


def vector_sum(vector: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)
