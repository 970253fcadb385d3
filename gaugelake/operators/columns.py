"""Add expensive columns so they are evaluated once, regardless of downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns; a null struct gives nulls.

    With a plain projection, predicate pushdown duplicates the expression for every reference,
    which would parse a payload seven times. Using a generator blocks the pushdown.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Append named columns that downstream filters can use without recomputing them."""
    return with_struct_fields(
        df, F.struct(*[expr.alias(name) for name, expr in columns.items()])
    )
