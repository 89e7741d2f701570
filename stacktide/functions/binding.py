"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark doesn't eliminate common subexpressions inside lambdas and conditional branches.
    """
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Return `value` as a top-level column that the optimizer won't inline into downstream filters."""
    return explode(array(value))


def expand_struct(struct: Column) -> Column:
    """Expand `struct` into top-level columns, with the same guarantee as `evaluate_once`."""
    return inline(array(struct))
