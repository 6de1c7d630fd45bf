"""Helpers that extend Spark's built-in array functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so without this an extracted
    table would be re-evaluated for each of its rows.
    """
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown copies an expression to move a filter below a projection, but stops at a
    generator.
    """
    return F.explode(F.array(value))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, such as a lookup map. Spark constant-folds it during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def drop_first(items: Column, count: Column | int) -> Column:
    """Return the array without its first ``count`` items."""
    return F.slice(items, count + 1, F.array_size(items))


def drop_first_and_last(items: Column) -> Column:
    """Return the array without its first and last items."""
    return F.slice(items, 2, F.greatest(F.array_size(items) - 2, F.lit(0)))


def index_of(items: Column, item: Column | str) -> Column:
    """Return the zero-based index of ``item``, or -1 if absent (``F.get`` returns null for -1)."""
    return F.array_position(items, item).cast("int") - 1


def median(numbers: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""
    sorted_numbers = F.sort_array(numbers)
    count = F.size(numbers)
    low, high = (
        F.get(sorted_numbers, F.shiftright(index, 1)) for index in (count - 1, count)
    )
    return low / 2 + high / 2


def most_frequent(items: Column) -> Column:
    """Return the mode of a short array, or null if it is empty. Ties go to the smallest value."""
    ranked = F.transform(
        items,
        lambda item: F.struct(F.size(F.array_remove(items, item)), item.alias("item")),
    )
    return F.array_min(ranked)["item"]
