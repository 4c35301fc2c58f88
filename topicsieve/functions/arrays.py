"""Small helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def empty_if_null(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def null_if_empty(items: Column) -> Column:
    """Replace an empty array with null."""
    return let(items, lambda arr: when(size(arr) > 0, arr))
