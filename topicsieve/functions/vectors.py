"""Expressions over vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from topicsieve.functions.arrays import let


def is_usable(vector: Column | str) -> Column:
    """Check whether a vector is non-empty and contains only finite numbers. Never returns null."""
    # Unlike ``forall``, these two functions support whole-stage codegen with the scan.
    # ``array_max`` is null for an empty vector, and NaN sorts above infinity.
    # ``array_contains`` returns null rather than false if an element is null.
    below_pos_inf = array_max(vector) < float("inf")
    above_neg_inf = ~array_contains(vector, lit(float("-inf")).cast("float"))
    return coalesce(below_pos_inf & above_neg_inf, lit(False))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance in double precision; null if the dimensions differ."""
    differences = zip_with(
        left, right, lambda a, b: a.cast("double") - b.cast("double")
    )
    return squared_norm(differences)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector of doubles."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm and cast it to floats. A zero vector stays zero."""
    norm = greatest(sqrt(squared_norm(vector.cast("array<double>"))), lit(1e-100))
    return let(
        norm, lambda divisor: transform(vector, lambda x: (x / divisor).cast("float"))
    )
