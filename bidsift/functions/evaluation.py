"""Helpers that control where Spark evaluates an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression so that predicate pushdown cannot cause it to be recomputed.

    Spark pushes a filter on a derived column down to the scan by inlining the expression in the filter,
    and every join adds such a filter on its join key. This multiplies the cost of parsing blobs and
    normalising names. Pushdown stops at a generator, so the value is exploded from a one-element array.
    """
    return explode(array(expression))
