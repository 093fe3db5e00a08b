"""Evaluate an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(expr: Column) -> Column:
    """``expr`` as the output of a one-element generator.

    The optimizer pushes a filter below a projection by substituting the
    projected expression into the condition, so a parse that is both filtered
    on and selected would run once per use.  A filter cannot move below a
    generator, so binding the value this way parses each row once.  The
    array always holds exactly one element, so no row is added or lost.
    """
    return F.explode(F.array(expr))
