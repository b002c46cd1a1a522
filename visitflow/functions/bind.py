"""Evaluate an expensive expression once per row and reuse it.

Catalyst eliminates repeated subexpressions only where they are always evaluated;
inside CASE branches, COALESCE arguments or after a projection is merged into its
parent, a repeated parse or regular expression runs once per mention. Binding the value
to a lambda variable of a one-element ``transform`` evaluates it exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` where ``v`` is ``value`` computed once for the row."""
    return F.transform(F.array(value), body).getItem(0)
