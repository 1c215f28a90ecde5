"""Combining named rules into one review list.

Each rule reduces its own source to per-key measures.  Instead of computing
every rule separately and unioning the results (one shuffle per rule plus one
for the union), the rules' input rows are unioned first and reduced by a
single grouped aggregation: every source pre-aggregates map-side, and the
whole list costs one shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_inputs(frames: Sequence[DataFrame]) -> DataFrame:
    """Union rule inputs by name; columns a source lacks are null."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def first_reason(flags: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule, in the given order, whose flag is true."""
    expr = None
    for name, flag in reversed(flags):
        expr = F.when(flag, F.lit(name)) if expr is None else F.when(flag, F.lit(name)).otherwise(expr)
    return expr


def rule_set(flags: Sequence[tuple[str, Column]]) -> Column:
    """Names of all rules whose flag is true, joined with '+' in the given order."""
    return F.concat_ws("+", *[F.when(flag, F.lit(name)) for name, flag in flags])


def positive(total: Column) -> Column:
    """True when a total is greater than 0; false (not null) for a null total."""
    return F.coalesce(total > 0, F.lit(False))
