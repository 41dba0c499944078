"""Selecting rows by a condition that depends on an expensive expression.

Catalyst pushes filters down: through projections, by inlining the aliased
expressions they test, and through exchanges. For a filter on a parsed
field this means the parse runs once in the filter, below any exchange, and
again in the projection above it. ``select_where`` expresses the same
selection as a generator (each row yields a one-element array when the
condition holds, nothing otherwise), which the optimizer leaves where it is,
so every row is parsed exactly once, after the exchange that spreads the
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *cols: Column) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, projected to ``cols``."""
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
