"""Counting the busiest values of a column together with the overall total.

``rollup(key)`` produces the per-value counts and the grand total in the
same aggregation (one scan, one shuffle, partial aggregation before it), so
a share of the total needs no second pass over the data. Only the ``n + 1``
largest rows (the total and the top ``n`` values) are then ordered by a
global top-n, and the total is attached across those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEVEL = "_level"
_TOTAL = "_total"


def top_counts_with_total(
    df: DataFrame,
    key: str,
    n: int,
    count_name: str = "count",
    total_name: str = "total",
    rank_name: str = "rank",
) -> DataFrame:
    """The ``n`` most frequent values of ``key`` with their counts and the row total.

    Ties are broken by the key ascending, NULL first (NULL is a value of its
    own). Output columns: rank, key, count, total.
    """
    counted = df.rollup(key).agg(
        F.count(F.lit(1)).alias(count_name), F.grouping_id().alias(_LEVEL)
    )
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_first()]
    head = counted.orderBy(F.col(_LEVEL).desc(), *order).limit(n + 1)
    everything = Window.partitionBy(F.lit(0))
    with_total = head.withColumn(
        total_name, F.max(F.when(F.col(_LEVEL) == 1, F.col(count_name))).over(everything)
    ).where(F.col(_LEVEL) == 0)
    ranked = with_total.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    )
    return ranked.select(rank_name, key, count_name, total_name)
