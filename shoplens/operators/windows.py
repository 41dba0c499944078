"""Ordered calculations over rows of the same key.

These run as Spark window functions: one shuffle on the partition keys, a
sort within each partition, then a streaming pass. The rows of one key are
processed by one task, so callers window over aggregated tables (such as one
row per country and week) rather than raw lines, keeping every key's rows
few whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Column | Sequence[str | Column]) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def running_total(
    df: DataFrame,
    partition_by: str | Sequence[str],
    order_by: str | Column | Sequence[str | Column],
    value: str,
    name: str = "RunningTotal",
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each partition, in order.

    Uses a ROWS frame from the first row to the current one, so the result
    is deterministic when the order key is unique within a partition.
    NULL values add nothing.
    """
    w = (
        Window.partitionBy(*_cols(partition_by))
        .orderBy(*_cols(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(w).cast(df.schema[value].dataType))


def trailing_total(
    df: DataFrame,
    partition_by: str | Sequence[str],
    order_by: str | Column | Sequence[str | Column],
    value: str,
    preceding: int,
    name: str = "TrailingTotal",
) -> DataFrame:
    """Add the sum of ``value`` over this row and up to ``preceding`` rows before it."""
    w = (
        Window.partitionBy(*_cols(partition_by))
        .orderBy(*_cols(order_by))
        .rowsBetween(-preceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(w).cast(df.schema[value].dataType))


def with_previous(
    df: DataFrame,
    partition_by: str | Sequence[str],
    order_by: str | Column | Sequence[str | Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add the value of the row just before this one in the same partition."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.lag(value, 1).over(w))


def top_n_per_group(
    df: DataFrame,
    partition_by: str | Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order, numbered from 1.

    ``row_number() <= n`` lets Spark plan a per-partition group limit before
    the shuffle, so only ``n`` rows per group and map task cross the network.
    The order should be total (break ties on a unique column) for a
    repeatable result.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in a total order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, so no full sort happens.
    The rank is computed over those ``n`` rows only.
    """
    top = df.orderBy(*order_by).limit(n)
    # One window partition over the n kept rows only.
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return top.withColumn(rank_name, F.row_number().over(w))
