"""Running a user's own Python function over a column.

Built-in expressions are always preferred; these helpers exist for logic the
user owns and does not want rewritten. Both use Arrow to move rows between
the JVM and the Python worker in batches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def column_udf(fn: Callable[..., Any], return_type: DataType | str = StringType()):
    """Wrap a Python scalar function as a column function (Arrow-batched)."""
    return F.udf(fn, return_type, useArrow=True)


def register_sql_function(
    spark: SparkSession,
    name: str,
    fn: Callable[..., Any],
    return_type: DataType | str = StringType(),
):
    """Register a Python scalar function for this session so SQL text can call it by name."""
    return spark.udf.register(name, column_udf(fn, return_type))
