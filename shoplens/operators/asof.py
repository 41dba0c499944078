"""Looking back in time: the latest earlier event that fits, for keys of any size.

A key's whole past is never read by one task at once. Both functions first
look inside short periods of a key, which many tasks can share, and then
once more over what little each period leaves behind.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col


def _scan(group: list[str]):
    """Match each request with the latest offer before it in its group that is large enough.

    Rows arrive by group and time, offers first at equal times. An offer is
    forgotten when a later one is at least as large, as no later request can
    want it, so only a falling series of offers is held. Unmatched requests
    and the offers held at a group's end are passed on.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, below = None, [], []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = tuple(row[c] for c in group)
                if key != current:
                    out += held
                    current, held, below = key, [], []
                if row["is_request"]:
                    at = bisect_right(below, -row["amount"])
                    if at:
                        row["found"], row["found_at"] = held[at - 1]["name"], held[at - 1]["at"]
                    out.append(row)
                else:
                    while held and held[-1]["amount"] <= row["amount"]:
                        held.pop()
                        below.pop()
                    held.append(row)
                    below.append(-row["amount"])
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=batch.schema)

    return scan


def latest_sufficient(events: DataFrame, keys: list[str], period: Column) -> DataFrame:
    """For each request, the latest offer of the same keys, not after it and with at least its amount.

    ``events`` has the ``keys``, ``at`` (a time), ``amount``, ``name`` (which
    decides between offers of one time, the greatest first) and
    ``is_request``. ``period`` is a function of the time; it splits the rows
    of a busy key. Returns the requests with all their columns and the
    offer's ``found`` name and ``found_at``, NULL if there is none.
    """
    rows = events.withColumns({"found": F.lit(None).cast("string"), "found_at": F.lit(None).cast(events.schema["at"].dataType), "period": period})
    order = ["at", "is_request", "name", "amount"]
    for group in ([*keys, "period"], keys):
        # Matched requests are done; they stay in the table as rows that look for nothing.
        waiting = rows.where("found IS NULL")
        done = rows.where("found IS NOT NULL") if group == keys else None
        scanned = waiting.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(_scan(group), rows.schema)
        rows = scanned if done is None else scanned.union(done)
    return rows.where("is_request").drop("period", "is_request")


def last_known(events: DataFrame, key: str, at: str, value: str, period: Column | str) -> DataFrame:
    """Add ``known``: the latest ``value`` that is not NULL at or before each row, with its time ``known_at``.

    ``events`` has one row per key and time. ``period`` is a function of the
    time; it splits the rows of a busy key.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(at).alias("at"), F.col(value).alias("value")))
    within = Window.partitionBy(key, "_period").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.withColumn("_period", as_col(period)).withColumn("_near", F.last(known, ignorenulls=True).over(within))
    before = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(key, "_period").agg(F.max("_near").alias("_near"))
    periods = periods.select(key, "_period", F.last("_near", ignorenulls=True).over(before).alias("_far"))
    found = F.coalesce("_near", "_far")
    return (
        rows.join(periods, [key, "_period"])
        .withColumns({"known": found["value"], "known_at": found["at"]})
        .drop("_period", "_near", "_far")
    )
