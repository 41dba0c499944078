"""Gap-based sessions that stay balanced when one key is very busy.

A session of a key (such as a client address) is a run of events in which
each event follows the previous one by at most ``gap``. The textbook plan,
a window partitioned by the key, sends every event of a key to one task: a
crawler holding a tenth of all events would then be a tenth of the job in
one task.

Here events are first windowed per (key, hour), which splits a busy key over
many tasks. Inside an hour, local sessions break exactly where the real ones
do. Only an hour's first local session can continue a session of an earlier
hour, so the local sessions (a key has at most about ``span / gap`` plus one
per active hour of them, whatever the event count) are stitched together
with a second, small window per key. Events are then
labelled with their session's start by a join on the local session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.instants import truncate_to_hour



def _micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``, without any time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def local_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    tie_break: str | None = None,
) -> DataFrame:
    """Label events with their hour and a session number local to (key, hour).

    Events are ordered by ``ts`` (a ``timestamp_ntz``) and then ``tie_break``
    (if given), so a later window over the same partitioning and order needs
    no new shuffle.
    """
    with_bucket = events.withColumn("_bucket", truncate_to_hour(ts))
    order = [ts] + ([tie_break] if tie_break else [])
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    prev = F.lag(ts).over(w)
    starts = prev.isNull() | (_micros_between(F.col(ts), prev) > F.lit(gap_seconds * 1_000_000))
    flagged = with_bucket.withColumn("_new", starts.cast("int"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("_local", F.sum("_new").over(running)).drop("_new")


def stitch_sessions(
    local: DataFrame, key: str, ts: str, gap_seconds: int, extra: list[Column] | None = None
) -> DataFrame:
    """One row per local session, with the start time of the real session it belongs to.

    Columns: key, ``_bucket``, ``_local``, ``_first``, ``_last``,
    ``_events``, ``starts_session`` (False when the piece continues the
    key's previous piece), ``session_start``, and any ``extra`` aggregates.
    """
    pieces = local.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        *(extra or []),
    )
    return stitch_pieces(pieces, key, gap_seconds)


def stitch_pieces(pieces: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add ``starts_session`` and ``session_start`` to local-session summaries.

    ``pieces`` has one row per (key, ``_bucket``, ``_local``) with the
    piece's ``_first`` and ``_last`` times. The window here is per key but
    over pieces, of which a key has few whatever its event count.
    """
    w = Window.partitionBy(key).orderBy("_first", "_bucket", "_local")
    prev_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = prev_last.isNull() | (
        _micros_between(F.col("_first"), prev_last) > F.lit(gap_seconds * 1_000_000)
    )
    flagged = pieces.withColumn("starts_session", starts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        "session_start", F.max(F.when(F.col("starts_session"), F.col("_first"))).over(running)
    )
