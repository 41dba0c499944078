"""Stream jobs on small hand-made inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.sources.tables import INVOICE_LINES_SCHEMA
from shoplens.streaming import invoices
from shoplens.streaming import weblogs as log_streams


def _line(ip: str, when: dt.datetime, path: str) -> str:
    # A made-up access-log line for the test.
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{stamp}] "GET {path} HTTP/1.1" 200 100 "-" "curl/8.0"'


def test_hour_windows_drop_lines_behind_the_watermark(spark, scratch_dir):
    day = dt.datetime(2011, 5, 1)
    def at(h, m):
        return day + dt.timedelta(hours=h, minutes=m)

    # One file per micro-batch. A batch drops lines whose window ended before
    # the watermark of the batch before it, and writes windows that end
    # before its own watermark (latest time seen so far minus one hour).
    batches = [
        [at(10, 5), at(10, 20), at(11, 10)],  # watermark becomes 10:10
        [at(10, 30), at(12, 30)],  # 10:30 is late but allowed; watermark 11:30
        [at(9, 50), at(14, 0)],  # 09:50 is behind 10:10 and dropped; 10:00 window written
        [at(16, 30)],  # 11:00, then 12:00 and 14:00 windows written; 16:00 stays open
    ]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for i, times in enumerate(batches):
        with open(os.path.join(landing, f"part-{i}.log"), "w", encoding="utf-8") as f:
            f.write("".join(_line("192.0.2.9", t, "/p") + "\n" for t in times))
        os.utime(os.path.join(landing, f"part-{i}.log"), (1_000_000 + i, 1_000_000 + i))
    out = os.path.join(scratch_dir, "windows")
    q = log_streams.start_window_counts_stream(
        spark, landing, out, os.path.join(scratch_dir, "progress"), max_files_per_trigger=1
    )
    q.awaitTermination()
    got = {r.window_start: r.hits for r in log_streams.read_window_counts(spark, out).collect()}
    assert got == {at(10, 0): 3, at(11, 0): 1, at(12, 0): 1, at(14, 0): 1}
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p.get("stateOperators", [])
    )
    assert dropped == 1


def test_tables_without_a_good_row_are_empty(spark, scratch_dir):
    logs, lines, out = (os.path.join(scratch_dir, n) for n in ("logs", "lines", "out"))
    os.makedirs(logs)
    with open(os.path.join(logs, "part-0.log"), "w", encoding="utf-8") as f:
        f.write("not a log line\n")
    for query in log_streams.start_curate_stream(spark, logs, f"{out}/hits", f"{out}/bad", f"{out}/p1"):
        query.awaitTermination()
    hits = log_streams.read_hits(spark, f"{out}/hits")
    assert (hits.count(), hits.columns[0], dict(hits.dtypes)["day"]) == (0, "ip", "date")
    assert spark.read.parquet(f"{out}/bad").count() == 1

    log_streams.start_window_counts_stream(spark, logs, f"{out}/windows", f"{out}/p2").awaitTermination()
    assert log_streams.read_window_counts(spark, f"{out}/windows").count() == 0

    # A made-up invoice line without a date.
    row = ("1", "1", None, 2, None, 1.5, None, "Peru")
    spark.createDataFrame([row], INVOICE_LINES_SCHEMA).write.parquet(lines)
    invoices.start_invoice_file_ingest(spark, lines, f"{out}/curated", f"{out}/rejects", f"{out}/p3").awaitTermination()
    curated = invoices.read_ingested(spark, f"{out}/curated")
    assert (curated.count(), tuple(curated.columns)) == (0, invoices.INGESTED_COLUMNS)
    assert [r.reason for r in spark.read.parquet(f"{out}/rejects").collect()] == ["bad_date"]


def test_a_new_checkpoint_needs_a_new_table(spark, scratch_dir):
    lines, table = f"{scratch_dir}/lines", f"{scratch_dir}/table"
    # A made-up invoice line.
    row = ("1", "1", None, 2, None, 1.5, None, "Peru")
    spark.createDataFrame([row], INVOICE_LINES_SCHEMA).write.parquet(lines)
    for _ in range(2):
        invoices.start_invoice_totals_stream(spark, lines, table, f"{scratch_dir}/progress").awaitTermination()
    with pytest.raises(ValueError, match="begin a new table"):
        invoices.start_invoice_totals_stream(spark, lines, table, f"{scratch_dir}/other")
    assert [r.TotalQuantity for r in invoices.read_invoice_totals(spark, table).collect()] == [2]
