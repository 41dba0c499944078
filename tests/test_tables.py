"""Keeping a Parquet table current by key, as stream micro-batches do."""

from __future__ import annotations

import os

import pytest
from oracle import bag
from pyspark.sql import functions as F

from shoplens.plans import survey
from shoplens.sources.files import read_csv_inferred, read_csv_strings, read_text_lines
from shoplens.streaming import invoices
from shoplens.streaming.tables import newest_rows, save_batch

SCHEMA = "k string, v bigint"


def _table(spark, path):
    return bag(newest_rows(spark, path, ["k"], SCHEMA + ", batch bigint").collect())


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_newest_row_of_each_key_counts(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    save_batch(_rows(spark, ("a", 1), ("b", 2), ("c", 3)), path, 0)
    save_batch(_rows(spark, ("b", 20), ("d", None)), path, 1)
    save_batch(_rows(spark), path, 2)
    expected = bag([("a", 1), ("b", 20), ("c", 3), ("d", None)])
    assert _table(spark, path) == expected
    # A restarted stream may repeat its last batch.
    save_batch(_rows(spark, ("b", 20), ("d", None)), path, 1)
    assert _table(spark, path) == expected


def test_totals_survive_a_batch_lost_while_it_was_written(spark, scratch_dir, monkeypatch):
    columns = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    columns += "UnitPrice double, CustomerID bigint, Country string"
    landing, table, progress = (os.path.join(scratch_dir, n) for n in ("landing", "table", "progress"))

    def land(*lines):
        rows = [(n, "1", None, q, None, 1.5, None, "Peru") for n, q in lines]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(landing)

    def run():
        invoices.start_invoice_totals_stream(spark, landing, table, progress).awaitTermination()

    land(("1", 2), ("2", 4))
    run()
    land(("1", 3))

    def crash(rows, path, batch_id):
        save_batch(rows.limit(0), path, batch_id)
        raise RuntimeError("lost half-way")

    with monkeypatch.context() as m:
        m.setattr(invoices, "save_batch", crash)
        with pytest.raises(Exception, match="lost half-way"):
            run()
    run()
    got = {(r.InvoiceNo, r.TotalQuantity, str(r.InvoiceValue)) for r in invoices.read_invoice_totals(spark, table).collect()}
    assert got == {("1", 5, "7.50"), ("2", 4, "6.00")}


def test_a_bad_survey_export_leaves_the_table_alone(spark, mid_dir, scratch_dir):
    from shoplens.sources.files import write_csv

    good = survey.read_survey(spark, mid_dir).limit(20)
    write_csv(good, f"{scratch_dir}/good")
    table = f"{scratch_dir}/table"
    assert survey.ingest_survey_csv(spark, f"{scratch_dir}/good", table, 20).count() == 20
    write_csv(good.limit(3), f"{scratch_dir}/short")
    write_csv(good.withColumn("Age", good["Country"]), f"{scratch_dir}/typed")
    for name in ("short", "typed"):
        with pytest.raises(Exception):
            survey.ingest_survey_csv(spark, f"{scratch_dir}/{name}", table, 20)
        assert spark.read.parquet(table).count() == 20


def test_line_breaks_inside_values(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w", newline="") as f:
        f.write('x,y\n"one\ntwo",3\n')
    assert [tuple(r) for r in read_csv_strings(spark, f"{scratch_dir}/a.csv").collect()] == [("one\ntwo", "3")]
    with open(f"{scratch_dir}/a.log", "w", newline="") as f:
        f.write("one\rstill one\ntwo\n")
    assert [r.value for r in read_text_lines(spark, f"{scratch_dir}/a.log").collect()] == ["one\rstill one", "two"]


def test_a_large_csv_file_is_split_unless_a_quoted_field_holds_a_line_break(spark, scratch_dir):
    # Made-up products; some names hold quotes and commas.
    rows = [(f'{i} "small", blue', str(i), None if i % 3 else "") for i in range(2000)]
    lines = "".join(f'"{i} ""small"", blue",{i},{"" if i % 3 else chr(34) * 2}\n' for i in range(2000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, more, ends in (("plain", [], "\n"), ("windows", [], "\r\n"), ("broken", [("a\nb", "5\" wide", "x")], "\n")):
            path = f"{scratch_dir}/{name}.csv"
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(("name,size,note\n" + lines).replace("\n", ends) + ('"a\nb",5" wide,x\n' if more else ""))
            got = read_csv_strings(spark, path)
            assert sorted(map(tuple, got.collect()), key=str) == sorted(rows + more, key=str)
            assert (got.rdd.getNumPartitions() > 1) == (not more)
            assert dict(read_csv_inferred(spark, path).dtypes)["size"] == ("string" if more else "int")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_csv_with_line_breaks_in_values_is_read_by_several_tasks(spark, scratch_dir):
    from shoplens.sources.files import write_csv

    rows = spark.range(600_000, numPartitions=1).selectExpr("id", "if(id % 1000 = 0, 'two\nlines', 'one') AS note")
    write_csv(rows, f"{scratch_dir}/notes")
    got = read_csv_strings(spark, f"{scratch_dir}/notes")
    sizes = [r["count"] for r in got.groupBy("note", F.input_file_name()).count().collect() if r.note == "one"]
    assert len(sizes) == 3 and max(sizes) < 250_000
    assert got.selectExpr("cast(id AS bigint) AS id", "note").exceptAll(rows).isEmpty() and got.count() == 600_000
