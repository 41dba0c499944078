import base64
import gzip
import hashlib
import io
import json

import pytest

from shoplens.llm import warc

# Made-up pages for the test.
ROWS = [
    (4, "http://a.example/x", "<p>same</p>"), (2, "http://a.example/y", "<p>same</p>"), (3, None, None), (9, "u", ""),
    (7, "http://b.example/\r\nX: y", "\r\n\r\nWARC/1.1\r\n\r\n é"), (8, "http://b.example/long", "long page " * 50_000),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], "page_id long, url string, html string, digest string, n int")


def test_archive_round_trip(spark, scratch_dir):
    found = {r.record_id: r for r in warc.archive_pages(pages(spark, ROWS), scratch_dir).collect()}
    assert len(found) == len(ROWS)
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        r = found[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {4: 2, 9: 3}.get(page_id)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
    assert warc.archive_pages(pages(spark, []), scratch_dir).count() == 0


def test_short_payloads_stay_responses(spark, scratch_dir):
    rows = warc.archive_pages(pages(spark, ROWS), scratch_dir, min_revisit_bytes=5).collect()
    assert {r.record_id for r in rows if r.record_type == "revisit"} == {4}


def test_missing_and_repeated_ids(spark, scratch_dir):
    rows = [(1, "u", "same"), (1, "u", "same"), (5, "v", "same"), (5, "v", "same"), (5, "w", "other"), (None, "x", "same"), (None, None, None)]
    found = [(r.record_id, r.payload_bytes, r.refers_to) for r in warc.archive_pages(pages(spark, rows), scratch_dir).collect()]
    expected = [(1, 4, None), (1, 4, None), (5, 4, 1), (5, 4, 1), (5, 5, None), (None, 4, None), (None, 0, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_index_points_at_gzip_members(spark, scratch_dir):
    written = warc.write_archives(warc.with_revisits(pages(spark, ROWS)), scratch_dir, archive_bytes=1000)
    old = [gzip.open(r.path.removeprefix("file:")).read() for r in written.collect()]
    normal = warc.normalise_archives(written, scratch_dir).collect()
    new, count = [], 0
    for row in normal:
        with open(row.path, "rb") as file:
            data = file.read()
        with open(row["index"]) as index:
            entries = [json.loads(line) for line in index]
        count += len(entries)
        new.append(b"".join(gzip.decompress(data[e["offset"] : e["offset"] + e["length"]]) for e in entries))
        assert new[-1] == gzip.decompress(data)
    assert count == len(ROWS) and sorted(old) == sorted(new)


def test_archives_of_many_members_and_broken_ones():
    one, two = (warc.page_record(i, "u", b"x" * i, None) for i in (10, 20))
    packed = gzip.compress(one) + gzip.compress(two)
    assert [r for _, r in warc.records(warc.inflate(io.BytesIO(packed)))] == [one, two]
    for broken in (one[:-3], one + two[:30]):
        with pytest.raises(ValueError):
            list(warc.records(iter([broken])))
