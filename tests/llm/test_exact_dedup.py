import hashlib
import re
from collections import defaultdict

from oracle import bag

from shoplens.llm import exact_dedup

ROWS = [
    (5, "a b"), (3, "a  \n b"), (9, "a b"), (4, " a b"), (7, "a b"), (1, None), (2, ""), (8, " "), (6, "\t\r\n"),
    (10, "long " * 30_000), (11, "long\t" * 30_000),
]


def test_groups_of_equal_texts(make_docs):
    groups = defaultdict(list)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in ROWS}
    for i, t in normal.items():
        groups[t].append(i)
    expected = [
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()
    ]
    found = exact_dedup.exact_duplicates(make_docs(ROWS))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert bag(map(tuple, found.collect())) == bag(expected)
    assert exact_dedup.exact_duplicates(make_docs([])).count() == 0


def test_repeated_rows_and_missing_ids(make_docs):
    rows = exact_dedup.exact_duplicates(make_docs([(1, "x"), (1, "x"), (None, "x"), (None, "y")])).collect()
    found = bag((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows)
    assert found == bag([(1, 1, 3, True), (1, 1, 3, True), (None, None, 1, True), (None, 1, 3, False)])


def test_pipeline_step_keeps_all_columns(make_docs):
    docs = make_docs(ROWS)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6, 7, 10]


def test_matches_sql(spark, mid_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{mid_dir}/documents.parquet')")
    expected = con.execute(exact_dedup.DOCUMENT_EXACT_DUPLICATES_SQL).fetchall()
    assert bag(map(tuple, exact_dedup.document_exact_duplicates(spark, mid_dir).collect())) == bag(expected)
