import random

from pyspark.sql import functions as F

from shoplens.llm import importance


def corpus():
    """Made-up sentences, and made-up junk of symbols and shouting."""
    draw = random.Random(3)
    plain = ["the", "river", "runs", "slowly", "past", "old", "stone", "houses", "and", "green", "fields", "where", "people", "walk"]
    rows = []
    for i in range(400):
        text = " ".join(draw.choice(plain) for _ in range(draw.randrange(20, 200)))
        rows.append((i, text if i % 4 else text.upper().replace(" ", "$$ "), None))
    return rows


def labels(spark, rows):
    return spark.createDataFrame([(i, int(i % 4 > 0), 0) for i, *_ in rows if i < 200], "doc_id long, quality int, toxic int")


def test_held_out_documents_are_told_apart(spark, make_docs):
    rows = corpus()
    kept = {r.doc_id for r in importance.good_documents(make_docs(rows), labels(spark, rows)).collect()}
    unseen = range(200, 400)
    assert sum(i in kept for i in unseen if i % 4) >= 145
    assert sum(i in kept for i in unseen if not i % 4) <= 2


def test_odd_rows_and_missing_labels(spark, make_docs):
    rows = [*corpus(), (1000, None), (1001, ""), (1002, "ab"), (1003, "the river " * 20_000)]
    docs = make_docs(rows)
    key, cut = importance.resample(docs, labels(spark, rows[:400]))
    keys = {r[0]: r[1] for r in docs.select("doc_id", key).collect()}
    assert len(keys) == 404 and None not in keys.values()
    none = labels(spark, [])
    assert importance.good_documents(docs, none).count() == 404
    assert importance.good_documents(make_docs([]), labels(spark, rows[:400])).count() == 0


def test_kth_largest(spark):
    draw = random.Random(5)
    values = [draw.choice([draw.gauss(0, 1e6), 7.0, -3.5]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").where(F.lit(True))
    for k in (1, 2, 1500, 2999, 3000):
        assert importance.kth_largest(df, "v", k, bins=16) == sorted(values, reverse=True)[k - 1]
