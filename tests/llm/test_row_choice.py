"""Steps that pick whole documents, on rows whose ids are missing or repeated."""

from collections import Counter

from shoplens.llm import exact_dedup, mixing, ngram_join

LONG = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (None, "only here"), (None, "nor is this one"), (1, "twice the same"), (1, "twice the same"),
    (2, "one id"), (2, "but two texts"), (3, LONG), (None, LONG), (4, LONG + " more"),
]


def test_one_of_each_text_stays(make_docs):
    docs = make_docs(ROWS)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    rows = Counter((r.doc_id, r.text) for r in kept.collect())
    assert rows == Counter(set(ROWS) - {(None, LONG)})


def test_one_of_each_group_of_near_copies_stays(make_docs):
    docs = make_docs(ROWS)
    kept = ngram_join.dissimilar_documents(docs)
    assert kept.columns == docs.columns
    rows = Counter((r.doc_id, r.text) for r in kept.collect())
    assert rows == Counter(set(ROWS) - {(None, LONG), (4, LONG + " more")})


def test_every_row_can_enter_the_mix(make_docs):
    docs = make_docs(ROWS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken, given = Counter((r.doc_id, r.text) for r in mixed.collect()), Counter(ROWS)
    assert taken.keys() == given.keys()
    assert all(given[row] <= n <= 2 * given[row] for row, n in taken.items())
