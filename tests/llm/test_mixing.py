from collections import defaultdict
from fractions import Fraction

import pytest
from samples import words

from shoplens.llm import mixing

ROWS = [(i, "w " * (i * 7 % 90), "abcde"[i % 5] if i % 11 else None) for i in range(400)] + [(900, None, "a"), (901, "w " * 9000, "b")]


def test_targets_share_out_what_full_sources_leave():
    found = mixing.source_targets([("b", 100), (None, 1000), ("a", 10)])
    # 1665 words by 5:2:1; "a" stops at 20, then "b" at 200, and the last takes the rest.
    assert found == [("a", 10, 20), ("b", 100, 200), (None, 1000, 1445)]
    assert mixing.source_targets([]) == []
    assert mixing.source_targets([("a", 0)]) == [("a", 0, Fraction(0))]


def test_taken_words_meet_the_targets(make_docs):
    docs, mix = mixing.mix_sources(make_docs(ROWS), block_words=16)
    taken = defaultdict(int)
    for r in mix.collect():
        taken[r.doc_id] += r.words
        assert 0 <= r.from_word and r.from_word + r.words <= r["size"]
    by_source, target = defaultdict(int), {}
    for r in docs.collect():
        assert r["size"] == len(words(dict((i, t) for i, t, _ in ROWS)[r.doc_id]))
        assert taken[r.doc_id] <= 2 * r["size"]
        by_source[r.source_no] += taken[r.doc_id]
        target[r.source_no] = r.target
    assert len(target) == 6
    for source, words_taken in by_source.items():
        assert words_taken == pytest.approx(target[source], abs=1)


def test_schedule_is_even_and_repeatable(make_docs):
    runs = [sorted(map(tuple, mixing.mix_sources(make_docs(ROWS), block_words=16)[1].collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    source_at = {r[0]: r[3] for r in runs[0]}
    places = sorted(source_at)
    total = defaultdict(int)
    for p in places:
        total[source_at[p]] += 1
    half = defaultdict(int)
    for p in places[: len(places) // 2]:
        half[source_at[p]] += 1
    for source, n in total.items():
        assert half[source] == pytest.approx(n / 2, abs=6)


def test_mixed_documents_are_whole(make_docs):
    docs = make_docs(ROWS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert max(copies.values()) <= 2 and 900 not in copies
    assert mixing.mixed_documents(make_docs([])).count() == 0


def test_several_tasks_make_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_PER_PIECE", 1024)
    places = mixing._slots(spark, [(0, 50_000, 50_000), (1, 90_000, 80_000), (2, 10, 20)], 16)
    assert places.count() == 50_000 // 16 + 80_000 // 16 + 2
    # Spark keeps a partition number that is asked for, however few the rows are.
    assert "11), REPARTITION_BY_NUM" in places._jdf.queryExecution().executedPlan().toString()
