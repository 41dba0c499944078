import random

import pytest
from samples import words

from shoplens.llm import ngram_join


def expected(rows, size, percent):
    """Sets, links and groups by comparing every pair."""
    fold = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in rows:
        w = words((text or "").translate(fold))
        runs = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
        sets[i] = runs
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def copies():
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "two one"), (1006, "É é"), (1007, "é é")]
    for base in range(12):
        text = [draw.choice(vocabulary) for _ in range(draw.randrange(3, 90))]
        for k in range(12):
            changed = [draw.choice(vocabulary) if draw.random() < k / 300 else w for w in text]
            rows.append((base * 20 + k, " ".join(changed)))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(make_docs, monkeypatch, size, percent):
    rows = copies()
    want = expected(rows, size, percent)
    for block in (1024, 5):
        monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
        found = ngram_join.near_duplicates(make_docs(rows), shingle_words=size, percent=percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want


def test_empty_table_and_pipeline_step(make_docs):
    assert ngram_join.near_duplicates(make_docs([])).count() == 0
    docs = make_docs(copies())
    kept = ngram_join.dissimilar_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in expected(copies(), 5, 80).items() if i == g}
