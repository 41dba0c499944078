import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from samples import words

from shoplens.llm import fm_dedup, repeats, suffix_dedup


def texts(seed):
    """Texts put together from few parts, so that long passages repeat within and across them."""
    draw = random.Random(seed)
    parts = ["".join(draw.choice("ab é") for _ in range(draw.randrange(5, 40))) for _ in range(25)]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(12)))) for i in range(150)]
    return [*rows, (1000, None), (1001, ""), (1002, "a" * 900), (1003, "ab " * 300), (1004, rows[3][1]), (1005, rows[3][1])]


def runs(covered):
    return sum(c and not before for before, c in zip([False, *covered], covered, strict=False))


def without_repeated_bytes(rows, window):
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[s : s + window] for b in raw.values() for s in range(len(b) - window + 1))
    out = {}
    for i, b in raw.items():
        covered = [False] * len(b)
        for s in range(len(b) - window + 1):
            if seen[b[s : s + window]] > 1:
                covered[s : s + window] = [True] * window
        rest = bytes(c for c, gone in zip(b, covered, strict=True) if not gone)
        out[i] = (len(b), sum(covered), runs(covered), hashlib.sha256(rest).hexdigest())
    return out


def without_earlier_passages(rows, window):
    first, out = {}, {}
    for i, text in sorted(rows):
        w = words(text)
        gone = set()
        for s in range(len(w) - window + 1):
            if first.setdefault(tuple(w[s : s + window]), i) < i:
                gone.update(range(s, s + window))
        rest = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(rest.encode()).hexdigest())
    return out


@pytest.mark.parametrize("window, documents", [(8, 1024), (40, 1024), (20, 3)])
def test_repeated_bytes(make_docs, monkeypatch, window, documents):
    monkeypatch.setattr(repeats, "GROUP_DOCUMENTS", documents)
    found = suffix_dedup.remove_repeated_bytes(make_docs(texts(1)), window=window).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == without_repeated_bytes(texts(1), window)


def test_a_place_compared_in_several_parts_is_no_repeat(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_DOCUMENTS", 2)
    draw = random.Random(5)

    def letters(count):
        return "".join(draw.choice("abcdefgh") for _ in range(count))

    # Shorter than a window, so no window occurs twice, but long enough to hold anchors.
    shared = letters(390)
    rows = [(i, letters(500) + shared + letters(500) + (shared + letters(500) if i == 0 else "")) for i in range(9)]
    assert {r.n_removed for r in suffix_dedup.remove_repeated_bytes(make_docs(rows)).collect()} == {0}
    rows.append((9, rows[0][1][700:1600]))
    found = suffix_dedup.remove_repeated_bytes(make_docs(rows)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == without_repeated_bytes(rows, 400)


@pytest.mark.parametrize("window, gram, documents", [(4, 2, 1024), (13, 7, 1024), (6, 3, 3)])
def test_earlier_passages(make_docs, monkeypatch, window, gram, documents):
    monkeypatch.setattr(repeats, "GROUP_DOCUMENTS", documents)
    found = fm_dedup.remove_repeated_passages(make_docs(texts(2)), window=window, gram=gram).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_earlier_passages(texts(2), window)


def test_a_passage_in_very_many_documents(make_docs):
    draw = random.Random(6)

    def some(count):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(count))

    # The passage ends in a part that only the copies share, so the first document does not hold all of it.
    passage, end = some(20), some(20)
    rows = [(i, f"{some(5)} {passage} {end if i else some(20)} {some(5)}") for i in range(400)]
    found = fm_dedup.remove_repeated_passages(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_earlier_passages(rows, 13)
    found = suffix_dedup.remove_repeated_bytes(make_docs(rows), window=60).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == without_repeated_bytes(rows, 60)


def test_empty_tables_and_missing_ids(make_docs):
    assert suffix_dedup.remove_repeated_bytes(make_docs([])).count() == 0
    assert fm_dedup.remove_repeated_passages(make_docs([])).count() == 0
    rows = [(None, "x " * 300), (1, "x " * 300)]
    assert sorted(r.n_removed for r in suffix_dedup.remove_repeated_bytes(make_docs(rows)).collect()) == [0, 600]
    assert [r.n_removed for r in fm_dedup.remove_repeated_passages(make_docs(rows)).collect()] == [0, 0]


def test_index_finds_exactly_what_its_texts_hold():
    draw = random.Random(4)
    for _ in range(100):
        held = [np.array([draw.randrange(1, 4) for _ in range(draw.randrange(12))], np.uint64) for _ in range(4)]
        held.append(np.array([9], np.uint64))
        query = np.array([draw.randrange(1, 5) for _ in range(40)], np.uint64)
        found = fm_dedup.matching_starts(fm_dedup.FMIndex(held), query, np.array([0]), np.array([37]), 3)
        inside = {tuple(t[i : i + 3]) for t in held for i in range(len(t) - 2)}
        assert [bool(found[i]) for i in range(38)] == [tuple(query[i : i + 3]) in inside for i in range(38)]
