import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, top):
    """Every share and difference with unlimited integers, term by term."""
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(FOLD))
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = {}
    for lang in {key[0] for key in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = [s for one, s in groups if one == lang]
        whole = sum((groups[lang, s] for s in sources), Counter())

        def share(counts, term, kept=kept):
            return 1 + 10**9 * (counts[term] + 2) // (sum(counts[t] for t in kept) + 2 * len(kept))

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            own = groups[lang, s]
            pairs = [(sum(differ(share(own, t), share(groups[lang, o], t)) for t in kept), o) for o in sources if o != s]
            terms = [(differ(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out.update({(lang, s, part, item): (value, i + 1) for i, (value, item) in enumerate(ranked)})
    return out


def made_up(draw):
    vocabulary = [f"{a}{b}" for a in "abcdefghijé" for b in "klmnopqrßT日"]
    rows = []
    for i in range(400):
        source = draw.choice(["web", "web", "web", "books", "news", "Ω", None, ""])
        words = draw.choices(vocabulary[: 20 + len(source or "") * 25], k=draw.randrange(0, 30))
        rows.append((draw.choice(["en", "en", "de", None]), source, "; 7".join(words)))
    return [*rows, *rows[:20], ("xx", "alone", None), ("yy", "a", "rare"), ("yy", "b", ""), ("en", "silent", "12 34")]


@pytest.mark.parametrize("block", [16_384, 40])
def test_differences_equal_exact_arithmetic(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "HELD_ENTRIES", 50)
    rows = made_up(random.Random(4))
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "lang string, source string, text string, term string, n int")
    got = divergence.source_divergence(docs, least_documents=4, top=6).collect()
    want = expected(rows, 4, 6)
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got} == want
    assert len(got) == len(want)


def test_many_groups_and_empty_quadrants():
    draw = np.random.default_rng(2)
    shape = (150, 700)
    counts = (draw.random(shape) < 0.01) * draw.integers(1, 50, shape)
    counts[:70, :300] = 0
    row, column = np.nonzero(counts)
    totals = counts.sum(axis=1)
    shares = divergence.scaled_share(counts, totals[:, None], shape[1])
    got = divergence.pair_differences(divergence.CountTree(row, column, shape), shares[row, column], divergence.scaled_share(0 * totals, totals, shape[1]))
    for i, j in [(0, 1), (3, 69), (10, 149), (148, 149), (71, 90), (64, 127)]:
        assert got[i, j] == divergence.difference(shares[i], shares[j]).sum()


def test_shares_of_very_large_counts_are_exact():
    count, total, terms = 7 * 10**14, 9 * 10**14, 10**7
    got = divergence.scaled_share(np.array([count]), np.array([total]), terms)
    assert got.tolist() == [1 + 10**9 * (count + 2) // (total + 2 * terms)]


def test_empty_table(make_docs):
    docs = make_docs([]).selectExpr("text", "source", "source AS lang")
    assert divergence.source_divergence(docs).count() == 0
