from collections import Counter

from samples import words

from shoplens.llm import quality_rules

GOOD = " ".join(f"word{i} and then text{i * 7}" for i in range(30))
ROWS = [
    (1, GOOD), (2, None), (3, ""), (4, "few words"), (5, "again " * 80), (6, "a b c a b c d " + GOOD),
    (7, GOOD.upper()), (8, GOOD.replace(" ", "# ")), (9, GOOD.replace(" ", "!! ")), (10, "\n".join([GOOD] * 3)),
    (11, "same line\n" * 3 + GOOD), (12, "x y " * 20_000),
]


def measures(text):
    w = words(text)
    seen = Counter(zip(w, w[1:], w[2:], strict=False))
    repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (
        len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_and_verdicts(make_docs):
    found = {r.doc_id: r for r in quality_rules.apply_rules(make_docs(ROWS)).collect()}
    assert len(found) == len(ROWS)
    for i, text in ROWS:
        r, m = found[i], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m, i
        assert r.base_failed == (m[0] < 50 or 100 * m[4] > 50 * m[0])
    assert {i for i in found if found[i].kept} == {1, 6}


def test_order_of_rules_does_not_change_the_verdict(make_docs):
    backwards = dict(reversed(quality_rules.RULES.items()))
    kept = [
        {r.doc_id for r in quality_rules.apply_rules(make_docs(ROWS), rules=rules).where("kept").collect()}
        for rules in (quality_rules.RULES, backwards)
    ]
    assert kept[0] == kept[1]
    assert quality_rules.apply_rules(make_docs([])).count() == 0


def test_only_the_sample_is_measured_to_order_the_rules(make_docs, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_rules, "rule_order", lambda rows, rules: sizes.append(rows.count()) or list(rules))
    found = quality_rules.apply_rules(make_docs(ROWS).repartition(5), sample_rows=3)
    assert sizes == [3] and found.count() == len(ROWS)
