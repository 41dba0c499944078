import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.vocabularies import piece_vocabulary, vocabulary_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def expected(rows):
    """Every pair of tokens of every group, one by one."""
    own = Tokenizer.from_str(vocabulary_file(BYTES).decode())
    own.encode_special_tokens = True
    pieces = piece_vocabulary(vocabulary_file(PIECES))
    plain = {t: i for i, t in enumerate(alignment.byte_vocabulary(vocabulary_file(BYTES)).token_bytes)}
    spelling = {i: t for t, i in plain.items()}
    docs = []
    for i, text in rows:
        groups = []
        if text:
            a = own.encode(" " + text, add_special_tokens=False).ids
            b = pieces.model.encode(text)
            spelt_a, spelt_b = [spelling[x] for x in a], [pieces.token_bytes[x] for x in b]
            if b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
                ends_a, ends_b = list(accumulate(map(len, spelt_a))), list(accumulate(map(len, spelt_b)))
                both, start = sorted(set(ends_a) & set(ends_b)), 0
                for end in both:
                    groups.append(([x for x, e in zip(a, ends_a, strict=True) if start < e <= end], [x for x, e in zip(b, ends_b, strict=True) if start < e <= end]))
                    start = end
        docs.append((i, groups))
    count = Counter(link for _, groups in docs for link in {(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for i, groups in docs:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return sorted(out, key=str)


def texts():
    draw = random.Random(5)
    syllables = ["ka", "the", "ing", "é", "ß", "日本", "x1", "!", "--", "\n", "  ", "Qu", "zz"]
    rows = [None, "", " ", "\n", "a▁b", "<|endoftext|> </s>", "=" * 900, "\x00", "don't  stop ", "-" * 40 + " x" * 300]
    rows += [" ".join("".join(draw.choices(syllables, k=draw.randrange(1, 6))) for _ in range(draw.randrange(1, 250))) for _ in range(60)]
    rows.append(rows[-1] + " ▁ " + rows[-2])
    return list(enumerate(rows))


@pytest.mark.parametrize("size, fan, block", [(1 << 16, 32, 2_000_000), (150, 2, 3000)])
def test_links_equal_brute_force(make_docs, monkeypatch, size, fan, block):
    monkeypatch.setattr(alignment, "RANGE_CHARS", size)
    monkeypatch.setattr(alignment, "FAN_IN", fan)
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", block)
    rows = texts()
    got = alignment.linked_tokens(make_docs(rows), vocabulary_file(BYTES), vocabulary_file(PIECES)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_long_texts_are_cut_into_the_same_groups(spark, monkeypatch):
    docs = spark.createDataFrame(texts(), "id long, text string")
    found = []
    for size in (1 << 16, 90):
        monkeypatch.setattr(alignment, "RANGE_CHARS", size)
        whole = {}
        for r in sorted(alignment.aligned_tokens(docs, vocabulary_file(BYTES), vocabulary_file(PIECES)).collect(), key=lambda r: r.part):
            whole[r.id] = [x + y for x, y in zip(whole.get(r.id, [[]] * 4), (r.a, r.b, r.a_sizes, r.b_sizes), strict=True)]
        found.append(whole)
    assert found[0] == found[1]


def test_repeated_and_missing_ids_and_empty_table(make_docs):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    files = vocabulary_file(BYTES), vocabulary_file(PIECES)
    assert sorted(map(tuple, alignment.linked_tokens(make_docs(rows), *files).collect()), key=str) == expected(rows)
    assert alignment.linked_tokens(make_docs([]), *files).count() == 0


def test_composition_is_associative():
    draw = random.Random(6)

    def fragment(part):
        cut = draw.random() < 0.6
        some = [[part * 10 + k for k in range(draw.randrange(3))] for _ in range(4)]
        rest = some[2:] if cut else [[], []]
        return {"id": 1, "part": part, "valid": True, "cut": part if cut else None, "a": some[0], "b": some[1], "a_rest": rest[0], "b_rest": rest[1], "joints": []}

    for _ in range(200):
        one, two, three = map(fragment, range(3))
        join = alignment.compose
        assert join(join(one, two), three) == join(one, join(two, three))
