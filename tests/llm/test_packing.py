import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import packing
from shoplens.llm.vocabularies import byte_vocabulary, piece_vocabulary, vocabulary_file

ODD = [
    None, "", " ", "a  b \n\n  c\n d", "x▁y", "\x00a b", "  lead", "trail  ", "don't  'sab 's", "日本語 テキスト  x", "é́ é",
    "<s> </s> <|endoftext|>x<|endoftext|>", "\n\nab", "a b 　 c", "ab\x85cd \x1c d", "a \x1f", "﻿ ab ​ c", "=" * 12_000, " " * 12_000 + "x",
]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file("byte_bpe_50k.json")


def texts():
    draw = random.Random(3)
    return ODD + ["".join(draw.choices("ab é'\n\t 1.—s", k=draw.randrange(400))) for _ in range(300)]


def test_ids_are_those_of_the_vocabularies_own_encoders(vocabulary):
    own = Tokenizer.from_str(vocabulary.decode())
    coder, plain = byte_vocabulary(vocabulary, True), byte_vocabulary(vocabulary, False)
    pieces = piece_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    for text in texts():
        text = text or ""
        own.encode_special_tokens = False
        assert coder.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids
        own.encode_special_tokens = True
        assert plain.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids
        spelt = b"".join(map(pieces.token_bytes.__getitem__, pieces.encode(text).tolist())).decode()
        assert spelt == ((" " + text) if text else "").replace("▁", " ")


@pytest.mark.parametrize("island", [16_384, 30])
def test_every_token_has_one_place(make_docs, vocabulary, monkeypatch, island):
    monkeypatch.setattr(packing, "ISLAND_PIECES", island)
    rows = [(i if i % 7 else None, text) for i, text in enumerate(texts())]
    rows += rows[:5] + [(7, "w " * 200)]
    size = 64
    own = Tokenizer.from_str(vocabulary.decode())
    want = defaultdict(list)
    for doc_id, text in rows:
        want[doc_id].append([*own.encode(text or "", add_special_tokens=False).ids, 2])

    got = packing.packed_pieces(make_docs(rows), vocabulary, size).collect()
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = [at + length for at, length in sorted(parts)]
        assert [0, *ends[:-1]] == [at for at, _ in sorted(parts)] and ends[-1] <= size
    tokens = sum(len(ids) for lists in want.values() for ids in lists)
    assert sum(r.length for r in got) == tokens
    assert len(by_sequence) <= 1.03 * tokens / size + len(rows) // island + 2
    for doc_id, lists in want.items():
        starts = [(r.start, r.piece) for r in got if r.doc_id == doc_id]
        assert sorted(starts) == sorted(
            (max(0, len(ids) - size * (-(-len(ids) // size) - k)), k) for ids in lists for k in range(-(-len(ids) // size))
        )

    sequences = packing.packed_sequences(make_docs(rows), vocabulary, size).collect()
    ids = sorted(i for r in sequences for i in np.frombuffer(r.tokens, np.int32).tolist())
    assert ids == sorted(i for lists in want.values() for one in lists for i in one)


def test_evolution_improves_on_best_fit():
    draw = random.Random(1)
    sizes = []
    for _ in range(40):  # forty bins filled to the brim by three items each
        one = draw.randrange(30, 45)
        two = draw.randrange(26, 99 - one - 25)
        sizes += [one, two, 100 - one - two]
    plain = packing.Packing(sizes, 100).best_fit(list(range(120)))
    best = packing.evolve(sizes, 100, [], 5)
    assert sorted(i for b in best.bins for i in b) == list(range(120)) and min(best.rooms) >= 0
    assert 40 <= len(best.bins) <= len(plain.bins) and best.rank() < plain.rank()


def test_migrants_take_part_with_own_items():
    moved = packing.settle([5, 5, 3, 2, 7], 10, [[5, 5], [7, 3], [7, 2], [2]])
    assert sorted(sorted(moved.sizes[i] for i in b) for b in moved.bins) == [[2], [3, 7], [5, 5]]


def test_empty_table(make_docs, vocabulary):
    assert packing.packed_pieces(make_docs([]), vocabulary).count() == 0
    assert os.environ["TOKENIZER_DIR"]
