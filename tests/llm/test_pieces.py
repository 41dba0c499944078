import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import pieces


@pytest.fixture(scope="module")
def coder():
    with open(pieces.default_model(), "rb") as file:
        return pieces.PieceCoder(file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(alphabet=" ▁ab\n\t"))
def test_round_trip_loses_nothing(coder, text):
    assert coder.decode(coder.encode(text)) == text


def test_segmentation_is_the_best_scoring_one(coder):
    score = {piece: value[1] for piece, value in coder.automaton.items()}

    def best(word):
        top = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            top[end] = max(top[s] + score.get(word[s:end], float("-inf")) for s in range(end))
        return top[-1]

    text_of = {value[2]: piece for piece, value in coder.automaton.items()}
    for word in ("▁hello", "▁internationalisation", "aaaa", "▁▁x"):
        found = [text_of[i] for i in coder.segment(word)]
        assert "".join(found) == word
        assert sum(score[p] for p in found) == pytest.approx(best(word))


def test_documents(make_docs):
    rows = [(1, "Hello world"), (2, None), (3, ""), (4, "x" * 100_000), (1, "Hello world")]
    found = pieces.piece_documents(make_docs(rows), model_path=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == 5
    assert by_id[2].pieces is None and by_id[2].same_text is None and by_id[2].n_pieces == 0
    assert by_id[3].pieces == [] and by_id[3].same_text
    assert by_id[4].same_text and by_id[1].same_text
    assert pieces.piece_documents(make_docs([])).count() == 0
