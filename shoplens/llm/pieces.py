"""Encoding texts to the pieces of a SentencePiece vocabulary and back, without loss."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import DOCUMENTS
from shoplens.sources.tables import read_table

SPACE = "▁"
# Stands for a literal U+2581 while a text is encoded. A lone surrogate is
# never part of valid text.
LITERAL_SPACE_MARK = "\ud800"
# No piece crosses the start of a word or a line feed.
PIECE_RUN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

UNREACHED = float("-inf")

# Encoded words each task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Words(dict):
    """Encoded words by text; a new one is encoded when it is asked for."""

    def __init__(self, segment: Callable[[str], list[int]]):
        self.segment = segment

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("i", self.segment(word)).tobytes()
        return ids


class PieceCoder:
    """Best-scoring segmentation of texts into the pieces of one vocabulary.

    An Aho-Corasick automaton holds all pieces. Reading a word once, each
    match that ends at a position (the automaton's output links give them
    all) relaxes that position's best score. Characters no piece covers
    become their UTF-8 byte pieces. Pieces hold a space mark only at their
    start, so each word is segmented alone and remembered.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.length_of: list[int] = []
        self.byte_piece = [0] * 256
        self.known: set[str] = set()  # characters that are pieces themselves
        self.automaton = ahocorasick.Automaton()
        scores = [vocabulary.get_score(i) for i in range(vocabulary.get_piece_size())]
        if all(float(s).is_integer() for s in scores):
            # A BPE vocabulary stores minus the merge rank. By Zipf's law a
            # piece's probability is about inverse to its rank.
            total = math.log(math.log(len(scores)) + 1)
            scores = [-math.log(1 - s) - total for s in scores]
        for i, score in enumerate(scores):
            piece = vocabulary.id_to_piece(i)
            self.length_of.append(len(piece))
            if vocabulary.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_piece[value] = i
                self.bytes_of.append(bytes([value]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.bytes_of.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {i} crosses the start of a word or line")
                self.automaton.add_word(piece, (len(piece), score, i))
                if len(piece) == 1:
                    self.known.add(piece)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.known_characters = "".join(map(re.escape, sorted(self.known)))
        self.words = _Words(self.segment)

    def segment(self, word: str) -> list[int]:
        """Piece ids of one word by a single pass over its characters."""
        size = len(word)
        best = [0.0] + [UNREACHED] * size
        came = [0] * (size + 1)
        # Matches come in order of their last character.
        for end, (length, score, piece) in self.automaton.iter(word):
            end += 1
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                came[end] = piece
        if best[size] == UNREACHED:
            return self.segment_with_bytes(word)
        ids = []
        while size:
            piece = came[size]
            ids.append(piece)
            size -= self.length_of[piece]
        ids.reverse()
        return ids

    def segment_with_bytes(self, word: str) -> list[int]:
        """Piece ids of a word that pieces alone do not cover: its unknown characters become bytes."""
        ids: list[int] = []
        for run in re.split(f"([^{self.known_characters}])", word):
            if len(run) == 1 and run not in self.known:
                char = {SPACE: " ", LITERAL_SPACE_MARK: SPACE}.get(run, run)
                ids += [self.byte_piece[b] for b in char.encode()]
            elif run:
                ids += self.segment(run)
        return ids

    def encode_raw(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit numbers. Like the vocabulary's own encoder, it puts one space in front."""
        if not text:
            return b""
        marked = SPACE + text.replace(SPACE, LITERAL_SPACE_MARK).replace(" ", SPACE)
        return b"".join(map(self.words.__getitem__, PIECE_RUN.findall(marked)))

    def encode(self, text: str) -> list[int]:
        """Piece ids of one text."""
        return np.frombuffer(self.encode_raw(text), np.int32).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids, without the space that encoding put in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


class _TaskCoder:
    """A vocabulary that travels with a job; each task builds its coder once."""

    def __init__(self, model: bytes):
        self.model = model
        self.coder: PieceCoder | None = None

    def get(self) -> PieceCoder:
        self.coder = self.coder or PieceCoder(self.model)
        return self.coder


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each text; NULL stays NULL and an empty text has none."""

    held = _TaskCoder(model)

    def encode(texts: pa.Array) -> pa.Array:
        coder = held.get()
        ids = [coder.encode_raw(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        missing = texts.is_null() if texts.null_count else None
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, mask=missing)

    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that ``encode_pieces`` was given."""

    held = _TaskCoder(model)

    def decode(rows: pa.Array) -> pa.Array:
        coder = held.get()
        return pa.array([coder.decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def piece_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """Encode every document, and decode it again to prove that nothing is lost.

    The vocabulary file is read by the driver and travels with the tasks. A
    NULL text has NULL pieces, an empty one an empty list; repeated rows are
    encoded alike. Returns ``<id_col>``, ``pieces``, ``n_pieces`` and
    ``same_text`` (decoding gives the text back; NULL for a NULL text).
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()
    return docs.select(F.col(id_col), F.col(text_col).alias("text"), encode_pieces(F.col(text_col), model).alias("pieces")).select(
        id_col,
        "pieces",
        F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
        (decode_pieces(F.col("pieces"), model) == F.col("text")).alias("same_text"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids of the default vocabulary."""
    return piece_documents(read_table(spark, data_dir, DOCUMENTS))
