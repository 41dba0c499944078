"""Token ids of texts by two public kinds of vocabulary, and the bytes of each token.

Vocabulary files are read where the job is started and travel with the tasks.
A worker builds each encoder once and keeps it for its later tasks.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# The faster library runs out of stack on very long white space; the slower one does not.
LONG_SPACE = re.compile(r"\s{10000}")

# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteVocabulary:
    """Byte-level BPE from a ``tokenizers`` file. With ``special``, its special tokens inside texts are recognised."""

    def __init__(self, file: bytes, special: bool):
        stated = json.loads(file)
        self.marks = {t["content"]: t["id"] for t in stated["added_tokens"]} if special else {}
        # The vocabulary writes bytes that are no visible Latin-1 character as characters from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(visible))
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in stated["model"]["vocab"].items()}
        self.token_bytes = [b""] * (max([*ranks.values(), *self.marks.values()]) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.fast = tiktoken.Encoding("fast", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.marks)
        self.safe = tokenizers.Tokenizer.from_str(file.decode())
        self.safe.encode_special_tokens = not special

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if LONG_SPACE.search(text):
            return np.array(self.safe.encode(text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(text, allowed_special=set(self.marks), disallowed_special=()).astype(np.int32)


class PieceVocabulary:
    """A SentencePiece model, which puts a space in front of each text."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.token_bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.token_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.token_bytes.append(b"")
            else:
                # A text can then be cut before each word.
                if "▁" in piece.lstrip("▁"):
                    raise ValueError(f"piece {i} crosses the start of a word")
                self.token_bytes.append(piece.replace("▁", " ").encode())

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        return np.array(self.model.encode(text), np.int32)


@lru_cache(maxsize=2)
def byte_vocabulary(file: bytes, special: bool = False) -> ByteVocabulary:
    """The worker's encoder for a byte-level BPE file."""
    return ByteVocabulary(file, special)


@lru_cache(maxsize=1)
def piece_vocabulary(file: bytes) -> PieceVocabulary:
    """The worker's encoder for a SentencePiece model."""
    return PieceVocabulary(file)
