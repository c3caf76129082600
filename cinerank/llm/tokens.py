"""Byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache

import tiktoken

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"


class Encoder:
    """Encodes texts to token ids; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


def vocabulary_path(folder: str | None = None, name: str = BYTE_BPE_FILE) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
