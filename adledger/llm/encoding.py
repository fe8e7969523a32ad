"""Byte-level BPE token ids.

The vocabulary is a rank file as tiktoken reads it.  Its ids are those of the
``tokenizers`` file of the same vocabulary, at several times the speed.  Only
texts with very long white space, at which tiktoken gives up, go through
``tokenizers``.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def default_vocabulary() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Turns texts into token ids.  A literal end-of-text marker becomes its own id."""

    def __init__(self, vocabulary: str):
        import tiktoken

        self._vocabulary, self._slow = vocabulary, None
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self._slow_ids(text)
        if END_OF_TEXT in text:
            return self._bpe.encode(text, allowed_special="all")
        return self._bpe.encode_ordinary(text)

    def _slow_ids(self, text: str) -> list[int]:
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(os.path.splitext(self._vocabulary)[0] + ".json")
        return self._slow.encode(text, add_special_tokens=False).ids

    def packed_ids(self, text: str) -> array:
        """Ids as unsigned 32-bit integers."""
        return array("I", self.ids(text))
