"""Token counts that survive edits.

A document's text is kept as a segment tree: leaves are runs of pre-tokens with
their lengths and token counts, inner nodes hold the sums.  An edit touches a
few leaves; only those are encoded again, with as much context as their
borders need, and the sums above them are updated.

Leaves begin with a white-space character that follows a non-white one.  A
byte-level BPE tokenizer always splits there, so counts of leaves add up to the
count of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from adledger.llm.encoding import Encoder, default_vocabulary

LEAF_CHARS = 512
# ASCII letters, digits and common marks before a blank or line break: white space by nobody's definition.
BORDER = re.compile(r"(?<=[A-Za-z0-9.,;:!?)\"'])(?=[ \n])")


class CountTree:
    """Segment tree over the leaves of one text: ``chars`` and ``tokens`` per node, the root first."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        pad = [0] * (self.size - len(chars))
        self.chars = [0] * self.size + chars + pad
        self.tokens = [0] * self.size + tokens + pad
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position where it begins."""
        node, begin = 1, 0
        while node < self.size:
            node *= 2
            if position - begin >= self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.size, begin

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node >>= 1
            self._sum(node)

    def leaves(self) -> tuple[list[int], list[int]]:
        return self.chars[self.size :], self.tokens[self.size :]


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut a text at safe borders into leaves of about ``size`` characters."""
    out, start = [], 0
    while len(text) - start > size:
        border = BORDER.search(text, start + size)
        if not border:
            break
        out.append(text[start : border.start()])
        start = border.start()
    return [*out, text[start:]]


def build(text: str, encoder: Encoder) -> CountTree:
    leaves = cut_leaves(text)
    return CountTree([len(x) for x in leaves], [len(encoder.ids(x)) for x in leaves])


def replace(tree: CountTree, text: str, start: int, stop: int, new: str, encoder: Encoder) -> tuple[str, int]:
    """Replace text[start:stop] by ``new``; returns the new text and how many characters were encoded again."""
    first, begin = tree.leaf_at(start)
    last, last_begin = tree.leaf_at(max(start, stop - 1))
    end = last_begin + tree.chars[last + tree.size]
    # An edit at a border can join the leaves on both sides: take in the neighbours until the borders hold.
    edited = text[:start] + new + text[stop:]
    shift = len(new) - (stop - start)
    while begin > 0 and not BORDER.match(edited, begin):
        first, begin = tree.leaf_at(begin - 1)
    while end < len(text) and not BORDER.match(edited, end + shift):
        last, last_begin = tree.leaf_at(end)
        end = last_begin + tree.chars[last + tree.size]
    part = edited[begin : end + shift]
    tree.set_leaf(first, len(part), len(encoder.ids(part)))
    for leaf in range(first + 1, last + 1):
        tree.set_leaf(leaf, 0, 0)
    return edited, len(part)


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that delete every line equal to an earlier one, from the end of the text to its start."""
    edits, seen, at = [], set(), 0
    for line in text.split("\n"):
        if line in seen and line.strip():
            edits.append((max(0, at - 1), at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return edits[::-1]


def count_tokens(docs: DataFrame, edits=repeated_lines, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document before and after an edit.

    ``edits`` maps a text to (start, stop, replacement) triples, the last first.
    Returns doc_id, n_tokens, n_tokens_edited, n_chars_reencoded, and the
    edited text's leaves (leaf_chars, leaf_tokens), from which later edits go
    on.  Null text counts as empty.
    """
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        for batch in batches:
            rows = []
            for text in batch.text:
                text = text or ""
                tree = build(text, encoder)
                before, again = tree.total, 0
                for start, stop, new in edits(text):
                    text, encoded = replace(tree, text, start, stop, new, encoder)
                    again += encoded
                rows.append((before, tree.total, again, *tree.leaves()))
            columns = ["n_tokens", "n_tokens_edited", "n_chars_reencoded", "leaf_chars", "leaf_tokens"]
            out = pd.DataFrame(rows, columns=columns)
            out.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy())
            yield out

    schema = "doc_id long, n_tokens long, n_tokens_edited long, n_chars_reencoded long, leaf_chars array<int>, leaf_tokens array<int>"
    return docs.select("doc_id", "text").mapInPandas(count, schema)
