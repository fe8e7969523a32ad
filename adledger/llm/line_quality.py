"""Line-first quality rules.

Every line is judged: does it hold a sentence, or is it a menu, shouting, symbol
noise or standing boilerplate?  A sentence may be wrapped over several lines, and
a menu may have an item on each.  Failing lines are
removed, and a document that loses too much of its text is rejected.  Counts
over the whole text add the usual document rules: too short, too repetitive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

SYMBOLS = "#*$%&|<>"
# Latin and CJK marks, then those of Indic, Arabic, Armenian, Ethiopic, Burmese and Khmer script.
SENTENCE_MARK = re.compile(r"[.!?…。！？।॥؟۔։።။។]")
# A line up to this length may be a heading; so many in a row are a menu.
SHORT_LINE, MENU_LINES = 5, 8
# Text is wrapped at most at this width; a longer line stands for itself.
WRAP_WIDTH = 120
# Phrases of notices that sites repeat on every page.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|public license|terms of (use|service)|privacy policy|cookie|javascript|"
    r"click here|sign up|log ?in|subscribe|read more|lorem ipsum",
    re.IGNORECASE,
)
MIN_WORDS, MAX_REPEATED = 50, 0.5
# A document is rejected when more than this share of its words stood in failing lines.
MAX_LOST = 0.5


def line_fails(words: list[str], line: str, ends: bool = False) -> str | None:
    """The rule that a line breaks, or None.  ``words`` are the line's words.

    ``ends`` says that the line's last sentence ends on a later line.
    """
    n = len(words)
    if sum(map(line.count, SYMBOLS)) > 0.1 * n + 1:
        return "navigation" if "|" in line else "symbols"
    if line.count("!") > 0.3 * n + 2:
        return "punctuation"
    if n > SHORT_LINE and not ends and not SENTENCE_MARK.search(line):
        return "punctuation"
    if n <= 25 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _context(lines: list[str], words: list[list[str]]) -> tuple[set[int], set[int]]:
    """Numbers of the lines whose sentence ends on a later line, and of those in menus.

    A line is wrapped if the next line's first word would have made it wider than
    every line around it.  Lines belong together until one has no words.
    """
    ends, menus = set(), set()
    start = 0
    while start < len(lines):
        stop = start
        while stop < len(lines) and words[stop]:
            stop += 1
        widest = max(map(len, lines[start:stop]), default=0)
        marked, run = False, 0
        for i in range(stop - 1, start - 1, -1):
            wrapped = i + 1 < stop and widest <= WRAP_WIDTH and len(lines[i]) + 1 + len(words[i + 1][0]) > widest
            has_mark = bool(SENTENCE_MARK.search(lines[i]))
            if wrapped and marked:
                ends.add(i)
            marked = has_mark or (wrapped and marked)
            run = run + 1 if not marked and len(words[i]) <= SHORT_LINE else 0
            if run >= MENU_LINES:
                menus.update(range(i, i + MENU_LINES))
        start = stop + 1
    return ends, menus


def _repeated_words(words: list[str]) -> int:
    """Words inside 3-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    ids: dict[str, int] = {}
    code = np.array([ids.setdefault(w, len(ids)) for w in words], np.uint64)
    # Ids stay below 2**21 for texts of up to two million different words; longer ones get exact ids for pairs first.
    pair = code[:-1] * np.uint64(len(ids)) + code[1:]
    if len(ids) >= 1 << 21:
        pair = np.unique(pair, return_inverse=True)[1].astype(np.uint64)
    window = pair[:-1] * np.uint64(len(ids)) + code[2:]
    _, place, count = np.unique(window, return_inverse=True, return_counts=True)
    start = np.flatnonzero(count[place] > 1)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[start + shift] = True
    return int(inside.sum())


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, bool, int, str]:
    """All figures and the verdict of one text; see ``quality``."""
    text = text or ""
    seen: set[str] = set()
    words: list[str] = []
    duplicates = lost = 0
    cleaned = []
    lines = text.split("\n")
    # White space as in the word pattern: ASCII only, which str.split() without an argument is not.
    words_of = [[w.decode() for w in line.encode("utf-8", "replace").split()] for line in lines]
    ends, menus = _context(lines, words_of)
    for i, (line, in_line) in enumerate(zip(lines, words_of)):
        words += in_line
        repeated = bool(in_line) and line in seen
        duplicates += repeated
        seen.add(line)
        if in_line and (repeated or i in menus or line_fails(in_line, line, i in ends)):
            lost += len(in_line)
        else:
            cleaned.append(line)
    n, again = len(words), _repeated_words(words)
    failed = n < MIN_WORDS or 100 * again > 100 * MAX_REPEATED * n
    kept = not failed and lost <= MAX_LOST * n
    return n, sum(map(len, words)), sum(map(text.count, SYMBOLS)), duplicates, again, failed, kept, lost, "\n".join(cleaned)


FIGURES = StructType(
    [StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    + [StructField("lost_words", LongType()), StructField("cleaned", StringType())]
)


@F.pandas_udf(FIGURES)
def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Struct of a text's figures, verdict and the text without its failing lines.

    n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words, base_failed (too short or repetitive), kept,
    lost_words (in removed lines) and cleaned.  Null counts as empty.
    """
    for texts in batches:
        yield pd.DataFrame([judge(t) for t in texts], columns=FIGURES.names)


def quality_report(docs: DataFrame) -> DataFrame:
    """Figures and verdict of every document, without the cleaned text."""
    found = docs.select("doc_id", quality("text").alias("q"))
    return found.select("doc_id", *(f"q.{name}" for name in FIGURES.names[:-1]))


def clean_lines(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The documents worth keeping, their failing lines removed; all columns stay."""
    judged = docs.withColumn("text", quality(F.col("text") if text is None else text))
    return judged.where("text.kept").withColumn("text", F.col("text.cleaned"))
