"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams, so a misspelt insult shares most
of its vectors with the spelling that was learned.  Word vectors are averaged
over short windows and classified by a linear softmax; embeddings and softmax
are trained jointly.  A document is as toxic as its most toxic window: an
average over the whole text would let a long document hide an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 4
BUCKETS = 1 << 18
# Characters that are turned into n-grams at a time.
SLICE = 1 << 20
_IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
_IS_SPACE = np.array([chr(c).isspace() for c in range(1 << 16)])


def _letters(text: str) -> np.ndarray:
    """Code points of a text's lower-cased letters, with one blank before, between and after its words."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    code = np.minimum(code, (1 << 16) - 1)
    blank = _IS_SPACE[code]
    code = np.where(blank, 32, code)[blank | _IS_LETTER[code]]
    return code[(code != 32) | (np.append(code[1:], 0) != 32)]


def _grams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of every 3- to 6-gram within a word and the blanks around it."""
    blank = letters == 32
    word = np.cumsum(blank) - 1
    code = letters.astype(np.uint64)
    value, whole, buckets, words = code, np.ones(len(code), bool), [], []
    for n in range(2, 7):
        if len(code) < n:
            break
        value = value[:-1] * np.uint64(0x1FFFFF) + code[n - 1 :]
        if n > 2:
            # No blank may stand inside the n-gram.
            whole = whole[: len(value)] & ~blank[n - 2 : len(code) - 1]
            buckets.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46))[whole].astype(np.int32))
            words.append(word[: len(value)][whole])
    return (np.concatenate(buckets), np.concatenate(words)) if buckets else (np.zeros(0, np.int32), np.zeros(0, np.int64))


@dataclass(frozen=True)
class ToxicityModel:
    """``margins``: each n-gram's embedding times the softmax's weight difference."""

    margins: np.ndarray
    bias: float

    def column(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is toxic; the score of an empty text for null."""
        weights, bias = self.margins, self.bias

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                out = np.array([_highest_window(word_margins(t or "", weights)) for t in texts])
                yield pd.Series(1 / (1 + np.exp(-np.clip(out + bias, -50, 50))))

        return score(text)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit a model on labelled documents: at most ``per_class`` toxic and as many clean ones.

    The bound lets one task hold the training set however large the corpus is.
    Rows without text or label are left out.  A document counts once: as toxic if
    any of its labels says so, with the first text in order if its id repeats.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sample = known.where("toxic = 1").orderBy(*order).limit(per_class).unionByName(known.where("toxic = 0").orderBy(*order).limit(per_class))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        model = fit(rows.text.tolist(), rows.toxic.to_numpy())
        return pd.DataFrame({"margins": [model.margins.tobytes()], "bias": [model.bias]})

    fitted = texts.groupBy().applyInPandas(learn, "margins binary, bias double").first()
    if fitted is None:
        return fit([], np.zeros(0))
    return ToxicityModel(np.frombuffer(bytes(fitted.margins), np.float32), fitted.bias)


def word_margins(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram margin of each of a text's words."""
    out, start = [], 0
    while start < len(text):
        stop = start + SLICE
        if stop < len(text):
            stop = text.rfind(" ", start, stop) + 1 or stop
        bucket, word = _grams(_letters(text[start:stop]))
        count = np.bincount(word)
        out.append(np.bincount(word, weights[bucket]) / np.maximum(1, count))
        start = stop
    return np.concatenate(out) if out else np.zeros(0)


def _highest_window(margins: np.ndarray) -> float:
    """Largest mean over windows of WINDOW words, each overlapping half of the next."""
    n = len(margins)
    if not n:
        return 0.0
    total = np.concatenate(([0.0], np.cumsum(margins)))
    start = np.arange(0, max(1, n - WINDOW // 2), WINDOW // 2)
    stop = np.minimum(start + WINDOW, n)
    return float(((total[stop] - total[start]) / WINDOW).max())


def fit(texts: list[str], toxic: np.ndarray, dim: int = 4, rounds: int = 10, steps: int = 25, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together on labelled texts.

    Most windows of a toxic text are harmless, so only the window that looks
    worst so far stands for it.  Clean texts give their worst windows too, and
    keep giving them: each round adds those that the model still gets wrong.
    The first embedding dimension starts at each n-gram's log odds between
    toxic and clean texts, which tells the first round where to look.
    """
    toxic = np.asarray(toxic, bool)
    vocabulary = {"": 0}
    windows, owner = [], []
    for doc, text in enumerate(texts):
        ids = [vocabulary.setdefault(t, len(vocabulary)) for t in _letters(text or "").astype(np.uint32).tobytes().decode("utf-32-le").split()]
        ids += [0] * (-len(ids) % WINDOW or (0 if ids else WINDOW))
        windows.append(np.array(ids, np.int32).reshape(-1, WINDOW))
        owner.append(np.full(len(windows[-1]), doc))
    if not windows:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    windows, owner = np.concatenate(windows), np.concatenate(owner)
    # One-letter words have a 3-gram too, so every word but the empty one has some.
    grams, word_of = _grams(_letters(" ".join(vocabulary)))
    word_of = (word_of + 1).astype(np.int32)
    lengths = np.maximum(1, np.bincount(word_of, minlength=len(vocabulary)))

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (dim, BUCKETS))
    embedding[0] = 8 * _log_odds(windows, owner, toxic, word_of, grams)
    weight, bias = np.concatenate(([1.0], rng.normal(0, 0.5, dim - 1))), -2.0
    seen, seen_weight, seen_bias, largest = np.zeros_like(embedding), np.zeros(dim), 0.0, 0.0
    hard = np.zeros(len(windows), bool)
    for _ in range(rounds):
        margin = np.bincount(word_of, (weight @ embedding)[grams], len(lengths)) / lengths
        score = margin[windows].sum(1)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, score)
        is_worst = score >= worst[owner]
        hard |= is_worst & ~toxic[owner]
        chosen = np.flatnonzero(hard | is_worst & toxic[owner])
        label = toxic[owner[chosen]]
        share = np.where(label, 0.5 / max(1, label.sum()), 0.5 / max(1, (~label).sum()))
        words, place = np.unique(windows[chosen], return_inverse=True)
        place = place.reshape(-1, WINDOW)
        position = np.full(len(lengths), -1)
        position[words] = np.arange(len(words))
        inside = position[word_of] >= 0
        part, part_word, part_length = grams[inside], position[word_of[inside]], lengths[words]
        for _ in range(steps):
            hidden = np.stack([(np.bincount(part_word, e[part], len(words)) / part_length)[place].mean(1) for e in embedding])
            slope = (1 / (1 + np.exp(-np.clip(weight @ hidden + bias, -50, 50))) - label) * share
            back = np.bincount(place.ravel(), np.repeat(slope, WINDOW), len(words)) / WINDOW / part_length
            by_gram = np.bincount(part, back[part_word], BUCKETS)
            grad = weight[:, None] * by_gram
            grad_weight, grad_bias = hidden @ slope, slope.sum()
            # The largest slope so far damps the steps of rare n-grams, which would learn single texts by heart.
            largest = max(largest, np.abs(grad).max())
            seen += grad**2
            seen_weight += grad_weight**2
            seen_bias += grad_bias**2
            embedding -= 8.0 * grad / (np.sqrt(seen) + largest + 1e-12)
            weight -= 0.05 * grad_weight / (np.sqrt(seen_weight) + 1e-8)
            bias -= 0.1 * grad_bias / (np.sqrt(seen_bias) + 1e-8)
    return ToxicityModel((weight @ embedding).astype(np.float32), float(bias))


def _log_odds(windows, owner, toxic, word_of, grams, prior: float = 20.0) -> np.ndarray:
    """Each n-gram's log odds of standing in a toxic text, drawn towards 0 where few texts have it."""
    n_words = windows.max() + 1
    pairs = np.unique(np.repeat(owner, WINDOW) * n_words + windows.ravel())
    in_toxic = toxic[pairs // n_words]
    rate = min(max(toxic.mean(), 0.01), 0.99)
    with_toxic, with_clean = (
        np.bincount(grams, np.bincount(pairs[side] % n_words, minlength=n_words)[word_of], BUCKETS) for side in (in_toxic, ~in_toxic)
    )
    return np.log((with_toxic / rate + prior) / (with_clean / (1 - rate) + prior))
