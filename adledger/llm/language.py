"""Language identification with string kernels.

A text is the set of its character 1- to 3-grams (a blended spectrum, presence
only), and two texts are as alike as their sets overlap.  Nyström landmarks
turn that kernel into features for one ridge regression per language.  The
regressions are linear in the landmarks, so they fold into one weight per
n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 15
# Texts and characters that are turned into one matrix at a time.
BATCH_TEXTS, BATCH_CHARS = 256, 1_000_000
UNDETERMINED = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with 1 for each hashed n-gram that it has, scaled to length 1."""
    matrix = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(matrix, texts):
        for start in range(0, max(1, len(text)), BATCH_CHARS):
            part = f" {text[start : start + BATCH_CHARS + 2].lower()} "
            code = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
            gram = code.copy()
            for _ in range(3):
                row[(gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)] = 1
                gram = gram[:-1] * np.uint64(0x1FFFFF) + code[len(code) - len(gram) + 1 :]
    return matrix / np.sqrt(np.maximum(1, matrix.sum(1, keepdims=True)))


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: one column per language in ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Likeliest language of each text and its share (0 to 1) among all languages."""
        score = presence(texts) @ self.weights
        share = np.exp(8 * (score - score.max(1, keepdims=True)))
        best = share.argmax(1)
        return np.array(self.languages, object)[best], (1 / share.sum(1)).astype(float)

    def column(self, text: Column) -> Column:
        """struct(lang_pred, score); ``und`` and 0 for texts that are null or have no letter."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                values = [t or "" for t in texts]
                parts = [model.predict(values[i : i + BATCH_TEXTS]) for i in range(0, len(values), BATCH_TEXTS)]
                out = pd.DataFrame({"lang_pred": np.concatenate([p[0] for p in parts]), "score": np.concatenate([p[1] for p in parts])})
                silent = [not any(map(str.isalpha, v)) for v in values]
                out.loc[silent, ["lang_pred", "score"]] = [UNDETERMINED, 0.0]
                yield out

        if not self.languages:
            return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        return classify(text)


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 1e-3, seed: int = 3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((DIMENSIONS, 0), np.float32))
    rows = presence(texts)
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    large = values > 1e-6 * values.max()
    root = vectors[:, large] / np.sqrt(values[large])
    features = (rows @ marks.T) @ root
    of = np.array(languages)
    target = np.stack([np.where(of == name, 1.0, -1.0) for name in names], 1)
    # Languages count alike, however many texts each has.
    weight = np.array([1 / (of == name).sum() for name in names])[[names.index(x) for x in languages]][:, None]
    solution = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (target * weight))
    return LanguageModel(names, (marks.T @ (root @ solution)).astype(np.float32))


def train(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on documents with a language, at most ``per_language`` of each.

    The bound keeps the training set on one machine however large the corpus
    is; rows without text or language are left out.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").collect()
    sample = docs.sparkSession.createDataFrame([(r.doc_id,) for r in ids], "doc_id long").distinct()
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit(rows.text.tolist(), rows.lang.tolist())
