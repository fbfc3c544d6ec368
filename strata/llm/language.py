"""Language identification by character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted character
n-grams.  It learns row by row with follow-the-regularised-leader, whose
elastic-net penalty keeps most weights at zero; a temperature fitted on rows
set aside makes its probabilities honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import whole_text
from strata.llm.sampling import per_label_sample

FEATURES = 1 << 15
_NO_LETTER = re.compile(r"[\W\d_]+")
_GRAM = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the letters of a whole text, and how often each occurs."""
    letters = _NO_LETTER.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # signs like a half are neither letters nor digits
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashed, grams = np.zeros(len(codes), np.uint32), []
    for n, factor in enumerate(_GRAM):
        hashed = hashed[: len(codes) - n] * np.uint32(31) + codes[n:] * factor
        grams.append((hashed ^ (hashed >> np.uint32(15))) * factor >> np.uint32(17))
    counts = np.bincount(np.concatenate(grams), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    #: Texts that score less are in none of the languages.
    least_score: float = 0.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[found]
        return x / (np.linalg.norm(x) or 1.0)

    def logits(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.features(found, counts) @ self.weights[found] + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 without a letter."""
        found, counts = gram_counts(text)
        if not len(found) or not self.languages:
            return "und", 0.0
        p = _softmax(self.logits(found, counts) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 0.5, l1: float = 0.01, l2: float = 0.1) -> LanguageModel:
    """Fit on ``(language, grams, counts)``; every fifth row sets the temperature and the least score."""
    names = sorted({r[0] for r in rows})
    seen = np.zeros(FEATURES)
    for _, found, _ in rows:
        seen[found] += 1
    model = LanguageModel(names, np.log((1 + len(rows)) / (1 + seen)) + 1, np.zeros((FEATURES, len(names))), np.zeros(len(names)))
    if len(names) < 2:
        return model
    order = np.random.default_rng(5).permutation(len(rows))
    aside, learn = order[::5], np.delete(order, np.s_[::5])
    pull, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in learn:
            name, found, counts = rows[i]
            x, z, n = model.features(found, counts), pull[found], square[found]
            w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
            error = _softmax(x @ w + model.bias)
            error[names.index(name)] -= 1
            slope = np.outer(x, error)
            pull[found] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / rate * w
            square[found] = n + slope**2
            model.bias -= 0.01 * error
    model.weights = np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(square)) / rate + l2))
    scores = np.array([model.logits(*rows[i][1:]) for i in aside])
    truth = np.array([names.index(rows[i][0]) for i in aside])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    # Half way from a blind guess to the lowest score of the rows set aside, so that all of those stay.
    lowest = _softmax(scores / model.temperature).max(axis=1).min()
    model.least_score = float(lowest + 1 / len(names)) / 2
    return model


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 1_000) -> LanguageModel:
    """Fit on about ``rows_per_language`` whole texts of each language; rows
    without a language or a letter teach nothing."""
    known = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [gram_counts(t) for t in batch["body"]]
            yield pd.DataFrame({"lang": batch["lang"], "grams": [g.astype("<i4").tobytes() for g, _ in grams], "counts": [c.astype("<i4").tobytes() for _, c in grams]})

    sample = per_label_sample(known, "lang", "doc_id", rows_per_language).mapInPandas(counted, "lang string, grams binary, counts binary")
    rows = sorted((r.lang, bytes(r.grams), bytes(r.counts)) for r in sample.collect())
    return fit([(lang, np.frombuffer(g, "<i4"), np.frombuffer(c, "<i4")) for lang, g, c in rows if g])


def language_of(model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for each whole text."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(whole_text(text_col))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; ``und`` with score 0 for
    texts that are NULL or have no letter."""
    found = docs.select(F.col(id_col).alias("doc_id"), language_of(model, text_col).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose language cannot be told: those without a
    letter and those below the model's least score.  A model that knows no
    language rejects only the former."""

    @F.pandas_udf("boolean")
    def told(texts: pd.Series) -> pd.Series:
        if not model.languages:
            return pd.Series([bool(_NO_LETTER.sub("", t)) for t in texts], dtype=bool)
        found = [model.predict(t) for t in texts]
        return pd.Series([lang != "und" and score >= model.least_score for lang, score in found], dtype=bool)

    return docs.where(told(whole_text(text_col)))
