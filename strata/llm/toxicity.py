"""Toxicity by a weighted grammar of clauses.

Words are read by small transducers: insults and threats carry weights learned
from labelled documents, and short lists name targets, negations and verbs of
reporting.  Composed, they walk through each clause that holds an insult or a
threat: an insult weighs more beside a target, less once it is negated or
reported, and a threat counts only towards a target.  A document's score is a
logistic function of its clauses' weights, fitted on the same labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import whole_text
from strata.llm.sampling import per_label_sample

# Function words of English, German, French and Spanish that change what a clause says.
TARGETS = frozenset("you your he she they him her them du dich ihr euch er sie tu toi vous il elle eux tú ti usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never isn aren don doesn nicht kein keine nie niemals pas jamais aucun nunca jamás tampoco".split())
REPORTS = frozenset("said says wrote called claims quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó".split())
THREATS = frozenset("kill hurt destroy shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir".split())

TARGET_GAIN, NEGATED, REPORTED = 1.25, 0.6, 0.7
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")
#: Lengths of word beginnings that are learned beside whole words.
STEMS = (4, 5, 6)


def forms(word: str) -> list[str]:
    """The word and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicGrammar:
    """Weights of insulting words and word beginnings, and the scale of scores."""

    insults: dict[str, float]
    scale: tuple[float, ...] = (1.0, 0.0, -2.0)
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def weight(self, word: str) -> float:
        if word not in self._known:
            if len(self._known) > 500_000:
                self._known.clear()
            own = max((self.insults.get(f, 0.0) for f in forms(word)), default=0.0)
            self._known[word] = own or (2.0 if word in THREATS else 0.0)
        return self._known[word]

    def clause(self, words: list[str]) -> float:
        """Weight of one clause: the composed transducers' output."""
        factor, total, threat, target = 1.0, 0.0, 0.0, False
        for word in words:
            if word in NEGATIONS:
                factor *= NEGATED
            elif word in REPORTS:
                factor *= REPORTED
            elif word in TARGETS:
                target = True
            elif word in THREATS:
                threat += factor * self.weight(word)
            else:
                total += factor * self.weight(word)
        return (total + threat) * TARGET_GAIN if target else total

    def raw(self, text: str) -> float:
        text = text.lower()
        if not any(map(self.weight, set(_WORD.findall(text)))):
            return 0.0
        return sum(self.clause(_WORD.findall(c)) for c in _CLAUSE_END.split(text))

    def score(self, text: str) -> float:
        """How likely the label is 1, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.scale, evidence(self.raw(text), len(text))), -30, 30))))


def evidence(raw: float, length: int) -> tuple[float, float, float]:
    """What a score rests on: long texts hold more chance matches."""
    return float(np.log1p(raw)), float(np.log1p(length)) if raw else 0.0, 1.0


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows_per_label: int = 5_000
) -> ToxicGrammar:
    """Learn insults from about ``rows_per_label`` whole documents of each label.

    A form counts as insulting if it occurs in at least four toxic documents
    and one in a hundred of them, and ten times as often there as in clean
    ones.  Equal texts count once, else the chance words of a copied document
    would look like insults.
    """
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    sample = per_label_sample(marks, "toxic", "doc_id", rows_per_label)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body")).join(F.broadcast(sample), "doc_id")
    rows = rows.groupBy("body").agg(F.max("toxic").alias("toxic"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["body"]):
                count[toxic].update({f for w in set(_WORD.findall(text.lower())) for f in forms(w)})
                count[toxic][""] += 1
        yield pd.DataFrame([(f, count[1][f], count[0][f]) for f in count[0].keys() | count[1].keys()], columns=["form", "toxic", "clean"])

    totals = rows.mapInPandas(counted, "form string, toxic long, clean long").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = {r.form: (r.toxic, r.clean) for r in totals.where("form = '' OR (toxic >= 4 AND toxic > clean)").collect()}
    toxic_docs, clean_docs = found.pop("", (0, 0))
    odds = {f: np.log((t + 0.5) / (toxic_docs + 1) * (clean_docs + 1) / (c + 0.5)) for f, (t, c) in found.items() if 100 * t >= toxic_docs}
    grammar = ToxicGrammar({f: float(w) for f, w in odds.items() if w >= np.log(10)})

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "raw": [grammar.raw(t) for t in batch["body"]], "length": batch["body"].str.len()})

    seen = rows.mapInPandas(weighed, "toxic int, raw double, length long").collect()
    if len({r.toxic for r in seen}) == 2:
        grammar.scale = _logistic(np.array([evidence(r.raw, r.length) for r in seen]), np.array([r.toxic for r in seen]))
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly penalised logistic fit; the last column is constant."""
    weights, penalty = np.zeros(x.shape[1]), np.array([1.0] * (x.shape[1] - 1) + [0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every whole text; NULL reads as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [grammar.score(t) for t in batch["body"]]})

    return texts.mapInPandas(scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
