"""Personal data in texts: exact patterns, widened by a learned segment model.

E-mail addresses, IP addresses, payment cards and phone numbers that match
their patterns are always reported.  A semi-Markov conditional random field
then reads the number groups around them: it scores whole candidate spans by
what they look like (digits, separators, checksum, what stands beside them)
and chooses boundaries and kinds together by dynamic programming over spans of
bounded length.  Spans that it finds beside the exact ones are added, such as
a phone number written without its plus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import whole_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, kind

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A run of number groups that the segment model reads, and its groups.
_RUN = re.compile(r"[+(]*+[0-9]++(?:[ ().-]{1,3}+[0-9]++)*+")
_GROUP = re.compile(r"[0-9]+")
#: Most number groups in one candidate span.
LONGEST = 6


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans that match a kind's pattern and its check, by start, then kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_NAME:
            start -= 1
        host = _MAIL_HOST.match(text, at) if start < at else None
        if host:
            found.append((start, host.end(), 0))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def _span_features(text: str, start: int, end: int, groups: int) -> np.ndarray:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    digits = "".join(_GROUP.findall(span))
    n, between = len(digits), re.sub(r"[0-9]", "", span)
    dots = groups == 4 and between == "..." and all(len(p) <= 3 and int(p) <= 255 for p in span.split("."))
    return np.array(
        [
            1.0,
            dots,
            12 <= n <= 19 and luhn(digits),
            12 <= n <= 19,
            9 <= n <= 15,
            n < 9,
            span.startswith("+"),
            "(" in span and ")" in span,
            groups > 1 and set(between) <= set(" -"),
            groups == 1,
            start == 0 or text[start - 1].isspace(),
            end == len(text) or not text[end].isalnum(),
        ],
        dtype=float,
    )


N_FEATURES = 12
#: Kinds of the segment model: none, then the numeric kinds.
_LABELS = (-1, 1, 2, 3)


class SegmentModel:
    """Semi-Markov conditional random field over the groups of one run."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(_LABELS), N_FEATURES))
        self.follow = np.zeros((len(_LABELS), len(_LABELS)))

    @staticmethod
    def candidates(text: str, run: re.Match) -> tuple[int, list[tuple[int, int, int, int, np.ndarray]]]:
        """Number of groups, and spans as (first group, end group, start, end, features)."""
        groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, *run.span())]
        out = []
        for i in range(len(groups)):
            before = groups[i - 1][1] if i else run.start()
            start = groups[i][0]
            while start > before and text[start - 1] in "+(":
                start -= 1
            for j in range(i + 1, min(len(groups), i + LONGEST) + 1):
                out.append((i, j, start, groups[j - 1][1], _span_features(text, start, groups[j - 1][1], j - i)))
        return len(groups), out

    def _scores(self, span: tuple) -> np.ndarray:
        """Score of a span for each label it can have: none for single groups,
        a kind only for spans that pass the kind's own check."""
        _, address, card, _, phone_length, *_ = span[4]
        allowed = np.array([span[1] - span[0] == 1, address, card, phone_length], dtype=bool)
        return np.where(allowed, self.weights @ span[4], -np.inf)

    def decode(self, text: str, run: re.Match) -> list[Span]:
        """The best segmentation's spans that are personal data."""
        n, spans = self.candidates(text, run)
        best = np.full((n + 1, len(_LABELS)), -np.inf)
        best[0, 0], back = 0.0, {}
        for span in sorted(spans, key=lambda s: s[1]):
            ways = best[span[0]][:, None] + self.follow + self._scores(span)[None, :]
            for label, before in enumerate(ways.argmax(axis=0)):
                if ways[before, label] > best[span[1], label]:
                    best[span[1], label] = ways[before, label]
                    back[span[1], label] = (span, int(before))
        out, at, label = [], n, int(best[n].argmax())
        while at:
            span, before = back[at, label]
            if label:
                out.append((span[2], span[3], _LABELS[label]))
            at, label = span[0], before
        return out[::-1]

    def learn(self, text: str, run: re.Match, truth: set[Span], rate: float) -> None:
        """One gradient step on the likelihood of the run's true segmentation."""
        n, spans = self.candidates(text, run)
        scores = {s[:2]: self._scores(s) for s in spans}
        ahead, behind = np.full((n + 1, len(_LABELS)), -np.inf), np.full((n + 1, len(_LABELS)), -np.inf)
        ahead[0, 0], behind[n] = 0.0, 0.0
        for i, j, *_ in sorted(spans, key=lambda s: s[1]):
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.follow, axis=0) + scores[i, j])
        for i, j, *_ in sorted(spans, key=lambda s: -s[0]):
            behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follow + (scores[i, j] + behind[j])[None, :], axis=1))
        total, gain, turns, at, last = np.logaddexp.reduce(ahead[n]), np.zeros_like(self.weights), np.zeros_like(self.follow), 0, 0
        for i, j, start, end, x in sorted(spans, key=lambda s: (s[0], -s[1])):
            chance = np.exp(ahead[i][:, None] + self.follow + (scores[i, j] + behind[j])[None, :] - total)
            gain -= chance.sum(axis=0)[:, None] * x[None, :]
            turns -= chance
            label = next((k for k, kind in enumerate(_LABELS) if (start, end, kind) in truth), 0 if j == i + 1 else -1)
            if i == at and label >= 0:
                gain[label] += x
                turns[last, label] += 1
                at, last = j, label
        self.weights += rate * (gain - 0.01 * self.weights)
        self.follow += rate * (turns - 0.01 * self.follow)


def fit_segments(texts: list[str], epochs: int = 4, rate: float = 0.1) -> SegmentModel:
    """Fit the segment model to the exact spans of some texts."""
    model = SegmentModel()
    runs = [(t, r, {s for s in exact_spans(t) if s[2]}) for t in texts for r in _RUN.finditer(t) if len(r[0]) < 200]
    for _ in range(epochs):
        for text, run, truth in runs:
            model.learn(text, run, truth, rate)
    return model


def all_spans(text: str, base: list[Span], model: SegmentModel) -> list[Span]:
    """The exact spans and those that the segment model finds apart from them."""
    added = []
    for run in _RUN.finditer(text):
        for start, end, kind in model.decode(text, run):
            if all(end <= s or e <= start for s, e, _ in base):
                added.append((start, end, kind))
    return sorted([*base, *added], key=lambda s: (s[0], s[2], s[1]))


def learn_segments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 2_000) -> SegmentModel:
    """Fit on the digit runs of about ``sample_rows`` documents, with some text around each."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))
    share = min(1.0, sample_rows / max(1, texts.count()))
    picked = texts.where(F.pmod(F.xxhash64(F.lit("pii"), "doc_id"), F.lit(1 << 30)) < int((1 << 30) * share))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [t[max(0, m.start() - 2) : m.end() + 2] for t in batch["body"] for m in _RUN.finditer(t) if len(m[0]) < 200]
            yield pd.DataFrame({"near": pd.Series(near, dtype=object)})

    return fit_segments(sorted(r.near for r in picked.mapInPandas(around, "near string").distinct().limit(4 * sample_rows).collect()))


def find_personal_data(docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` of every whole text; NULL reads as empty.

    Both are arrays of ``kind, start, end`` in code points, end exclusive,
    ordered by start, then kind; ``base`` holds the exact matches, ``spans``
    these and what the segment model adds.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))
    named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in spans]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [exact_spans(t) for t in batch["body"]]
            every = [all_spans(t, b, model) for t, b in zip(batch["body"], base)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": list(map(named, base)), "spans": list(map(named, every))})

    span = "array<struct<kind:string,start:int,end:int>>"
    return texts.mapInPandas(found, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, base {span}, spans {span}")
