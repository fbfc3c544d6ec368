"""Importance resampling against a plain version that never splits lines."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from strata.llm import places, resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None, longest: int, buckets: int) -> list[int]:
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [crc32(" ".join(found[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_ranks_equal_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(places, "RANGE_ROWS", 20)
    texts = [f"Line one, {i % 7}!\n\n a_b\nÉté {'ka lo ' * (i % 11)}\nthe END{i}\nx\ny\r\nz" for i in range(90)] + [None, "", "\n\n", "one", "?!", "w " * 30_000]
    rows = [(i // 2 * 2 if i > 80 else i, t) for i, t in enumerate(texts)] + [(None, texts[3])]
    aims = ["The end of ka lo", "été\nka lo ka", None]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"rank": F.lit(0), "place": F.lit("p"), "total": F.lit(1)})
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    settings = {"max_run": longest, "buckets": 50, "min_words": 9, "percent": 30}
    found = resampling.importance_draw(docs, target, **settings)

    source, aim = Counter(), Counter()
    for _, t in rows:
        source.update(features(t, longest, 50))
    for t in aims:
        aim.update(features(t, longest, 50))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (aim.total() + 50)))) for b in range(50)]
    want = []
    for i, t in rows:
        f = features(t, longest, 50)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([i, len(f), weight, score, None, len(features(t, 1, 50)) >= 9])
    able = sorted((w for w in want if w[5]), key=lambda w: (-w[3], w[0] is not None, w[0] or 0))
    for rank, w in enumerate(able[: 30 * len(able) // 100], 1):
        w[4] = rank
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r) for r in found.collect()) == order(tuple(w[:5]) for w in want)
    drawn = {w[0] for w in want if w[4]}
    assert Counter(r.doc_id for r in resampling.resample(docs, target, **settings).collect()) == Counter(i for i, _ in rows if i in drawn)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.importance_draw(none, none).collect() == []
    some = spark.createDataFrame([(1, "a " * 40)], "doc_id long, text string")
    assert resampling.importance_draw(some, none, percent=100).first()["rank"] == 1
