"""Shingle similarity against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jaccard


def made_up_texts(n: int) -> list[str | None]:
    """Texts of many sizes with edited copies, whose similarities lie around the limit."""
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(90))
    texts: list[str | None] = []
    while len(texts) < n:
        base = [word() for _ in range(int(10 ** rng.uniform(0.3, 2.8)))]
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.02, 0.04, 0.06]))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n "]).join(copy).replace("a", rng.choice("aA")))
    return [*texts, None, "", " \t", "", "one", "One", "one two", "é " * 40_000, "É " * 40_000]


def components(sets: list[set], ids: list, percent: int) -> list:
    group = list(range(len(sets)))
    near = lambda a, b: 100 * len(a & b) >= percent * len(a | b) > 0
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and near(a, sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    return [first[g] for g in group]


@pytest.mark.parametrize("words, percent, sets, hashes", [(3, 90, 10_000, 4_000_000), (3, 90, 5, 600), (5, 80, 10_000, 4_000_000), (2, 60, 3, 3_000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, words, percent, sets, hashes):
    monkeypatch.setattr(jaccard, "TILE_SETS", sets)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", hashes)
    texts = made_up_texts(300)
    ids = [None if i % 50 == 9 else i for i in range(len(texts))]
    split = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumns({"node": F.lit("n"), "digest": F.lit(1)})
    found = jaccard.jaccard_duplicates(docs.repartition(3), shingle_words=words, percent=percent).collect()
    want = [(i, len(s), c) for i, s, c in zip(ids, sets, components(sets, ids, percent))]
    assert len({c for *_, c in want}) < len(want) - 60  # the texts do hold similar pairs
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_similar_sets_share_a_part():
    rng, similar = np.random.default_rng(5), 0
    for _ in range(2_000):
        size = int(rng.integers(20, 400))
        every = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        gone = int(size * rng.uniform(0, 0.06)) + 1
        left, right = np.unique(every[gone:]), np.unique(every[: -gone // 2])
        common = len(np.intersect1d(left, right))
        if 100 * common >= 90 * (len(left) + len(right) - common):
            similar += 1
            assert np.isin(jaccard.part_keys(left, 90), jaccard.part_keys(right, 90)).any()
    assert similar > 500


def test_no_documents(spark):
    assert jaccard.jaccard_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
