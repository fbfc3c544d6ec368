"""Hash trees against a plain recursive version, over several subtrees, ties,
NULLs and an empty table."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle, places


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Root, and the siblings of each leaf from the leaf up, by hand."""
    proofs, level, home = ["" for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for i, at in enumerate(home):
            run = at // fanout * fanout
            proofs[i] += "".join(h for k, h in enumerate(level[run : run + fanout], run) if k != at)
        level = [sha("".join(level[k : k + fanout])) for k in range(0, len(level), fanout)]
        home = [at // fanout for at in home]
    return level[0], proofs


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i * 7 % 1000 if i % 9 else None, lang, f"é{i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("fanout, sizes", [(2, {None: 1, "b": 2, "a": 37, "é": 300}), (3, {"x": 28, None: 3, "": 9}), (2, {"only": 1}), (16, {"a": 17, "b": 1})])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, sizes):
    monkeypatch.setattr(places, "RANGE_ROWS", 50)
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, "id long, lang string, body string").withColumns({"tree": F.lit(1), "root": F.lit("old")})
    leaves = docs.withColumn("leaf", merkle.record_digest("id", "lang", "body"))
    found = merkle.merkle_proofs(leaves, leaf="leaf", group="lang", order="id", fanout=fanout)
    again = merkle.refold(F.col("leaf"), F.col("path"))
    got = sorted(map(tuple, found.select("leaf", "subroot", "root", merkle.siblings_digest(F.col("path")), again).collect()))

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(written, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order], fanout)
    want = [
        (leaf, trees[g][0], root, sha(proof + top), root)
        for g, top in zip(order, tops)
        for (*_, leaf), proof in zip(sorted(groups[g]), trees[g][1])
    ]
    assert got == sorted(want)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.range(40).select("id", F.lit("a").alias("lang")).withColumn("leaf", merkle.record_digest("id"))
    found = merkle.merkle_proofs(docs, leaf="leaf", group="lang", order="id")
    changed = merkle.refold(merkle.record_digest(F.col("id") + 1), F.col("path"))
    assert found.where(changed == F.col("root")).count() == 0


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.merkle_proofs(empty, leaf="leaf", group="lang", order="id").collect() == []
