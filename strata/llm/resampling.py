"""Drawing documents so that their words follow those of a target text.

Words and runs of words are hashed into buckets.  A bucket is worth the
logarithm of how much more common it is in the target than in the documents; a
document weighs as much as its features on average.  Random noise is added
to the weights, and the highest sums are drawn, which samples without repeats
in proportion to the exponentiated weights.

Text is counted by lines.  Line breaks separate words, so the features inside a
line don't depend on what surrounds it: each distinct line is read once and its
counts are multiplied by how often it occurs.  Runs of words that cross a line
break are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, whole_text
from strata.llm.places import numbered

#: ASCII letters, lower-cased, and digits stay, as do all other scripts' bytes.
_FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def line_features(line: list[bytes], lengths: range, buckets: int) -> list[int]:
    """Bucket of every run of words inside a line."""
    found = [crc32(w) % buckets for w in line] if 1 in lengths else []
    for n in lengths:
        if n > 1:
            found += [crc32(b" ".join(line[i : i + n])) % buckets for i in range(len(line) - n + 1)]
    return found


def crossing_features(lines: list[list[bytes]], lengths: range, buckets: int) -> list[int]:
    """Bucket of every run of words that crosses a line break."""
    found = []
    longest, before = lengths[-1], []  # the last words before the break
    for at, line in enumerate(lines):
        after, next_line = list(line[: longest - 1]), at + 1
        while len(after) < longest - 1 and next_line < len(lines):
            after += lines[next_line][: longest - 1 - len(after)]
            next_line += 1
        if line:
            for n in lengths:
                # A run is counted at the first break it crosses, so it starts in the line before it.
                starts = range(max(0, len(before) - n + 1), len(before))
                run = before + after
                found += [crc32(b" ".join(run[i : i + n])) % buckets for i in starts if i + n <= len(run)]
            before = list(line[-(longest - 1) :]) if longest > 1 else []
    return found


def feature_counts(texts: DataFrame, text_col: str = "text", *, lengths: range = range(1, 2), buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def tallies(found: Iterator[tuple[list[int], int]]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for features, times in found:
            if features:
                np.add.at(total, features, times)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "found": total[used]})

    def by_line(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from tallies((line_features(words(t), lengths, buckets), n) for b in batches for t, n in zip(b["line"], b["times"]))

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = (list(map(words, t.split("\n"))) for b in batches for t in b["body"])
        yield from tallies((crossing_features(lines, lengths, buckets), 1) for lines in split)

    bodies = texts.select(whole_text(text_col).alias("body"))
    lines = bodies.select(F.explode(F.split("body", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    found = lines.mapInPandas(by_line, "bucket long, found long")
    if lengths[-1] > 1:
        found = found.union(bodies.mapInPandas(across, "bucket long, found long"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, count in found.groupBy("bucket").agg(F.sum("found")).collect():  # one row a bucket at most
        total[bucket] = count
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target and in
    the source, each bucket counted once more than found."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(int).tolist()


def weigh_texts(docs: DataFrame, gains: list[int], *, id_col: str = "doc_id", text_col: str = "text", lengths: range = range(1, 2)) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document; the weight is its
    features' mean gain, rounded down, and 0 without features."""
    texts, buckets = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body")), len(gains)
    value = gains.__getitem__

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, known = [], {}  # a line that the batch repeats is read once
            for text in batch["body"]:
                n_words = n_features = gain = 0
                lines = text.split("\n")
                for line in lines:
                    if line not in known:
                        found = words(line)
                        features = line_features(found, lengths, buckets)
                        known[line] = len(found), len(features), sum(map(value, features))
                    a, b, c = known[line]
                    n_words, n_features, gain = n_words + a, n_features + b, gain + c
                if lengths[-1] > 1:
                    features = crossing_features(list(map(words, lines)), lengths, buckets)
                    n_features, gain = n_features + len(features), gain + sum(map(value, features))
                rows.append((n_words, n_features, gain // n_features if n_features else 0))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return texts.mapInPandas(weighed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by a document's id and the seed."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    max_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; ``rank`` counts them from 1, highest score first, ties by
    smaller id, and is NULL for the others.  Features are runs of up to
    ``max_run`` words.  NULL texts are empty.  Rows that repeat an id are
    documents of their own with equal noise; a row without an id comes first
    among ties.
    """
    lengths = range(1, max_run + 1)
    count = lambda texts, column: feature_counts(texts, column, lengths=lengths, buckets=buckets)
    gains = bucket_gains(count(docs, text_col), count(target, target_text))
    weighed = weigh_texts(docs, gains, id_col=id_col, text_col=text_col, lengths=lengths)
    scored = weighed.select("*", (F.col("weight") + noise("doc_id", seed)).alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    placed = numbered(scored, [F.col("score").desc(), "doc_id"], ("eligible",))
    drawn = F.col("eligible") & (F.col("place") < F.floor(percent * F.col("total") / 100))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents themselves, with all their columns; rows that repeat a
    drawn id are all kept."""
    drawn = stored(importance_draw(docs, target, id_col=id_col, **settings).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")), "drawn")
    return docs.join(drawn, docs[id_col].eqNullSafe(F.col("_drawn")), "left_semi")
