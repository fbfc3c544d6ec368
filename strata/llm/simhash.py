"""Near-duplicates by SimHash fingerprints.

A fingerprint has 64 bits, each decided by the majority of a document's
shingle hashes.  Two fingerprints with at most ``max_bits`` differing bits
agree on at least one of ``max_bits`` + 1 bands of bits, so every fingerprint
is dealt to one cell per band.  Inside a cell a hierarchical index finds the
close pairs: fingerprints are sorted by Gray rank, neighbours that share their
leading bits form a group, and whole groups are pruned once the bits they
share already differ in too many places.  Only links that join components
leave a cell, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, unused_name, whole_text
from strata.llm.components import connected_components

#: Rows of one index cell; a band value with more is split into pairs of parts.
CELL_ROWS = 50_000
#: Bits by which the groups of the index grow from level to level.
LEVEL_BITS = 5
#: Pairs held in memory at once while groups are compared.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 if it has no word."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones, count = np.zeros(64, dtype=np.int64), len(first)
    for at in range(0, count, 65_536):
        part = slice(at, at + 65_536)
        hashes = np.array([digest(body[s:e], 42) for s, e in zip(first[part], last[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) of every whole text; NULL is empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["body"]]})

    return texts.mapInPandas(hashed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of ``a[i]`` and ``b[i]``; labels stay flat."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _turned(codes: np.ndarray, bits: int) -> np.ndarray:
    """Codes rotated left, so that another band of bits leads."""
    return codes if bits % 64 == 0 else (codes << np.uint64(bits % 64)) | (codes >> np.uint64(64 - bits % 64))


def link_within(codes: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """For distinct ``codes``, the position of each one's component.

    Two codes are linked if their leading ``shared_bits`` are equal and at
    most ``max_bits`` of all bits differ.
    """
    order = np.argsort(_gray_rank(codes), kind="stable")
    codes, label = codes[order], np.arange(len(codes))
    top = codes >> np.uint64(64 - shared_bits)

    # Neighbours in several Gray orders join most of a dense cluster at once.
    for turn in range(0, 64, 8):
        by = np.lexsort((_gray_rank(_turned(codes, turn)), top))
        a, b = by[:-1], by[1:]
        near = (top[a] == top[b]) & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)
        label = _merge(label, a[near], b[near])

    depths = [*range(shared_bits, 64, LEVEL_BITS), 64]
    levels = []  # per depth: first row of each group, and one past the last
    for depth in depths:
        lead = codes >> np.uint64(64 - depth)
        first = np.flatnonzero(np.concatenate(([True], lead[1:] != lead[:-1])))
        levels.append((first, np.append(first[1:], len(codes)), lead[first]))
    roots = np.arange(len(levels[0][0]))
    todo = [(0, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        first, last, _ = levels[level]
        # A pair of groups that already form one component has nothing to add.
        low, high = np.minimum.reduceat(label, first), np.maximum.reduceat(label, first)
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_], b[open_]
        if not len(a):
            continue
        child = levels[level + 1]
        a0, b0 = np.searchsorted(child[0], first[a]), np.searchsorted(child[0], first[b])
        na, nb = np.searchsorted(child[0], last[a]) - a0, np.searchsorted(child[0], last[b]) - b0
        size = na * nb
        if len(a) > 1 and size.sum() > PAIRS_AT_ONCE:
            half = max(1, min(len(a) - 1, int(np.searchsorted(np.cumsum(size), size.sum() // 2))))
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        pair = np.repeat(np.arange(len(a)), size)
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        x, y = a0[pair] + k // nb[pair], b0[pair] + k % nb[pair]
        keep = (x <= y) & (np.bitwise_count(child[2][x] ^ child[2][y]) <= max_bits)
        x, y = x[keep], y[keep]
        if level + 2 == len(levels):
            label = _merge(label, child[0][x], child[0][y])
        else:
            todo.append((level + 1, x, y))
    found = np.empty(len(codes), dtype=np.int64)
    found[order] = order[label]
    return found


def _bands(max_bits: int) -> list[tuple[int, int]]:
    """First bit (from the top) and width of each of ``max_bits`` + 1 bands."""
    cuts = np.linspace(0, 64, max_bits + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(cuts, cuts[1:])]


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values with at
    most ``max_bits`` differing bits."""
    bands = _bands(max_bits)
    cells = max(1, -(-codes.count() // CELL_ROWS))
    value = [F.shiftrightunsigned("fingerprint", 64 - start - width).bitwiseAND(F.lit((1 << width) - 1)) for start, width in bands]
    dealt = codes.select("fingerprint", F.posexplode(F.array(*value)).alias("band", "value"))
    crowded = (
        dealt.groupBy("band", "value").count().where(F.col("count") > CELL_ROWS).select("band", "value", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    placed = (
        dealt.join(crowded, ["band", "value"], "left")
        .select("fingerprint", "band", "value", "parts", part.alias("part"), other.alias("other"))
        .select(
            "fingerprint",
            "band",
            F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("value"), F.lit(cells))).otherwise(-1 - F.col("value")).alias("cell"),
            F.least("part", "other").alias("part"),
            F.greatest("part", "other").alias("other"),
        )
    )

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start, width = bands[key[0]]
        own = rows["fingerprint"].to_numpy()
        root = own[link_within(_turned(own.view(np.uint64), start), width, max_bits)]
        return pd.DataFrame({"a": root, "b": own})[root != own]

    return placed.groupBy("band", "cell", "part", "other").applyInPandas(linked, "a long, b long")


def _named_components(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, component, component_id`` for every fingerprint."""
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(near_links(codes.select("fingerprint"), max_bits))
    joined = codes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.select("fingerprint", "component").join(named, "component")


def simhash_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints are equal or linked, directly or through
    others, form a component, named by its smallest id.  Texts without a word
    have fingerprint 0.  Rows without an id get their component like others.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    return marked.join(_named_components(marked, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with exactly one row per component, the one with its smallest id.
    Rows are told apart by their fingerprint, so ids may repeat or be missing."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    mark, row = unused_name(docs, "code"), unused_name(docs, "row")
    coded = stored(docs.withColumns({mark: code(whole_text(text_col)), row: F.monotonically_increasing_id()}), "fingerprinted")
    # Rows are compared by a few numbers.  Those that go are few as a rule, and leaving
    # out a short list of rows does not need the texts shuffled.
    slim = coded.select(F.col(id_col).alias("doc_id"), F.col(mark).alias("fingerprint"), F.col(row).alias("at"), F.xxhash64(text_col).alias("text_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "at")
    first = slim.join(_named_components(slim, max_bits), "fingerprint").groupBy("component").agg(F.min_by("at", order).alias("at"))
    gone = slim.select("at").join(first, "at", "left_anti").withColumnRenamed("at", row)
    return coded.join(stored(gone, "rows-that-go"), row, "left_anti").select(*docs.columns)
