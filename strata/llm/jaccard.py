"""Near-duplicates by the Jaccard similarity of their word shingles, exactly.

Sets are dealt to size bands.  Within a band, two similar sets differ in so few
shingles that, when shingles are dealt to one part more than that, some part is
the same in both.  Sets that share a part of a band therefore meet in a tile,
and no similar pair is missed.  Tiles hold bitmap signatures only, whose bit
counts bound the overlap of two sets from above.  Sets that may be similar by
that bound, directly or through others, then bring their sorted shingle arrays
to one more tile, where arrays are intersected; pairs that already form one
component are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, whole_text
from strata.llm.components import connected_components

#: Sets, and hashes in all of them, compared in one tile; a tile with more is split into pairs of parts.
TILE_SETS, TILE_SHINGLES = 10_000, 4_000_000
#: Largest size of each band relative to the one before.
BAND_GROWTH = 1.25


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z
    lower-cased; a shorter text is one run, a text without words has none."""
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "surrogatepass").lower().split()
    width = min(words, len(found))
    if not width:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    count = len(found) - width + 1
    run = each[:count]
    for k in range(1, width):
        run = _mixed(run) + each[k : k + count]
    return np.unique(_mixed(run + np.uint64(width)))


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each band's largest set size, and how many shingles a set of the band may
    differ in from a similar one that is no smaller."""
    largest = [1]
    while largest[-1] < 1 << 31:
        largest.append(max(largest[-1] + 1, int(largest[-1] * BAND_GROWTH)))
    sizes = np.array(largest)
    return sizes, sizes * (100 - percent) // percent


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """One key for each part of each band in which a similar set may lie.

    Sets of bands without room for a difference get none: such sets are
    similar only if they are equal."""
    sizes, differing = _bands(percent)
    sums = np.append(np.uint64(0), np.cumsum(_mixed(found), dtype=np.uint64))
    keys = []
    for band in range(np.searchsorted(sizes, -(-len(found) * percent // 100)), np.searchsorted(sizes, len(found)) + 1):
        parts = int(differing[band]) + 1
        if parts > 1:
            part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            place = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
            keys.append(_mixed(_mixed(sums[cuts[1:]] - sums[cuts[:-1]]) + place))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def bitmap(found: np.ndarray) -> np.ndarray:
    """One bit per place, telling whether an odd number of shingles fall on it.

    Two bitmaps differ in no more bits than their sets in shingles.  There are
    about as many places as shingles, a power of two."""
    places = 1 << max(9, len(found).bit_length())
    counts = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(bool), bitorder="little")


def _same_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of 64-bit numbers, the wider ones folded to the narrowest."""
    width = min(map(len, bitmaps))
    return np.array([np.bitwise_xor.reduce(b.reshape(-1, width), axis=0) for b in bitmaps]).view(np.uint64)


def link_sets(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the position of one set that stands for its component.

    Without ``sets``, all pairs that their bitmaps allow are linked.  With
    ``side``, only sets of different sides are compared."""
    order = np.argsort(sizes, kind="stable")
    sizes, odd, label = sizes[order], _same_width(bitmaps)[order], np.arange(len(sizes))
    side = np.arange(len(sizes)) if side is None else side[order]
    for i in range(len(sizes)):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        others = i + 1 + np.flatnonzero((label[i + 1 : last] != label[i]) & (side[i + 1 : last] != side[i]))
        total = sizes[i] + sizes[others]
        overlap = (total - np.bitwise_count(odd[others] ^ odd[i]).sum(axis=1, dtype=np.int64)) // 2
        near = others[100 * overlap >= percent * (total - overlap)]
        if sets is None:
            label[np.isin(label, label[near])] = label[i]
            continue
        for j in near:
            if label[j] != label[i]:
                common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
    found = np.empty(len(sizes), dtype=np.int64)
    found[order] = order[label]
    return found


def _tile_links(rows: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links ``a, b`` that join the similar sets of each tile.

    ``rows`` holds ``tile, node, n_shingles`` and ``value``: shingles if the
    links are to be ``exact``, else bitmaps."""
    rows = stored(rows, "tile-rows")
    hashes = F.sum("n_shingles") / (TILE_SHINGLES if exact else 64 * TILE_SHINGLES)
    loads = stored(rows.groupBy("tile").agg(F.greatest(hashes, F.count(F.lit(1)) / TILE_SETS).alias("load")), "tile-loads")
    cells = 1 + int(loads.agg(F.sum("load")).first()[0] or 0)
    dealt = rows.join(loads.select("tile", F.ceil("load").cast("int").alias("parts")), "tile")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int")).select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    small = F.col("parts") == 1
    placed = dealt.select(
        F.when(small, F.pmod(F.xxhash64("tile"), F.lit(cells))).otherwise(F.col("tile")).alias("cell"),
        small.alias("small"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "tile", "own", "node", "n_shingles", "value",
    )

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in rows.groupby("tile", sort=False):
            node, sizes = tile["node"].to_numpy(), tile["n_shingles"].to_numpy()
            sets = [np.asarray(s).view(np.uint64) for s in tile["value"]] if exact else None
            bitmaps = list(map(bitmap, sets)) if exact else [np.frombuffer(b, dtype=np.uint8) for b in tile["value"]]
            first = node[link_sets(sizes, bitmaps, percent, sets, tile["own"].to_numpy() if key[2] != key[3] else None)]
            found.append(pd.DataFrame({"a": first, "b": node})[first != node])
        return pd.concat(found)

    return placed.groupBy("cell", "small", "low", "high").applyInPandas(linked, "a long, b long")


def jaccard_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if their sets of shingles share at least
    ``percent`` of their union; a component is named by its smallest id.  A
    document without words is linked with nothing.  Rows that repeat an id are
    documents of their own, and rows without one name no component.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body")).withColumn("text_key", F.xxhash64("body"))

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, shingle_words) for t in batch.pop("body")]
            keys = [part_keys(s, percent).view(np.int64) for s in sets]
            bits = [bitmap(s).tobytes() if len(k) else b"" for s, k in zip(sets, keys)]
            yield batch.assign(n_shingles=[len(s) for s in sets], digest=[md5(s).digest() for s in sets], keys=keys, bits=bits)

    marked = texts.mapInPandas(marks, f"doc_id {id_type}, text_key long, n_shingles long, digest binary, keys array<long>, bits binary")
    marked = stored(marked.withColumn("node", F.monotonically_increasing_id()), "shingle-marks")
    sets = marked.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    sets = stored(sets, "shingle-sets")

    # Parts that no other set shares are dropped while they are still bare keys.
    # The joins with all documents are sort-merge joins at every size: their other
    # side grows with the documents, so it is never broadcast.
    parts = marked.join(sets.select("node").hint("merge"), "node", "left_semi").select("node", "n_shingles", F.explode("keys").alias("tile"))
    shared = stored(parts.groupBy("tile").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("tile"), "shared-parts")
    members = stored(parts.join(shared.hint("merge"), "tile"), "tile-members")
    # Parts shared by the very same sets would repeat the work of one tile.
    tiles = members.groupBy("tile").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("node")).alias("x"), F.sum(F.col("node").cast("decimal(38,0)")).alias("s"))
    tiles = stored(tiles.groupBy("sets", "x", "s").agg(F.min("tile").alias("tile")).select("tile"), "tiles")
    signed = members.join(tiles, "tile").join(marked.select("node", F.col("bits").alias("value")), "node")
    possible = stored(connected_components(_tile_links(signed, percent, exact=False)), "possible-groups")

    wanted = marked.join(possible, "node").select("node", "component", "text_key", F.col("doc_id").alias("own_id"))
    wanted = stored(wanted, "possible-texts")
    again = texts.join(wanted.hint("merge"), (texts["text_key"] == wanted["text_key"]) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    again = again.groupBy("component", "node").agg(F.first("body").alias("body"))

    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, shingle_words).view(np.int64) for t in batch["body"]]
            yield pd.DataFrame({"tile": batch["component"], "node": batch["node"], "n_shingles": [len(s) for s in sets], "value": sets})

    full = again.mapInPandas(arrays, "tile long, node long, n_shingles long, value array<long>")
    groups = connected_components(_tile_links(full, percent, exact=True))

    joined = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = stored(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-names")
    named = stored(joined.select("digest", "component").join(names, "component").select("digest", "component_id"), "named-sets")
    found = marked.join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
