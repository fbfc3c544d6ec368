"""Passages that repeat: every run of ``window`` words that occurs elsewhere.

A suffix tree over all texts, cut off at ``window`` words, has one node at
that depth for each distinct run of words; a node with two leaves or more is a
repeat.  Most runs occur once, so a first pass over hashes of the runs leaves
out those that cannot repeat.  The tree is then built over the remaining runs
alone, from their words, so runs whose hashes collide never count as equal.

The tree is split into parts by word prefixes.  A run belongs to the part of
the ``PREFIX_WORDS`` words in it whose hash is lowest: equal runs choose the
same ones, and neighbouring runs mostly do, so they travel as one stretch of
text and not as ``window`` copies of each word.  Documents are dealt to units;
a unit sends each part what it has, each stretch once.  A passage that a third
of all documents share thus reaches a part once per unit, not once per
document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import whole_text

#: Documents of one unit, and units whose hashes fit one part.
UNIT_DOCS, UNITS_PER_PART = 2_000, 4
#: Words of the prefix that names a part of the tree, and by how many bits its parts are finer than those of the hashes.
PREFIX_WORDS, TREE_BITS = 3, 2
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses no bit


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def path_hashes(single: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive words, given each word's."""
    runs = max(0, len(single) - length + 1)
    path = np.zeros(runs, dtype=np.uint64)
    for i in range(length):
        path *= _STEP
        path += single[i : i + runs]
    return _mixed(path)


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def repeats_within(stretches: list[list[bytes]], times: list[np.ndarray], window: int) -> list[list[list[tuple[int, int]]]]:
    """For each stretch of text, first and last word (exclusive) of its repeats.

    The suffixes of all stretches, cut off at ``window`` words, are sorted by
    their words; equal neighbours are the leaves of one node.  ``times`` says
    how often each stretch occurs.
    """
    suffixes, leaves = [], []
    for texts, counts in zip(stretches, times):
        suffixes.append([])
        for text, count in zip(texts, counts.tolist()):
            at = [0]
            for word in text.split(b" "):
                at.append(at[-1] + len(word) + 1)
            runs = [text[a : b - 1] for a, b in zip(at, at[window:])]
            suffixes[-1].append(runs)
            leaves += runs if count == 1 else runs * 2
    leaves.sort()
    repeated = {a for a, b in zip(leaves, leaves[1:]) if a == b}

    def joined(runs: list[bytes]) -> list[tuple[int, int]]:
        found: list[tuple[int, int]] = []
        for i, run in enumerate(runs):
            if run in repeated:
                begin = found.pop()[0] if found and found[-1][1] >= i else i
                found.append((begin, i + window))
        return found

    return [[joined(runs) for runs in texts] for texts in suffixes]


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    run_hashes: Callable[[np.ndarray, int], np.ndarray] = path_hashes,
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    A word goes if it lies in a run of ``window`` words that also starts
    anywhere else, in this document or another; runs are judged on the texts
    as given.  The words that stay are joined by single spaces.  NULL and
    short texts lose nothing; repeated rows count as repeats of each other.
    ``run_hashes`` only decides which runs are compared word by word.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))
    units = max(1, -(-docs.count() // UNIT_DOCS))
    part_bits = max(0, (units // UNITS_PER_PART).bit_length())
    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "body"), F.lit(units)).alias("unit"), "doc_id", "body")

    def split(text: str) -> list[bytes]:
        return text.encode("utf-8", "surrogatepass").split()

    def runs_of(rows: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """A unit's words with texts in order, their hashes, where runs start and the runs' hashes."""
        import xxhash

        words, ends = [], []
        for text in sorted(rows["body"]):
            words += split(text)
            ends.append(len(words))
        single = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        last = np.repeat(ends, np.diff(ends, prepend=0)) - window
        starts = np.flatnonzero(np.arange(len(words)) <= last)
        return words, single, starts, run_hashes(single, window)[starts]

    def part_starts(nodes: np.ndarray) -> np.ndarray:
        if not part_bits:
            return np.array([0, len(nodes)])
        edges = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)
        return np.concatenate(([0], np.searchsorted(nodes, edges), [len(nodes)]))

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        nodes = np.unique(runs_of(rows)[3])
        at = part_starts(nodes)
        full = np.flatnonzero(np.diff(at))
        return pd.DataFrame({"unit": key[0], "part": full, "nodes": [nodes[at[p] : at[p + 1]].tobytes() for p in full]})

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sent = [np.frombuffer(n, dtype=np.uint64) for n in rows["nodes"]]
        every = np.sort(np.concatenate(sent))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        bits = [np.packbits(np.isin(n, shared, assume_unique=True)).tobytes() for n in sent]
        return pd.DataFrame({"unit": rows["unit"], "part": key[0], "shared": bits})

    def plant(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Stretches of runs that may repeat, for the part of the tree they belong to."""
        words, single, starts, paths = runs_of(rows)
        nodes, place, count = np.unique(paths, return_inverse=True, return_counts=True)
        maybe, at = count > 1, part_starts(nodes)
        for part, bits in zip(answers["part"], answers["shared"]):
            a, b = at[part], at[part + 1]
            maybe[a:b] |= np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a).astype(bool)
        starts = starts[maybe[place]]
        head = min(PREFIX_WORDS, window)
        prefix = lowest_of(path_hashes(single, head), window - head + 1)[starts]
        first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (prefix != np.roll(prefix, 1)))
        begins, ends = starts[first], starts[np.append(first[1:], len(starts))[: len(first)] - 1] + window
        parts = (_mixed(prefix[first]) >> np.uint64(64 - part_bits - TREE_BITS)).astype(np.int64)
        found = []
        for part in np.unique(parts):
            own = np.flatnonzero(parts == part)
            stretches = [b" ".join(words[a:b]) for a, b in zip(begins[own].tolist(), ends[own].tolist())]
            number = {s: i for i, s in enumerate(dict.fromkeys(stretches))}
            places = np.array([begins[own], [number[s] for s in stretches]], dtype="<i4")
            found.append((key[0], part, b"\n".join(number), places.tobytes()))
        return pd.DataFrame(found, columns=["unit", "part", "stretches", "places"])

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One part of the tree; back go first and last word of each repeat."""
        stretches = [s.split(b"\n") for s in rows["stretches"]]
        places = [np.frombuffer(p, dtype="<i4").reshape(2, -1) for p in rows["places"]]
        repeats = repeats_within(stretches, [np.bincount(n) for _, n in places], window)
        found = [[(at + a, at + b) for at, n in p.T.tolist() for a, b in r[n]] for p, r in zip(places, repeats)]
        return pd.DataFrame({"unit": rows["unit"], "repeats": [np.array(f, dtype="<i4").tobytes() for f in found]})

    def cut(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[sorted(range(len(rows)), key=rows["body"].tolist().__getitem__)]
        words = [split(t) for t in rows["body"]]
        ends = np.cumsum([len(w) for w in words])
        repeats = np.frombuffer(b"".join(found["repeats"]), dtype="<i4").reshape(-1, 2)
        edges = np.zeros(ends[-1] + 1 if len(ends) else 1, dtype=np.int64)
        np.add.at(edges, repeats[:, 0], 1)
        np.add.at(edges, repeats[:, 1], -1)
        gone = np.split(np.cumsum(edges[:-1]) > 0, ends[:-1])
        kept = [b" ".join([x for x, g in zip(w, m.tolist()) if not g] if m.any() else w) for w, m in zip(words, gone)]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].array,
                "n_words": [len(w) for w in words],
                "n_removed": [int(m.sum()) for m in gone],
                "kept_text": [k.decode("utf-8", "surrogatepass") for k in kept],
            }
        )

    groups = dealt.groupBy("unit")
    sent = groups.applyInPandas(send, "unit long, part long, nodes binary")
    answers = sent.groupBy("part").applyInPandas(answer, "unit long, part long, shared binary")
    planted = groups.cogroup(answers.groupBy("unit")).applyInPandas(plant, "unit long, part long, stretches binary, places binary")
    repeats = planted.groupBy("part").applyInPandas(grow, "unit long, repeats binary")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return groups.cogroup(repeats.groupBy("unit")).applyInPandas(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
