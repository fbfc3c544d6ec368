"""Packing documents into sequences of a fixed length, in order.

Each task joins the token ids of its documents, in the order it reads them,
into stretches and chooses where sequences end.  Ends at a document are free,
ends at a sentence cost little, ends inside a sentence cost more, and every
padding token costs one.  Dynamic programming finds the cheapest ends; the best
earlier end within reach is the head of a monotone queue, so a stretch takes
time in proportion to its sentences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import whole_text
from strata.llm.tokens import encoder, tokenizer_spec

#: Price of ending a sequence at a sentence or inside one, in padding tokens.
SENTENCE_CUT, HARD_CUT = 1.0, 8.0
#: Sequences' worth of tokens that are packed together.
STRETCH_WINDOWS = 100


def _merged(*ascending: np.ndarray) -> np.ndarray:
    """The distinct numbers of sorted arrays; a stable sort only merges them."""
    found = np.sort(np.concatenate(ascending), kind="stable")
    return found[np.append(True, found[1:] != found[:-1])]


def choose_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> list[int]:
    """Where sequences end, the last at the stretch's end.

    A sequence shorter than ``window`` is padded to it, except at a power of
    two; the last one is split into such lengths where that is cheaper.
    """
    total = int(doc_ends[-1])
    soft = _merged([0], doc_ends, sentence_ends)
    soft = soft[soft <= total]
    # A full sequence may follow every end.
    wide = np.flatnonzero(np.diff(soft) > window)
    gaps = [np.arange(soft[i], soft[i + 1], window)[1:] for i in wide]
    hard = np.concatenate([soft + window, *gaps])
    ends = _merged(soft, hard[hard < total])
    price = np.full(len(ends), HARD_CUT)
    price[np.searchsorted(ends, soft)] = SENTENCE_CUT
    price[np.searchsorted(ends, np.unique(np.concatenate(([0], doc_ends))))] = 0.0

    at = ends.tolist()
    found, back = [0.0], [0]  # what each end costs plus its place, and the end before it
    # The queue holds earlier ends, cheapest first; a new one costs more than the first.
    keys, index, head = [0.0], [0], 0
    cheapest, before, reach = 0.0, 0, window
    for j, (here, step) in enumerate(zip(at[1:-1], (price[1:-1] + window).tolist()), 1):
        if here > reach:
            while at[index[head]] < here - window:
                head += 1
            cheapest, before = keys[head], index[head]
            reach = at[before] + window
        key = cheapest + step
        found.append(key)
        back.append(before)
        while keys[-1] >= key:
            keys.pop()
            index.pop()
        keys.append(key)
        index.append(j)
    last = len(at) - 1
    first = int(np.searchsorted(ends, total - window))
    choice = [(found[i] - at[i] + min(window - (total - at[i]), HARD_CUT * ((total - at[i]).bit_count() - 1)), i) for i in range(first, last)]
    _, j = min(choice)
    rest = total - at[j]
    if window - rest > HARD_CUT * (rest.bit_count() - 1):
        tail = np.cumsum([1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]) + at[j]
    else:
        tail = np.array([total])
    cuts = tail.tolist()[::-1]
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece: where a run of a document's ids lies in the packed sequences.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``;
    ``ids`` are unsigned 32-bit little-endian numbers.  Every document (NULL
    text: empty) ends in ``end_id``.  Each of its ids lies in exactly one
    piece; a sequence's pieces follow each other from offset 0.  Sequences
    never mix tasks, so reading the input again gives the same sequences.
    """
    spec = tokenizer_spec(tokenizer)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec)
        stops = _sentence_ends(spec)
        sequence = TaskContext.get().partitionId() << 33
        names, held, size = [], [], 0

        def close() -> pd.DataFrame:
            nonlocal sequence
            ids, doc_ends = np.concatenate(held), np.cumsum([len(x) for x in held])
            cuts = np.array(choose_cuts(doc_ends, np.flatnonzero(stops[ids]) + 1, window))
            begins = np.unique(np.concatenate(([0], doc_ends[:-1], cuts[:-1])))
            ends = np.append(begins[1:], len(ids))
            doc, seq = np.searchsorted(doc_ends, begins, side="right"), np.searchsorted(cuts, begins, side="right")
            doc_begins, seq_begins = np.concatenate(([0], doc_ends[:-1])), np.concatenate(([0], cuts[:-1]))
            out = pd.DataFrame(
                {
                    "doc_id": pd.Series([names[i] for i in doc], dtype=object),
                    "start": begins - doc_begins[doc],
                    "length": ends - begins,
                    "doc_tokens": (doc_ends - doc_begins)[doc],
                    "sequence_id": sequence + seq,
                    "offset": begins - seq_begins[seq],
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)],
                }
            )
            sequence += len(cuts)
            return out

        for batch in batches:
            keys = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for name, ids in zip(keys, encode(batch["body"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                names.append(name)
                held.append(ids)
                size += len(ids)
                if size >= STRETCH_WINDOWS * window:
                    yield close()
                    names, held, size = [], [], 0
        if held:
            yield close()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(packed, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


_STOPS: dict[int, np.ndarray] = {}


def _sentence_ends(spec: str) -> np.ndarray:
    """The table of sentence-ending ids, made once per worker."""
    key = hash(spec)
    if key not in _STOPS:
        _STOPS[key] = encoder(spec).sentence_ends()
    return _STOPS[key]
