"""Token ids on disk, each document readable alone.

A store is a folder with two Parquet tables.  ``dictionary`` holds one
zstandard dictionary and its SHA-256.  ``blocks`` holds rows of about a
megabyte: the documents' ids, where each one's frame starts in ``frames``, its
number of tokens, and the hash of the dictionary that reads it.  Each frame is
one document, compressed alone; the shared dictionary makes up for its
shortness.  Blocks follow each other in ascending id order, and Parquet's
statistics on ``first_id`` and ``last_id`` lead a lookup to its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import whole_text
from strata.llm.tokens import encoder, tokenizer_spec

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
#: Documents, and bytes of each, that the dictionary is trained on.
SAMPLE_DOCS, SAMPLE_BYTES = 2_000, 1 << 14


def _serialised(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; samples too few to train on serve as one themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_tokens(
    docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = 0
) -> None:
    """Encode every whole text (NULL: empty), append ``end_id`` and write the store.

    Rows are ranged by id, so blocks and the ids in them ascend; rows that
    repeat an id are stored side by side, rows without one come first.
    """
    import json

    spark, spec = docs.sparkSession, tokenizer_spec(tokenizer)
    vocabulary = json.loads(spec)["model"]["vocab"]
    width = 2 if max(len(vocabulary), end_id + 1) <= 1 << 16 else 4
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("body"))

    every = max(1, texts.count() // SAMPLE_DOCS)
    picked = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(2 * SAMPLE_DOCS)

    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [_serialised(ids, width)[:SAMPLE_BYTES] for ids in encoder(spec)(batch["body"])]})

    raw = train_dictionary(sorted(bytes(r.ids) for r in picked.mapInPandas(samples, "ids binary").collect()))
    name = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(name, raw, width)], "dictionary string, content binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(raw)
        shared.precompute_compress(level=3)  # else each document would load the dictionary anew
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pd.DataFrame:
            ids, counts, frames = zip(*held)
            offsets = np.cumsum([0, *map(len, frames)])[:-1]
            known = [i for i in ids if i is not None]
            return pd.DataFrame(
                {
                    "part": [part], "block": [block], "first_id": [known[0] if known else None], "last_id": [known[-1] if known else None],
                    "doc_ids": [list(ids)], "offsets": [offsets.tolist()], "counts": [list(counts)], "n_tokens": [sum(counts)],
                    "frames": [b"".join(frames)], "dictionary": [name],
                }
            )

        for batch in batches:
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, coded in zip(ids, encoder(spec)(batch["body"])):
                coded = np.append(coded, np.uint32(end_id))
                held.append((doc_id, len(coded), squeeze(_serialised(coded, width))))
                size += len(held[-1][2])
                if size >= BLOCK_BYTES:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part int, block int, first_id {kind}, last_id {kind}, doc_ids array<{kind}>, offsets array<long>, "
        "counts array<long>, n_tokens long, frames binary, dictionary string"
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, schema).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, doc_id=None) -> DataFrame:
    """``doc_id, start, ids`` of every stored document, or of one.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit little-endian numbers.  Looking up one document reads the blocks
    that can hold it and opens no other document's frame.
    """
    book = spark.read.parquet(f"{path}/dictionary").first()
    name, raw, width = book["dictionary"], bytes(book["content"]), book["id_bytes"]
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", within.alias("within")).join(parts.select("part", before.alias("before")), "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    kind = blocks.schema["first_id"].dataType.simpleString()

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw)).decompress
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary != name:
                    raise ValueError(f"block was written with dictionary {row.dictionary}, not {name}")
                ends = [*row.offsets[1:], len(row.frames)]
                firsts = row.start + np.cumsum([0, *row.counts])[:-1]
                wanted = [i for i, d in enumerate(row.doc_ids) if doc_id is None or d == doc_id]
                ids = [np.frombuffer(expand(row.frames[int(row.offsets[i]) : int(ends[i])]), dtype=f"<u{width}").astype("<u4").tobytes() for i in wanted]
                yield pd.DataFrame({"doc_id": pd.Series([row.doc_ids[i] for i in wanted], dtype=object), "start": firsts[wanted], "ids": ids})

    return blocks.join(starts, ["part", "block"]).mapInPandas(documents, f"doc_id {kind}, start long, ids binary")
