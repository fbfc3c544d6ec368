"""Exact duplicates: equal texts after white space is normalised.

Documents are grouped by a 128-bit hash of their text together with the text
itself, so texts whose hashes collide never share a group.  The grouping
combines copies on the map side: a text that a third of all documents repeat
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import SPACE, first_of_each, unused_name, whole_text


def normalised(text: str | Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(whole_text(text), f"{SPACE}++", " ")


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row per document: the copy that stays, the group's size and whether it is this one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  NULL texts
    count as empty.  The smallest id of a group stays.  Rows that repeat an id
    are one document and share its verdict; a row without an id stays only if
    no copy of it has one.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("body"))
    keyed = texts.withColumn("content_hash", content_hash(F.col("body")))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    groups = (
        keyed.groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", digest, "keep_id", "group_size")
    )
    return (
        keyed.select("doc_id", "content_hash", digest)
        .join(groups, ["content_hash", "digest"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, the one with the
    smallest id.  Rows are told apart by their text, so repeated or missing ids
    neither save a copy nor drop another text."""
    body, key = normalised(text_col), unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.struct(md5_bytes(body), F.unhex(F.sha2(body, 256))))
    return first_of_each(keyed, [key], id_col, text_col, docs.columns)
