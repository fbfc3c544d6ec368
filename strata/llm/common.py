"""Text patterns, scratch tables and id hashing shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_session, fresh_dir

#: White space that separates words, and its complement, as regex classes.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return ensure_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs start from the written rows, so a lost executor costs no
    recomputation, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of words in a text; NULL has none.

    Each word with the white space around it becomes one letter, so the length
    of what remains is the count; a text of white space alone has no letter.
    """
    letters = F.regexp_replace(whole_text(text), f"{SPACE}*+{NON_SPACE}++{SPACE}*+", "x")
    return F.length(F.regexp_replace(letters, f"{SPACE}++", "")).cast("long")


def first_of_each(rows: DataFrame, keys: list[str], id_col: str, text_col: str, columns: list[str]) -> DataFrame:
    """Exactly one row for each value of ``keys``: the one with the smallest id, or
    any if none has an id.  Of rows equal in id, a hash of the text decides."""
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col))
    first = F.min_by(F.struct(*columns), order).alias("_row")
    return rows.groupBy(*keys).agg(first).select("_row.*")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
