"""Landed CSV files: fingerprints, record counts, manifests and raw scans.

Files are read by executors, never by the driver: ``binaryFile`` gives each
file's bytes for hashing (one file per row, so a single file must stay below
the 2 GiB row limit), and the CSV reader parses records with quoted line
breaks, binding columns by position.  Per-file results are aggregates keyed
by the file's path from ``_metadata``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of landed files (RFC 4180): doubled quotes inside quoted
# fields, line breaks allowed inside quotes.  NUL as the NULL marker keeps a
# quoted empty field ('') apart from an unquoted one (NULL).
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _name_of(path_col: F.Column) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def _plain(path_col: F.Column) -> F.Column:
    """A path without scheme, in the one spelling that both readers share."""
    return F.regexp_replace(path_col, r"^\w+:/+", "/")


def list_files(spark: SparkSession, landing_dir: str, pattern: str = "*") -> DataFrame:
    """``path, filename, file_size_bytes`` of the files in a landing folder
    (metadata only; no content is read)."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(landing_dir)
        .select("path", "length")
    )
    return df.select("path", _name_of(F.col("path")).alias("filename"), F.col("length").alias("file_size_bytes"))


def file_fingerprint(spark: SparkSession, landing_dir: str, pattern: str = "*") -> DataFrame:
    """SHA-256 (lower-case hex) and byte length of every file in a folder."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(landing_dir)
    return df.select(
        _name_of(F.col("path")).alias("filename"),
        F.sha2(F.col("content"), 256).alias("file_hash"),
        F.col("length").alias("file_size_bytes"),
    )


def snapshot_fingerprint(files: DataFrame, group_col: str | None = None) -> DataFrame:
    """Deterministic 16-character id of a set of files: the SHA-256 of the
    sorted, comma-joined ``filename:file_hash`` strings (a NULL hash gives
    ``filename:``; repeated rows count once)."""
    entry = F.concat(F.col("filename"), F.lit(":"), F.coalesce(F.col("file_hash"), F.lit("")))
    keys = [group_col] if group_col else []
    agg = files.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_set(entry)), ",").alias("_text"))
    return agg.select(*keys, F.substring(F.sha2(F.col("_text"), 256), 1, 16).alias("fingerprint"))


def read_records(
    spark: SparkSession, paths: list[str] | str, schema: T.StructType, line_sep: str = "\n"
) -> DataFrame:
    """Parse landed CSV records (header skipped, columns by position) and flag
    records with the wrong field count.

    ``line_sep`` ends a record.  Setting it keeps line breaks inside quoted
    fields exactly as written (``\r\n`` stays ``\r\n``); without it the
    parser would normalise them.

    Returns the schema's columns plus ``_path`` and ``_malformed``.  Parsing
    is permissive so one bad file does not fail the others; callers decide
    per file from ``_malformed``.  Spark refuses a query that reads only the
    malformed flag from a raw scan, so such counts either keep a data column
    or run over the persisted records."""
    full = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("enforceSchema", "true")
        .option("lineSep", line_sep)
        .schema(full)
        .csv(paths)
    )
    return df.select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("_path"),
        F.col("_corrupt").isNotNull().alias("_malformed"),
    )


def csv_record_count(
    spark: SparkSession, landing_dir: str, pattern: str = "*.csv", line_sep: str = "\n"
) -> DataFrame:
    """``path, filename, records``: data records per file (a quoted line break
    does not start a record; the header is not counted; a header-only file
    gives 0).  ``landing_dir`` may hold wildcards; files are told apart by path."""
    files = list_files(spark, landing_dir, pattern)
    one = T.StructType([T.StructField("_c0", T.StringType())])
    records = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("lineSep", line_sep)
        .schema(one)
        .option("pathGlobFilter", pattern)
        .csv(landing_dir)
        .select(F.col("_metadata.file_path").alias("path"))
        .groupBy(_plain(F.col("path")).alias("_p"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return files.join(records, _plain(F.col("path")) == F.col("_p"), "left").select(
        "path", "filename", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def snapshot_manifest(spark: SparkSession, landing_dir: str, prefixes: list[str]) -> DataFrame:
    """Describe a landed snapshot: name, hash, size and record count of each
    contracted file (``<prefix>*.csv``), with the snapshot fingerprint of the
    set.  Other files are ignored."""
    contracted = "|".join(prefixes)
    pattern = rf"^({contracted}).*\.csv$"
    prints = file_fingerprint(spark, landing_dir, "*.csv").where(F.col("filename").rlike(pattern))
    counts = csv_record_count(spark, landing_dir, "*.csv").drop("path")
    described = prints.join(counts, "filename", "left").select(
        "filename",
        "file_hash",
        "file_size_bytes",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("row_count"),
    )
    fp = snapshot_fingerprint(described)
    return described.join(F.broadcast(fp), how="inner", on=F.lit(True)).select(
        F.col("fingerprint").alias("snapshot_id"), "filename", "file_hash", "file_size_bytes", "row_count"
    )
