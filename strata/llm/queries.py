"""Ready-to-run jobs over a folder of text tables, each with its settings.

Every job is ``job(spark, folder) -> DataFrame``; the folder holds
``documents``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, jaccard, language, merkle, mixing, packing, pii, resampling, simhash, substring, token_store, toxicity, vectors
from strata.llm.common import read_table
from strata.session import fresh_dir

SIMHASH = {"shingle_words": 4, "max_bits": 4}
MIX = {"weights": (5, 2, 1), "max_repeats": 3}


def _id_slice(parts: int) -> Column:
    """The part, out of ``parts``, that a document's id falls in."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = mixing.mixture(read_table(spark, folder, "documents"), **MIX)
    mix = F.col(plan.columns[-1])
    return plan.select("doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"), (mix["size"] * F.size(mix["shards"])).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), _id_slice(3) == 1
    grammar = toxicity.learn_toxicity(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    scores = toxicity.score_toxicity(docs, grammar)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the token store, read back from it."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, end_id=0)
    stored = token_store.read_tokens(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the known ones."""
    docs, held_out = read_table(spark, folder, "documents"), _id_slice(4) == 2
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind and where the spans lie."""
    docs = read_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.learn_segments(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences, one row per piece."""
    return pack(read_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of the packed sequences with a checksum in place of their ids."""
    pieces = packing.pack_documents(docs, window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.simhash_duplicates(read_table(spark, folder, "documents"), **SIMHASH)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat."""
    found = substring.remove_repeats(read_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's hash, its proof against the dataset's root hash, and whether
    it still leads there after every seventh document was changed."""
    docs = read_table(spark, folder, "documents")
    changed = (_id_slice(7) == 0).cast("long")
    digest = lambda n_chars: merkle.record_digest("doc_id", "source", "lang", n_chars, "text")
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), digest(F.col("n_chars") + changed).alias("found"))
    proofs = merkle.merkle_proofs(leaves, leaf="leaf", group="lang", order="doc_id")
    proofs = proofs.withColumn("folded_root", merkle.refold(F.col("found"), F.col("path")))
    proof = merkle.siblings_digest(F.col("path")).alias("proof_sha256")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.importance_draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shingle_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share nine tenths of their three-word shingles."""
    return jaccard.jaccard_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
