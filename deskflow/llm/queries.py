"""The operators of this package applied to whole tables, with the settings used in production.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import (collocations, exact_copies, minhash, mixing, packing, quality, runs, secrets, simhash,
                          suffix_tree, token_files, vectors, warc)
from deskflow.llm.storage import shared_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cycle_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2, repeating over the ordered sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document for a mix of 1.5 times the corpus, none more than twice."""
    return mixing.mix_sources(_read(spark, folder, "documents"), cycle_weights, share=1.5, most=2)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints are within 2 bits."""
    return simhash.simhash_groups(_read(spark, folder, "documents"), shingle=3, max_bits=2)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("known", "random"))).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), length=2048, end_id=1)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of all documents in token shards written to shared storage."""
    files = token_files.write_token_files(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"),
                                          shared_folder(spark, "tokens"), end_id=1)
    return token_files.read_token_files(files)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.vector_groups(_read(spark, folder, "embeddings"), least=0.95)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return minhash.neighbour_likeness(_read(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive on shared storage has it."""
    return warc.archived_pages(_read(spark, folder, "pages"), shared_folder(spark, "archive"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = quality.quality_scores(docs.select("doc_id", "text"), labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learnt from six sevenths of them."""
    docs = _read(spark, folder, "documents")
    return suffix_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs, the run with most rounds, and digests of all runs and of the collapsed text."""
    found = runs.find_runs(docs)
    # Runs come by start and period, so of equally many rounds the first one stays.
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    top = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are the same text but for the kind and amount of white space."""
    return exact_copies.copy_groups(_read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two to four words per language that hold together most."""
    return collocations.collocations(_read(spark, folder, "documents"), least=30, top=2000)
