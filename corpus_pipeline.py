"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns those
that go on; the last returns the places of all tokens in training sequences.
``run`` writes the result of every stage to shared storage and reads it again,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import mixing, packing, quality, secrets, simhash
from deskflow.llm.queries import cycle_weights
from deskflow.llm.storage import keep_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go; the rest stay as they are."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.quality_scores(docs.select(*COLUMNS), labels).where("score >= 0.3").select(*COLUMNS)


def _with_key(docs: DataFrame) -> DataFrame:
    """Documents with a key of their whole row, as ids may be missing or used twice."""
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly the same fingerprint one stays, the same one in every run.

    Documents without words are copies of one another.
    """
    keyed = _with_key(docs)
    groups = simhash.simhash_groups(keyed, shingle=3, max_bits=2, id_col="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials in texts are replaced by a mark; every document stays."""
    found = secrets.find_secrets(docs.select(*COLUMNS))
    clean = found.withColumn("text", secrets.masked(F.col("text"), F.concat("known", "random")))
    changed = F.size("known") + F.size("random") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated until sources have their target shares."""
    keyed = _with_key(docs)
    mix = mixing.mix_sources(keyed, cycle_weights, share=1.5, most=2, id_col="key").where("taken > 0")
    times = mix.groupBy(F.col("doc_id").alias("key")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return keyed.join(times, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=2048)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir))
    return docs
