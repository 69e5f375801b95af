"""The corpus pipeline: from raw documents to token ids for training.

Quality rules drop poor texts, near duplicates are reduced to one document
each, personal data becomes pseudonyms, sources are mixed to their target
weights, and the result is encoded. Every stage takes ``(spark, docs,
folder)``, works on all that its predecessor kept and returns a DataFrame;
``run`` stores each stage's result as Parquet in the shared checkpoint folder,
so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import byte_bpe, jobs, mixing, pseudonyms, quality, simhash
from cardwise.llm.common import BATCH_BYTES, bound_batches, read_corpus, store


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.filter(quality.judgement(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with pseudonyms; ``n_chars`` follows the new text."""
    hidden = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    # The operator replaces columns named mix_...; those of the documents step aside.
    names = [f"own_{c}" if c.lower().startswith("mix_") else c for c in docs.columns]
    return mixing.emit_copies(mixing.mix_sources(docs.toDF(*names))).select(*names).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    # A worker holds a batch as texts, as ids and as decoded bytes at once.
    bound_batches(spark, BATCH_BYTES // 4)
    ranks = jobs.tokenizer_file(jobs.RANKS_FILE)
    encoded = docs.select("doc_id", "source", "text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    same = byte_bpe.decode(F.col("ids"), ranks) == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
