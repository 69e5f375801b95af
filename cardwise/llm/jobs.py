"""One job of ``(spark, folder)`` per corpus operator.

Each reads whole tables from ``<folder>/<name>.parquet``, applies the operator
and returns one row per document (or per neighbour), with digests in place of
long results so that runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import (
    bpe_counts,
    byte_bpe,
    chat,
    hard_negatives,
    language_model,
    mixing,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    token_store,
    vector_search,
    whitening,
)
from cardwise.llm.common import bound_batches, read_corpus
from cardwise.session import run_folder

TOKENIZERS = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"

# Setting that holds the secret key of pseudonyms. The default links values
# between runs but protects nobody: set a key of your own.
# Spark hides settings with "secret" in their name from its logs.
KEY_SETTING = "spark.cardwise.pseudonym.secret"
DEFAULT_KEY = "cardwise"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ[TOKENIZERS], name)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, DEFAULT_KEY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 to 150% of the corpus."""
    mixed = mixing.mix_sources(read_corpus(spark, folder))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
        F.col("mix_copies").alias("copies"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_corpus(spark, folder, "embeddings")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5, 256.0, "vec_id", "embedding")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality.judge(read_corpus(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    bound_batches(spark)
    ranks = tokenizer_file(RANKS_FILE)
    encoded = read_corpus(spark, folder).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    marked = simhash.near_duplicates(read_corpus(spark, folder))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern and the places of all of them."""
    bound_batches(spark)
    spans = secret_scan.secret_spans(F.col("text"), tokenizer_file(RANKS_FILE))
    found = read_corpus(spark, folder).select("doc_id", spans.alias("spans"))
    counts = [secret_scan.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(by_pattern), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    bound_batches(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = read_corpus(spark, folder).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), bpe_counts.token_count(F.col("text"), tokenizer_file(VOCABULARY_FILE)).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(read_corpus(spark, folder), pseudonym_key(spark))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(read_corpus(spark, folder), path, tokenizer_file(VOCABULARY_FILE))
    stored = token_store.read_tokens(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under word counts and under the context model.

    Four fifths of the documents, by a checksum of their id, train both.
    """
    docs = read_corpus(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(docs, held_out)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and report what their training texts hold.

    One row per conversation, read back from the formatted texts: its turns
    and the texts under the loss mask, as digests.
    """
    texts = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    id_type = texts.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["piece"] == 0:
                    if current:
                        rows.append(current.row())
                    current = _Digest(row["conv_id"])
                current.add(row["formatted"], row["loss"])
            yield pa.RecordBatch.from_pylist(rows, _DIGESTS)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], _DIGESTS)

    found = texts.select("conv_id", "piece", "formatted", "loss").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return found.withColumn("conv_id", F.col("conv_id").cast(id_type))


_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


class _Digest:
    """What the pieces of one conversation hold, added up one after another."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.formatted_chars += len(formatted)
        for role, parts in chat.read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{''.join(text for _, text in parts)}\n".encode())
        for text in chat.trained_texts(formatted, loss):
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conversation, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five nearest positives of every hundredth vector.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``. Negatives score
    from 80% to 100% of the positive.
    """
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0, 5, 5, 80, 256.0, "vec_id", "embedding", "label")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four strongest principal components, at unit variance."""
    whitened = whitening.whiten(read_corpus(spark, folder, "embeddings"), 4, 256.0, "vec_id", "embedding")
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
