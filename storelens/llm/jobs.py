"""Jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.

Each takes the session and the folder and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (chat, decontamination, exact_dedup, language_model, licenses, near_copies, page_text, personal_data, pieces, quality, source_audit,
                           token_alignment, token_counts)
from storelens.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fixed quarter of the documents, never learned from: CRC-32 of the id, remainder 2."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from: (doc_id, label), without the held-out quarter."""
    return table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the documents."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with its place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality.score_quality(table(spark, folder, "documents"), quality_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to exactly its text."""
    model = tokenizer_path("piece_bpe_32k.model", tokenizers)
    encode, decode = pieces.encoder(spark, model), pieces.decoder(spark, model)
    text = pieces.text_or_empty("text")
    encoded = table(spark, folder, "documents").select("doc_id", text.alias("text"), encode(text).alias("piece_ids"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), (decode("piece_ids") == F.col("text")).alias("round_trip"), "piece_ids")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents")).drop("found")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return chat.chat_digests(chat.format_chats(conversations))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of its exact copies that stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.link_near_copies(table(spark, folder, "documents"), size=3, percent=90)


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    files = [tokenizer_path(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokens(table(spark, folder, "documents"), *files)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that tell each one."""
    return source_audit.audit_sources(table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
