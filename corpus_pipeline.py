"""From raw documents to training data: quality, copies, near copies, benchmark passages, piece ids.

Every stage takes the session, the documents that the stage before kept, and the folder with
the other tables. ``run`` writes each stage as Parquet, so a lost executor or a restart never
repeats finished stages' work within one run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import decontamination, exact_dedup, jobs, near_copies, pieces, quality
from storelens.session import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    return quality.keep_good(docs, jobs.quality_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most five-word shingles."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``piece_ids`` and whether they decode to it as ``round_trip``."""
    model = jobs.tokenizer_path("piece_bpe_32k.model")
    encode, decode = pieces.encoder(spark, model), pieces.decoder(spark, model)
    text = pieces.text_or_empty("text")
    return docs.withColumn("piece_ids", encode(text)).withColumn("round_trip", decode("piece_ids") == text)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
