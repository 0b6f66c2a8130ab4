"""Token counts of whole texts, without keeping the tokens.

Texts are cut where a tokenizer of this kind always cuts: before a single space between
two other characters. The pieces repeat across texts, so each worker encodes a piece once,
in batches of even byte size, and remembers only its length.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.slices import even_batches

#: White space that a cut at every space would tear apart: runs, and white space at either end.
UNSAFE_SPACE = re.compile(r"\s\s|^\s|\s$")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
CACHED_PIECES = 500_000


@lru_cache(maxsize=1)
def _tokenizer(name: str):
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    return Tokenizer.from_file(SparkFiles.get(name))


class PieceLengths(dict):
    """Token counts by piece. Pieces inside a text carry their leading space."""

    def __init__(self, encode_batch):
        super().__init__()
        self.encode_batch = encode_batch

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = list(pieces)
        for piece, tokens in zip(new, self.encode_batch(new, add_special_tokens=False)):
            self[piece] = len(tokens)


def safe_pieces(text: str) -> list[str]:
    """Cut a text at safe places; every piece but the first stands without its leading space."""
    return SAFE_CUT.split(text) if UNSAFE_SPACE.search(text) else text.split(" ")


def count_batch(texts: list[str], first: PieceLengths, inner: PieceLengths) -> list[int]:
    """Token counts of some texts; the two caches hold pieces at the start of a text and after a space."""
    cut = [safe_pieces(t) for t in texts]
    first.learn({p[0] for p in cut})
    inner.learn({x for p in cut for x in p[1:]})
    return [first[p[0]] + sum(map(inner.__getitem__, p[1:])) for p in cut]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, readable where
    the job starts; Spark sends it to the workers. No begin or end tokens are added and
    nothing is cut off; special strings inside a text count as that library counts them by
    default. Null and empty texts have no tokens. Repeated rows are each counted.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]

    def count(batches):
        encode = _tokenizer(name).encode_batch
        first = PieceLengths(encode)
        inner = PieceLengths(lambda pieces, **how: encode([" " + p for p in pieces], **how))
        for batch in even_batches(batches):
            counts = count_batch(batch.column(2).to_pylist(), first, inner)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
