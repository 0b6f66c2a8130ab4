"""Document quality scores from a regularised quadratic discriminant.

Each text becomes a short vector of statistics (length, word length, shares of kinds of
characters, repeats), put on a log scale. Each class is a normal distribution whose
covariance is shrunk towards the common one. A score compares the two log densities,
Mahalanobis distances taken with Cholesky factors that are computed once per fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.slices import by_slices, even_batches
from storelens.session import checkpoint_root

FEATURES = ["length", "word_length", "upper", "digit", "comma", "stop", "symbol", "doubled", "line", "bar", "echo"]
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "comma": np.isin(_BYTES, list(b",;:")),
    "stop": np.isin(_BYTES, list(b".?")),
    "symbol": (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~np.isin(_BYTES, list(b".,;:?|")),
    "line": _BYTES == 10,
    "bar": _BYTES == 124,
}
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from one pass over the UTF-8 bytes of the whole column."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    starts, size = offsets[:-1], np.diff(offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(size))
        if filled := (size > 0).any():
            total[size > 0] = np.add.reduceat(flags, starts[size > 0], dtype=np.int64)
        return total if filled else total

    space = _SPACE[data]
    word_starts = ~space
    word_starts[1:] &= space[:-1]
    word_starts[starts[size > 0]] = ~space[starts[size > 0]]
    words = per_text(word_starts)
    # A word that looks like the one before it: same length, first byte and last byte.
    word_ends = ~space
    word_ends[:-1] &= space[1:]
    word_ends[(starts + size)[size > 0] - 1] = ~space[(starts + size)[size > 0] - 1]
    at, last = np.flatnonzero(word_starts), np.flatnonzero(word_ends)
    same, first = np.zeros(len(data), bool), np.searchsorted(at, starts[size > 0])
    same[at[1:]] = ((last - at)[1:] == (last - at)[:-1]) & (data[at[1:]] == data[at[:-1]]) & (data[last[1:]] == data[last[:-1]])
    same[at[first[first < len(at)]]] = False  # the first word of a text has no word before it
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & ~_LETTER[data[1:]] & ~space[1:]
    doubled[starts[size > 0]] = False
    columns = {kind: np.log((per_text(flags[data]) + 0.5) / (words + 5)) for kind, flags in _KINDS.items()}
    columns |= {"length": np.log1p(size), "word_length": np.log((size + 1) / (words + 1)),
                "echo": np.log((per_text(same) + 0.5) / (words + 5)), "doubled": np.log((per_text(doubled) + 0.5) / (words + 5))}
    return np.column_stack([columns[f] for f in FEATURES])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of the whole text, as an array in the order of ``FEATURES``."""

    def measure(batches):
        for batch in even_batches(batches):
            values = pa.array(statistics(batch.column(1)).ravel(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(FEATURES), values)],
                ["doc_id", "stats"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of class 0 and class 1."""

    means: np.ndarray
    factors: np.ndarray
    log_weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.log_weights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.3) -> Discriminant:
    """Fit on all rows of (stats, label). Only counts, sums and sums of products reach the driver.

    A class without rows takes the common mean and covariance, so that scores then follow
    the share of labels alone; without any labels every score is one half.
    """
    n = len(FEATURES)
    value = [F.col("stats")[i] for i in range(n)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in value]).alias("s"),
        F.array(*[F.sum(value[i] * value[j]) for i in range(n) for j in range(n)]).alias("p")).collect()
    count, total, product = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for row in sums:
        count[row.label], total[row.label], product[row.label] = row.n, row.s, np.reshape(row.p, (n, n))

    def moments(c, s, p):
        mean = s / max(c, 1)
        return mean, p / max(c, 1) - np.outer(mean, mean)

    common_mean, common = moments(count.sum(), total.sum(axis=0), product.sum(axis=0))
    common += np.eye(n) * (1e-3 + 1e-3 * np.trace(common) / n)
    means, factors, weights = [], [], []
    for k in (0, 1):
        mean, own = moments(count[k], total[k], product[k]) if count[k] else (common_mean, common)
        # The fewer rows a class has, the more its covariance leans on the common one.
        lean = shrinkage + (1 - shrinkage) * n / (n + count[k])
        lower = np.linalg.cholesky((1 - lean) * own + lean * common)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def score(stats: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score (0 to 1) of each row of :func:`text_statistics`."""

    def rate(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(rate, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """Score every document with a discriminant learned from ``labels`` (doc_id, label 0 or 1).

    Columns: doc_id, score and predicted (1 from ``threshold`` on). The score depends on the
    text alone. Null texts count as empty and are scored like any other; labels that are null,
    neither 0 nor 1, or of unknown documents are ignored; repeated rows each get their score.
    """
    checkpoint_root(docs.sparkSession)
    stats = text_statistics(docs, id_col, text_col).checkpoint()
    model = fit(stats.join(labels.select(F.col("doc_id"), F.col("label")), "doc_id"))
    return score(stats, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              threshold: float = 0.7) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns, in one more pass over the texts.

    See :func:`score_quality` for odd rows.
    """
    stats = text_statistics(docs, id_col, text_col)
    model = fit(stats.join(labels.select(F.col("doc_id"), F.col("label")), "doc_id"))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(model.scores(statistics(part))), texts, pa.float64())

    return docs.where(rate(F.coalesce(F.col(text_col), F.lit(""))) >= threshold)
