"""Exact duplicates of whole texts, found by merging runs of digests in a tree.

Each document joins one of ``runs`` runs by a hash of its id. A run holds one row per
distinct text: its digest, smallest id and number of copies. In every round ``fan_in``
neighbouring runs merge into one, until a single run is left. A text that a third of all
documents share is therefore one row per run before it ever meets itself, and the way
back down the tree hands its smallest id to the copies run by run.

Two texts count as equal when their SHA-256 digests, their lengths and a second,
independent hash all agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

#: Every run of blanks, tabs and line breaks that is not already one space.
UNEVEN_SPACE = r"[\t-\r ]{2,}|[\t-\r]"
TEXT_KEY = ["text_sha256", "n_bytes", "check_hash"]


def even_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One thin row per document: its id and the digest, length and second hash of its text."""
    return docs.select(F.col(id_col).alias("doc_id"), even_spaces(F.col(text_col)).alias("even")).select(
        "doc_id", F.sha2("even", 256).alias("text_sha256"), F.octet_length("even").alias("n_bytes"),
        F.xxhash64("even").alias("check_hash"))


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge each ``fan_in`` neighbouring runs, keeping the smallest id and the sum of copies per text."""
    return (digests.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *TEXT_KEY)
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = 256,
                fan_in: int = 16) -> DataFrame:
    """One row per document: the copy that stays, the number of copies and the text's digest.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. Null texts count as empty, and
    all empty texts are copies of one another. A null id never stays while a copy has an id.
    Rows that repeat an id and its text are each listed, with the same ``kept``. An empty
    table gives an empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    leaves = (text_digests(docs, id_col, text_col)
              .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs))).checkpoint())
    first = leaves.groupBy("run", *TEXT_KEY).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    merged, left = first, runs
    while left > 1:
        merged, left = merge_runs(merged, fan_in), -(-left // fan_in)
    # Down the tree: a text has at most one row per run here, however many copies there are.
    answers = first.select("run", *TEXT_KEY).join(merged.drop("run"), TEXT_KEY)
    return leaves.join(answers, ["run", *TEXT_KEY]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the smallest id stays; of rows that repeat both id and text, one.
    """
    kept = find_copies(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256")).distinct()
    digest = F.sha2(even_spaces(F.col(text_col)), 256)
    rows = docs.withColumn("_sha256", digest).join(
        kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_sha256") == F.col("_kept_sha256")), "left_semi")
    one = Window.partitionBy(id_col, "_sha256").orderBy(F.lit(0))
    return rows.withColumn("_copy", F.row_number().over(one)).where("_copy = 1").select(*docs.columns)
