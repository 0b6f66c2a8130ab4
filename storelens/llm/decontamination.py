"""Benchmark passages inside documents, found by item-sized windows.

1. Every benchmark item names a few of its five-word shingles as anchors: so many that a
   window without any of them cannot be similar enough.
2. Where a document holds an anchor, the windows that line up with the item are cut out of
   it. Documents are read once.
3. The weighted share of common shingles decides for each such window; a shingle weighs as
   much as it has letters. No other filter comes before, so passages whose edges were cut off
   are found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

SHINGLE = 5
#: Anchors that one scan looks up; a larger benchmark takes several scans.
ANCHORS_PER_SCAN = 200_000


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation; null and blank texts are one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles_of(words: Column) -> Column:
    """The distinct five-word shingles as (weight, hash, rare) structs; fewer words are one shingle.

    ``rare`` is the longest word of the shingle, as long words are seldom ones.
    """
    def shingle(i):
        part = F.slice(words, i, SHINGLE)
        longest = F.array_max(F.transform(part, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
        return F.struct(F.length(F.array_join(part, "")).alias("weight"), F.xxhash64(part).alias("hash"), longest.alias("rare"))

    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))), shingle))


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of that bit over the hashes of all words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def with_bit(fingerprint, bit):
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, bit).cast("int") * 2 - 1)
        return fingerprint.bitwiseOR(F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def total(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + s["weight"])


def describe_items(benchmark: DataFrame, similarity: float) -> DataFrame:
    """item_id, words, shingles, fingerprint and anchors of every item that has words.

    The anchors, heaviest first, weigh more than an item may lack at this similarity.
    """
    rows = (benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).where(F.array_join("item_words", "") != "")
            .withColumn("item_shingles", shingles_of(F.col("item_words"))).withColumn("item_print", simhash(F.col("item_words"))))
    ordered = F.reverse(F.array_sort("item_shingles"))
    spare = (1 - similarity) * total(F.col("item_shingles"))
    return rows.withColumn("anchors", F.transform(F.filter(
        ordered, lambda s, i: total(F.slice(ordered, 1, i)) <= spare), lambda s: s.dropFields("weight")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item whose passage it holds.

    Columns: doc_id, item_id, first_word (place of the passage), n_words, distance (bits between
    the fingerprints) and similarity. Items are any (item_id, text); null and blank ones match
    nothing, and items of fewer than five words only match documents of the same words. Null
    and empty documents hold nothing; rows that repeat an id count together.
    """
    checkpoint_root(docs.sparkSession)
    items = describe_items(benchmark, similarity).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    named = items.select(F.explode("anchors").alias("a")).select("a.*").distinct().limit(ANCHORS_PER_SCAN + 1).collect()
    anchors, rare = [r.hash for r in named], sorted({r.rare for r in named})
    if len(anchors) > ANCHORS_PER_SCAN:
        halves = [benchmark.where(F.pmod(F.xxhash64("item_id", "text", F.lit(benchmark.count())), F.lit(2)) == k) for k in (0, 1)]
        return find_leaks(docs, halves[0], id_col, text_col, similarity).unionByName(find_leaks(docs, halves[1], id_col, text_col, similarity))
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0

    # Most documents hold none of the anchors' longest words and go no further.
    rows = (docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
            .where(F.exists("words", lambda w: w.isin(rare) if rare else F.lit(False))))
    rare_at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare) if rare else F.lit(False), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(rare_at, lambda i: F.sequence(F.greatest(i + 2 - SHINGLE, F.lit(1)), i + 1))))
    places = F.filter(starts, lambda i: F.xxhash64(F.slice("words", i, SHINGLE)).isin(anchors) if anchors else F.lit(False))
    # Only the words around an anchor travel on, at most an item's length to either side.
    near = (rows.select("doc_id", "words", F.explode(places).alias("place"))
            .select("doc_id", "place", F.xxhash64(F.slice("words", F.col("place"), SHINGLE)).alias("anchor"),
                    F.greatest(F.col("place") - longest, F.lit(1)).alias("from_word"), "words")
            .withColumn("words", F.slice("words", F.col("from_word"), F.lit(2 * longest + SHINGLE))))
    aligned = items.select("item", F.size("item_words").alias("n_words"), F.explode("anchors.hash").alias("anchor"), "item_words").select(
        "item", "n_words", "anchor", F.explode(F.filter(F.sequence(F.lit(1), F.col("n_words")), lambda i: F.xxhash64(
            F.slice("item_words", i, SHINGLE)) == F.col("anchor"))).alias("offset"))
    windows = (near.join(aligned, "anchor").withColumn("first_word", F.greatest(F.col("place") - F.col("offset") + 1, F.lit(1)))
               .withColumn("window", F.slice("words", F.col("first_word") - F.col("from_word") + 1, F.col("n_words")))
               .select("doc_id", "item", "first_word", "n_words", "window").distinct())
    # One scan's items are as bounded as its anchors, so every task can hold them.
    pairs = windows.join(F.broadcast(items.select("item", "item_id", "item_print", "item_shingles")), "item")
    # Aggregates keep each step's result, so no expression is worked out again for the next.
    weighed = pairs.withColumn("s", F.explode(F.array(F.struct(shingles_of(F.col("window")).alias("own"), F.col("item_shingles").alias("item")))))
    common = total(F.array_intersect("s.own", "s.item"))
    candidates = weighed.withColumn("w", F.explode(F.array(F.struct(common.alias("common"), total(F.col("s.own")).alias("own"), total(F.col("s.item")).alias("item")))))
    share = F.col("w.common") / (F.col("w.own") + F.col("w.item") - F.col("w.common"))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "first_word", "n_words")
    distance = F.bit_count(simhash(F.col("window")).bitwiseXOR(F.col("item_print")))
    return (candidates.select("doc_id", "item_id", "first_word", "n_words", "window", "item_print", share.alias("similarity"))
            .where(F.col("similarity") >= similarity).withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
            .select("doc_id", "item_id", "first_word", "n_words", distance.alias("distance"), "similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_col, text_col, similarity).select(F.col("doc_id").alias("_leaking_id")).distinct()
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col("_leaking_id")), "left_anti")
