"""Groups of texts that share most of their word shingles: an exact Jaccard join.

In any fixed order of all shingles, two sets that are similar enough share a shingle among the
first few of each (their prefixes). With rare shingles first, prefixes hardly meet by chance.
A pair is only compared when its prefixes meet under several orders at once.

Large groups of near copies don't become all their pairs. Texts with equal sets stand as one.
Then every shared prefix shingle links its texts to a single one of them, the one with the
fewest rarer shingles. Only texts that this leaves in different groups are paired up, and
an upper bound on their overlap removes most of those before any text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.shingles import mix, shingle_sets
from storelens.llm.slices import even_batches
from storelens.session import checkpoint_root

#: Shingles are counted in this many cells, so the counts have one size whatever the corpus.
#: Cells that share their count only make the order less sharp, never wrong.
CELL_BITS, CELL_BLOCKS = 18, 16
#: Bits of the filter that spares most texts the way to a join; its size is fixed at 4 MB.
FILTER_BITS = 1 << 25


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts the shingles of each cell occur, over all texts."""
    block = (1 << CELL_BITS) // CELL_BLOCKS

    def count(batches):
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in even_batches(batches):
            for s in shingle_sets(batch.column(0), size):
                np.add.at(counts, _cells(s), 1)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(CELL_BLOCKS), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(-1, block)])], ["block", "counts"])

    def add(batches):
        totals = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])

    total = np.zeros((CELL_BLOCKS, block), np.int64)
    partial = texts.mapInArrow(count, "block int, counts binary")
    for row in partial.repartition("block").mapInArrow(add, "block int, counts binary").collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def prefix_size(n: int, percent: int) -> int:
    """How many first shingles must meet: all but those that a similar set must share, plus one."""
    return n - -(-percent * n // 100) + 1 if n else 0


def in_order(shingles: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """The shingles, seldom ones first; later orders know counts less exactly and break ties their own way."""
    weight = counts[_cells(shingles)]
    if order:
        weight = np.log2(weight + 1).astype(np.int64)
    return shingles[np.lexsort((mix(shingles + np.uint64(order)), weight))]


def tokens(shingles: np.ndarray) -> np.ndarray:
    """Shorter names of shingles for finding candidates; two shingles with one name only add candidates."""
    return shingles.astype(np.uint32).view(np.int32)


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is among ``ids``.

    A bit map of hashed ids goes to every task first and stops most other rows before the
    shuffle. Its size doesn't follow the data: beyond some hundred million ids it stops less.
    """
    cell = (F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1).alias("cell")
    bits = ids.select(cell).groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    place = F.bitmap_bit_position("cell")
    byte = F.conv(F.hex(F.substring(F.col("bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (rows.withColumn("cell", cell).withColumn("bucket", F.bitmap_bucket_number("cell")).join(F.broadcast(bits), "bucket")
              .where(F.call_function("getbit", byte, (place % 8).cast("int")) == 1))
    return likely.select(*rows.columns).join(ids.select("doc_id").distinct(), "doc_id", "left_semi")


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the links (a, b) with the smallest node it reaches, as (node, root).

    Rounds of linking neighbours to the smallest of them, until nothing changes.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = smaller.select("e.*").where("u != v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _similar(percent: int, size: int):
    def compare(batches):
        for batch in even_batches(batches):
            same = [100 * (common := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - common)
                    for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    return compare


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80, orders: int = 3) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id its links reach.

    Documents link when their sets of ``size``-word shingles (ASCII letters in lower case)
    have at least ``percent`` in common, intersection over union. A text of fewer words is one
    shingle. Null texts and texts without words link with nothing. Ids must not be null;
    rows that repeat an id and its text give repeated rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = spark.sparkContext.broadcast(shingle_counts(rows.select("text"), size))

    def prefixes(batches):
        for batch in even_batches(batches):
            sizes, keys, firsts, others = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                sizes.append(len(s))
                keys.append(mix(s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s).tobytes() if len(s) else None)
                first, *other = [tokens(in_order(s, counts.value, k)[:prefix_size(len(s), percent)]) for k in range(orders)]
                firsts.append(first)
                others.append(other)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()), pa.array(firsts, pa.list_(pa.int32())),
                                              pa.array(others, pa.list_(pa.list_(pa.int32())))], ["doc_id", "n", "key", "first", "others"])

    sets = rows.mapInArrow(prefixes, f"doc_id {kind}, n int, key binary, first array<int>, others array<array<int>>").checkpoint()
    # Texts with equal sets: the smallest id stands for all of them.
    classes = sets.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"))
    token = Window.partitionBy("token")
    shared = (sets.select("doc_id", "n", "first").join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
              .select("doc_id", "n", F.posexplode("first").alias("place", "token"))
              .withColumn("texts", F.count("*").over(token)).where("texts > 1")
              .withColumn("hub", F.min(F.struct("place", "n", "doc_id")).over(token)).drop("texts").checkpoint())

    def may_overlap(n_a, place_a, n_b, place_b):
        """Whether two sets can be similar when their first common shingle stands at these places."""
        most = F.least(F.col(n_a) - F.col(place_a), F.col(n_b) - F.col(place_b))
        return most * (100 + percent) >= percent * (F.col(n_a) + F.col(n_b))

    def beside(pairs, table, column):
        """The pairs with a column of both of their rows in ``table``."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        found = rows_of(table.select("doc_id", column), ids).dropDuplicates(["doc_id"]).checkpoint()
        for x in "ab":
            pairs = pairs.join(found.select(F.col("doc_id").alias(x), F.col(column).alias(f"{column}_{x}")), x)
        return pairs

    def verified(pairs):
        meet = F.forall(F.arrays_zip("others_a", "others_b"), lambda o: F.arrays_overlap(o["others_a"], o["others_b"]))
        likely = beside(pairs.checkpoint(), sets, "others").where(meet).select("a", "b").checkpoint()
        return beside(likely, rows, "text").select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent, size), f"a {kind}, b {kind}").checkpoint()

    stars = (shared.where((F.col("hub.doc_id") != F.col("doc_id")) & may_overlap("n", "place", "hub.n", "hub.place"))
             .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct())
    links = verified(stars)
    roots = connected(links)
    # What is left: texts that share a prefix shingle but not yet a group.
    grouped = shared.drop("hub").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    open_tokens = grouped.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi").select("token")
    apart = grouped.join(open_tokens, "token", "left_semi")
    x, y = (apart.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n", "place", "root")]) for side in "ab")
    rest = (x.join(y, (x.token == y.token) & (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("root_a") != F.col("root_b"))
                   & may_overlap("n_a", "place_a", "n_b", "place_b"))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    roots = connected(links.unionByName(verified(rest)))
    answers = classes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "n", F.coalesce("root", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n", "key").join(answers, ["key", "n"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near copies, the smallest id, with all their columns.

    Null ids come after all others, so such a document stays unless it copies one with an id.
    Texts that share an id are compared each on its own; rows equal in both stay together.
    """
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    kept = link_near_copies(keyed, "key", "text", size, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return docs.withColumn("_key", key).join(kept, F.col("_key") == F.col("_kept"), "left_semi").drop("_key")
