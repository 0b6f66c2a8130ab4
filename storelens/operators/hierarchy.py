"""Bottom-up Ward clustering by merging mutual nearest clusters, round by round.

Rounds run as Spark joins while the clusters fill more than one block; the last block's worth
of clusters is then merged in one task by the same rule.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

#: Pairs of clusters compared at once in a task.
COMPARED_PAIRS = 1 << 18


def _nearest_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """For each cluster of a block the cheapest one of another block to merge with, by cost, then by the pair's ids."""
    ids, costs, others = [], [], []
    if len(left) and len(right):
        right = right.sort_values("rid")
        a, b = np.array(left["vec"].tolist(), float), np.array(right["rvec"].tolist(), float)
        wa, wb = left["weight"].to_numpy(), right["rweight"].to_numpy()
        left_ids, right_ids = left["id"].to_numpy(), right["rid"].to_numpy()
        step = max(1, COMPARED_PAIRS // len(b))
        for start in range(0, len(a), step):
            part = slice(start, start + step)
            gap = sum((a[part, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1]))
            cost = gap * (wa[part, None] * wb / (wa[part, None] + wb))
            cost[left_ids[part, None] == right_ids] = np.inf
            best = cost.argmin(axis=1)  # the first of equals has the smallest id
            found = cost[np.arange(len(best)), best]
            ids += left_ids[part][np.isfinite(found)].tolist()
            costs += found[np.isfinite(found)].tolist()
            others += right_ids[best][np.isfinite(found)].tolist()
    return pd.DataFrame({"id": pd.Series(ids, dtype=object), "cost": pd.Series(costs, dtype=float), "other": pd.Series(others, dtype=object)})


def cheapest_merges(clusters: DataFrame, n: int, block_rows: int) -> DataFrame:
    """Pairs (id, other, cost) of clusters that are each other's cheapest merge, with id < other.

    Pairs are in a strict order: cost, then smaller id, then larger id. So the cheapest pair
    of all is always among them. Blocks meet in tasks of bounded size and no pair becomes a row
    unless it is a cluster's best in its block.
    """
    blocks = math.ceil(n / block_rows)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = clusters.select("id", "vec", "weight", own.alias("a"), every.alias("b"))
    right = clusters.select(F.col("id").alias("rid"), F.col("vec").alias("rvec"), F.col("weight").alias("rweight"), own.alias("rb"), every.alias("ra"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("ra", "rb")).applyInPandas(_nearest_in_block, "id string, cost double, other string")
    pair = F.struct("cost", F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other"))
    return (found.groupBy("id").agg(F.min(pair).alias("pair")).select("pair.*")
            .groupBy("id", "other").agg(F.max("cost").alias("cost"), F.count("*").alias("sides")).where("sides = 2").drop("sides"))


def _finish(clusters: pd.DataFrame) -> pd.DataFrame:
    """All merges that are left among the clusters of one block, later steps after earlier ones."""
    made = [pd.DataFrame({"gone": [], "into": [], "height": [], "step": []})]
    for step in range(1 << 20, (1 << 20) + len(clusters)):
        best = _nearest_in_block(clusters, clusters.rename(columns={"id": "rid", "vec": "rvec", "weight": "rweight"}))
        other = dict(zip(best["id"], best["other"]))
        pairs = best[[a < b and other[b] == a for a, b in zip(best["id"], best["other"])]]
        if pairs.empty:
            break
        left, right = (clusters.set_index("id").loc[pairs[side]] for side in ("id", "other"))
        weight = left["weight"].to_numpy() + right["weight"].to_numpy()
        middle = [(np.multiply(a, u) + np.multiply(b, v)) / (u + v) for a, u, b, v in zip(left["vec"], left["weight"], right["vec"], right["weight"])]
        height = np.maximum(pairs["cost"].to_numpy(), np.maximum(left["height"].to_numpy(), right["height"].to_numpy()))
        made.append(pd.DataFrame({"gone": pairs["other"].to_numpy(), "into": pairs["id"].to_numpy(), "height": height, "step": step}))
        merged = pd.DataFrame({"id": pairs["id"].to_numpy(), "vec": middle, "weight": weight, "height": height})
        clusters = pd.concat([clusters[~clusters["id"].isin([*pairs["id"], *pairs["other"]])], merged], ignore_index=True)
    return pd.concat(made, ignore_index=True)


def ward_tree(points: DataFrame, block_rows: int = 2048) -> DataFrame:
    """All merges of a Ward clustering of ``points`` (id, vec): the id that goes, the id it joins, height and round.

    Merging two clusters never brings the result nearer to a third, so clusters that are each
    other's nearest can merge in the same round, and the tree equals that of one merge at a
    time. A cluster goes by its smallest id.
    """
    checkpoint_root(points.sparkSession)
    clusters = points.select("id", "vec", F.lit(1.0).alias("weight"), F.lit(0.0).alias("height")).checkpoint()
    n, step, tree = clusters.count(), 0, None
    while n > block_rows:
        pairs = cheapest_merges(clusters, n, block_rows).checkpoint()
        gone = clusters.select(F.col("id").alias("other"), F.col("vec").alias("ovec"), F.col("weight").alias("oweight"), F.col("height").alias("oheight"))
        merged = clusters.join(pairs.join(gone, "other"), "id", "left").join(pairs.select(F.col("other").alias("id")), "id", "left_anti")
        total = F.col("weight") + F.coalesce("oweight", F.lit(0.0))
        middle = F.zip_with("vec", "ovec", lambda a, b: (a * F.col("weight") + b * F.col("oweight")) / total)
        # Rounding must not put a merge below one that it builds on.
        height = F.greatest("cost", "height", "oheight")
        merged = merged.select("id", F.coalesce(middle, "vec").alias("vec"), total.alias("weight"), height.alias("height"), "other").checkpoint()
        made = merged.where("other is not null").select(F.col("other").alias("gone"), F.col("id").alias("into"), "height", F.lit(step).alias("step"))
        tree = made if tree is None else tree.unionByName(made)
        left = merged.count()
        if left == n:
            raise ValueError("Ward clustering needs finite coordinates")
        clusters, n, step = merged.drop("other"), left, step + 1
    last = clusters.withColumn("rest", F.lit(0)).groupBy("rest").applyInPandas(_finish, "gone string, into string, height double, step int")
    return last if tree is None else tree.unionByName(last)


def ward(points: DataFrame, k: int = 3, block_rows: int = 2048) -> DataFrame:
    """``points`` with ``label``, the number of their Ward cluster when the tree is cut at ``k`` clusters.

    Exact at every size. Clusters are numbered by their smallest id. Points with equal ids are
    not supported; fewer than ``k`` points are a cluster each.
    """
    tree = ward_tree(points, block_rows).checkpoint()
    top = tree.orderBy(F.desc("height"), F.desc("step"), F.desc("into")).limit(max(k, 1) - 1)
    links = tree.join(top.select("gone"), "gone", "left_anti").select("gone", "into").checkpoint()
    # Follow the links two at a time until all of them end at a cluster's own id.
    while links.join(links.select(F.col("gone").alias("into")), "into", "left_semi").limit(1).count():
        onward = links.select(F.col("gone").alias("into"), F.col("into").alias("further"))
        links = links.join(onward, "into", "left").select("gone", F.coalesce("further", "into").alias("into")).checkpoint()
    labelled = points.join(links.withColumnRenamed("gone", "id"), "id", "left").withColumn("into", F.coalesce("into", "id"))
    numbers = labelled.select("into").distinct().withColumn("label", F.row_number().over(Window.orderBy("into")) - 1)
    return labelled.join(numbers, "into").drop("into")
