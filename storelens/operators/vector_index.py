"""A saved approximate index of vectors that grows without a rebuild.

Vectors lie in files by cell, the nearest of some centres learned once from the first vectors.
A search opens the files of the cells nearest to its queries alone. New vectors go to the cells
they fall in, so a growing index keeps its centres; build a new one when its cells have become
very uneven.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import vectors as vx
from storelens.session import checkpoint_root
from storelens.sources.tables import path_exists

#: Cells of an index: about the square root of its vectors, within these bounds.
FEWEST_CELLS, MOST_CELLS = 40, 1000
#: Vectors that the centres are learned from at most, about.
LEARNED_ROWS = 200_000


class VectorIndex:
    """An index in ``folder`` over rows of id (bigint) and vec, compared by their cosine."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.centres = [np.array(r.centre) for r in spark.read.parquet(f"{folder}/centres").orderBy("cell").collect()]

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return path_exists(spark, f"{folder}/centres/_SUCCESS")

    @classmethod
    def build(cls, vectors: DataFrame, folder: str) -> VectorIndex:
        """Save an index of ``vectors`` in place of any earlier one. Its centres are written last, so a broken-off build is no index."""
        spark = vectors.sparkSession
        rows = vectors.where("vec is not null").select("id", vx.unit("vec").alias("vec"))
        n = rows.count()
        cells = max(1, min(MOST_CELLS, max(FEWEST_CELLS, math.isqrt(n)), n // 5))
        drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(n // LEARNED_ROWS + 1)) == 0)
        centres = vx.train_cells(drawn, cells) if cells > 1 else [np.zeros(len(rows.first().vec) if n else 1)]
        _placed(rows.dropDuplicates(["id"]), centres).write.mode("overwrite").partitionBy("cell").parquet(f"{folder}/vectors")
        table = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cell int, centre array<double>")
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/centres")
        return cls(spark, folder)

    def vectors(self) -> DataFrame:
        return self.spark.read.schema("id bigint, vec array<double>, cell int").parquet(f"{self.folder}/vectors")

    def add(self, vectors: DataFrame) -> None:
        """Add the vectors whose ids the index lacks; nothing that is stored changes."""
        new = vectors.where("vec is not null").dropDuplicates(["id"]).join(self.vectors().select("id"), "id", "left_anti")
        _placed(new.select("id", vx.unit("vec").alias("vec")), self.centres).write.mode("append").partitionBy("cell").parquet(f"{self.folder}/vectors")

    def search(self, queries: DataFrame, k: int = 5, share: float = 0.68) -> DataFrame:
        """(qid, rank, iid, score): for each query (id, vec) its ``k`` nearest other vectors in the nearest ``share`` of cells.

        A query whose cells hold fewer than ``k`` others is compared with all vectors.
        """
        checkpoint_root(self.spark)
        asked = queries.where("vec is not null").select(F.col("id").alias("qid"), vx.unit("vec").alias("qvec"))
        centres, probes = self.centres, math.ceil(share * len(self.centres))

        def probe(x: np.ndarray) -> np.ndarray:
            near = np.zeros((len(x), len(centres)), dtype=bool)
            np.put_along_axis(near, vx.nearest_cells(x, centres, probes), True, axis=1)
            return near

        opened = [r.cell for r in asked.select(F.explode(vx.probe_cells("qvec", centres, probes)).alias("cell")).distinct().collect()]
        items = self.vectors().select(F.col("id").alias("iid"), F.col("vec").alias("ivec"), "cell")
        found = vx.dense_topk(asked, items.where(F.col("cell").isin(opened)), k, exclude_self=True, id_type="bigint", probe=probe).checkpoint()
        short = asked.join(found.where(F.col("rank") == k), "qid", "left_anti")
        if short.isEmpty():
            return found
        return found.join(short, "qid", "left_anti").unionByName(vx.dense_topk(short, items.drop("cell"), k, exclude_self=True, id_type="bigint"))


def _placed(rows: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    return rows.withColumn("cell", vx.assign_cell("vec", centres)).repartition("cell")
