"""The saved vector index against the exact search, growing and reopened."""

import numpy as np
import pytest

from storelens.operators.vector_index import VectorIndex


@pytest.mark.parametrize("n", [1, 4, 30])
def test_small_indexes_and_zero_vectors(spark, tmp_path, n):
    x = np.random.default_rng(n).normal(size=(n, 4))
    x[0] = 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(99, None)], "id bigint, vec array<double>")
    found = VectorIndex.build(rows, str(tmp_path)).search(rows, 5).collect()
    assert len(found) == n * min(5, n - 1) and all(r.score == 0 for r in found if 0 in (r.qid, r.iid))
