"""Segmentation operators against brute-force numpy versions on small hand-built points."""

import numpy as np
import pytest
from storelens.operators.hierarchy import ward


def _points(spark, arr, labels=None):
    rows = [(f"s{i:03d}", [float(v) for v in row]) for i, row in enumerate(arr)]
    df = spark.createDataFrame(rows, "id string, vec array<double>")
    if labels is not None:
        lab = spark.createDataFrame([(f"s{i:03d}", int(l)) for i, l in enumerate(labels)], "id string, label int")
        df = df.join(lab, "id")
    return df


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        own[i] = False
        if own.sum() == 0:
            out.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 6, 6]], dtype=float)
    x = np.vstack([c + rng.normal(scale=0.4, size=(12, 3)) for c in centres])
    x = np.vstack([x, [[20.0, 20.0, 20.0]]])  # a far singleton
    labels = np.array([0] * 12 + [1] * 12 + [2] * 12 + [3])
    return x, labels


def ward_merge(centres: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Bottom-up Ward merging of weighted centroids down to ``k`` groups; returns a group per centroid.

    The merge cost of two groups is w_a w_b / (w_a + w_b) times their squared
    centroid distance (the increase in within-group sum of squares).
    """
    groups = {i: [i] for i in range(len(centres))}
    cen = {i: centres[i].astype(float) for i in range(len(centres))}
    w = {i: float(weights[i]) for i in range(len(centres))}
    while len(groups) > max(k, 1):
        keys = sorted(groups)
        best = None
        for ai, a in enumerate(keys):
            for b in keys[ai + 1:]:
                cost = w[a] * w[b] / (w[a] + w[b]) * float(((cen[a] - cen[b]) ** 2).sum())
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        cen[a] = (cen[a] * w[a] + cen[b] * w[b]) / (w[a] + w[b])
        w[a] += w[b]
        groups[a] += groups.pop(b)
        del cen[b], w[b]
    label = np.zeros(len(centres), dtype=int)
    for g, members in enumerate(sorted(groups.values(), key=min)):
        label[members] = g
    return label


@pytest.mark.parametrize(("k", "block_rows"), [(3, 2048), (7, 45), (400, 2048)])
def test_ward_equals_merging_one_pair_at_a_time(spark, k, block_rows):
    x = np.random.default_rng(4).normal(size=(90, 3)) * [1, 3, 0.5]
    got = {r["id"]: r["label"] for r in ward(_points(spark, x), k, block_rows).collect()}
    assert [got[f"s{i:03d}"] for i in range(len(x))] == ward_merge(x, np.ones(len(x)), k).tolist()


def test_ward_with_equal_points(spark):
    points = _points(spark, np.array([[0.0, 0.0]] * 5 + [[1.0, 1.0]] * 4))
    assert [r["label"] for r in ward(points, 2).orderBy("id").collect()] == [0] * 5 + [1] * 4


def test_ward_recovers_planted_blobs_and_matches_merge_cost(spark, blobs):
    x, labels = blobs
    out = {r["id"]: r["label"] for r in ward(_points(spark, x[:36]), 3).collect()}
    groups = [{out[f"s{i:03d}"] for i in range(b, b + 12)} for b in (0, 12, 24)]
    assert all(len(g) == 1 for g in groups) and len(set().union(*groups)) == 3
    # two points and a far third: the pair merges first
    lab = ward_merge(np.array([[0.0, 0.0], [0.1, 0.0], [5.0, 5.0]]), np.ones(3), 2)
    assert lab[0] == lab[1] != lab[2]
