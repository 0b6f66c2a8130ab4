import os
import uuid

import numpy as np
import pytest

from storelens.plans import customers


def test_customer_segments(spark, sf0001):
    got = {r.customer_id: r for r in customers.segment_customers(spark, sf0001).collect()}
    rows = customers.customer_profiles(spark.read.parquet(f"{sf0001}/customer_purchases.parquet")).toPandas()
    assert set(got) == set(rows.customer_id) and len({r.segment for r in got.values()}) == 5
    x = rows[customers.FEATURES].to_numpy()
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    own = np.array([got[i].segment for i in rows.customer_id])
    far = np.sqrt(((x[:, None] - np.array([x[own == k].mean(0) for k in range(5)])) ** 2).sum(2))
    assert (far.argmin(1) == own).mean() >= 0.999
    assert far[np.arange(len(x)), own] == pytest.approx([got[i].distance for i in rows.customer_id], abs=1e-4)
