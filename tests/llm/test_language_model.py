"""The language model against plain counts, and its trie against a dictionary, on small rows built here."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import language_model
from storelens.llm.ngram_trie import NgramTrie, Rising


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0, 5], [3, 3, 900, 10**9, 10**9, 10**12], list(range(0, 70_000, 7))])
def test_rising_numbers(values):
    kept = np.array(values, np.int64)
    rising = Rising(kept)
    assert (rising[np.arange(len(kept))] == kept).all()
    if len(kept):
        wanted = np.unique(np.clip(np.concatenate([kept - 1, kept, kept + 1, [0, kept[-1] + 10**6]]), 0, None))
        place, hit = rising.successor(wanted)
        assert (place == np.searchsorted(kept, wanted)).all() and (hit == np.isin(wanted, kept)).all()


def test_trie_matches_a_dictionary():
    pick = np.random.default_rng(3)
    n = 300
    pairs = np.unique(pick.integers(0, n * n, 4000) ** 2 // (n * n))
    first, second = pairs // n, pairs % n
    words, backoffs, logs = -pick.random(n) * 9, -pick.random(n), -pick.random(len(pairs)) * 5
    known = dict(zip(pairs.tolist(), logs.tolist()))
    context, word = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n), indexing="ij"))
    want = [known.get(c * n + w, backoffs[c] + words[w]) for c, w in zip(context.tolist(), word.tolist())]
    assert np.abs(NgramTrie(words, backoffs, first, second, logs).score(context, word) - want).max() < 1e-3


def made_up_texts():
    words = [f"w{i}" for i in range(60)] + ["The", "THE", "é", "É", "漢字", "　x"]
    pick = np.random.default_rng(7)
    texts = [" ".join(words[k] for k in (pick.random(pick.integers(1, 80)) ** 3 * len(words)).astype(int)) for _ in range(300)]
    return [*texts, *texts[:5], None, "", " \t\n", "new\tunseen  words\x0bhere ", "the " * 30_000, "x" * 100_000]


def test_scores_match_plain_counts(spark):
    texts = made_up_texts()
    rows = [(i, t, i % 7 != 2, "x") for i, t in enumerate(texts)] + [(5, texts[5], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, words string").repartition(5)
    tokens = [[*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for _, t, *_ in rows]
    single, double = Counter(), Counter()
    for words, (*_, use, _) in zip(tokens, rows):
        if use:
            single.update(words)
            double.update(zip([None, *words], words))
    n, v, m = single.total(), len(single), 20.0

    def p(w):
        return (single[w] + 1) / (n + v + 1)

    got = language_model.score_texts(docs, F.col("use"), strength=m).collect()
    assert len(got) == len(rows) and sum(r.learned for r in got) == sum(bool(r[2]) for r in rows)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(single[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10(p(w)) for w in words), rel_tol=1e-9)
        want = sum(math.log10((double[a, b] + m * p(b)) / (single[a] + m)) for a, b in zip([None, *words], words))
        assert abs(r.score - want) < 1e-3 * len(words)


def test_no_rows_and_nothing_to_learn_from(spark):
    schema = "doc_id string, text string"
    assert language_model.score_texts(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    [row] = language_model.score_texts(spark.createDataFrame([("a", "b c")], schema), F.lit(False)).collect()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == ("a", 3, 0, 0, 0)


def test_word_order_helps_on_unseen_texts(spark):
    pick = np.random.default_rng(11)
    steps = [" ".join(f"w{(start + k * step) % 97}" for k in range(60)) for start, step in zip(pick.integers(0, 97, 400), pick.integers(1, 3, 400))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(steps)], "doc_id long, text string")
    new = language_model.score_texts(docs, F.col("doc_id") >= 50).where("not learned").collect()
    assert len(new) == 50 and all(r.score > r.base_score + 20 for r in new)
