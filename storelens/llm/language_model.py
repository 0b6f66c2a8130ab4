"""Log probabilities of whole texts under a model of word pairs learned from the corpus.

Documents are packed into blocks. Each block sends its distinct words and word pairs to the
tasks that add up their counts over the whole corpus, and gets back the totals of just those.
From them it builds the part of the model that its own texts need, as a compact trie, and
looks every position up there. No task, and no machine, ever holds the whole model, so it may
grow with the corpus.

The probability of a word w after v is (count(v w) + m p(w)) / (count(v) + m), where
p(w) = (count(w) + 1) / (tokens + distinct words + 1). It adds up to one over all known words
and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.ngram_trie import NgramTrie
from storelens.llm.shingles import mix, word_hashes
from storelens.llm.slices import even_batches, pack, pack_planes, unpack, unpack_planes
from storelens.session import checkpoint_root

#: The token at the end of each text; the first word of a text stands after it, too.
END = np.uint64(1)
#: Tokens of a block, and n-grams whose counts one task adds up.
BLOCK_TOKENS = 1_500_000
SHARD_NGRAMS = 1_000_000
#: Bytes hashed at once, cut between words.
HASHED_BYTES = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys that mostly rise, as the steps between them."""
    return pack_planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack_planes(data, size, np.uint64), dtype=np.uint64)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts in a row, each text closed by ``END``, and how many each text has."""
    data = b" ".join(texts.cast(pa.binary()).to_pylist()) + b" "
    sizes = np.array(texts.cast(pa.binary()).to_pandas().str.len(), np.int64) if len(texts) else np.zeros(0, np.int64)
    words, places, start = [], [], 0
    while start < len(data):
        stop = data.find(b" ", min(start + HASHED_BYTES, len(data) - 1)) + 1
        found, at = word_hashes(np.frombuffer(data[start:stop], np.uint8))
        words.append(found)
        places.append(at + start)
        start = stop
    cuts = np.searchsorted(np.concatenate(places), np.cumsum(sizes + 1))
    return np.insert(np.concatenate(words), cuts, END), np.diff(cuts, prepend=0) + 1


def pack_blocks(docs: DataFrame, id_kind: str) -> DataFrame:
    """One row per block: its documents, their sizes, its distinct words and the places of all tokens among them."""

    def block(ids: list, learn: list, sizes: list, tokens: list) -> pa.RecordBatch:
        words, index = np.unique(np.concatenate(tokens), return_inverse=True)
        sizes = np.concatenate(sizes)
        columns = [pa.concat_arrays(ids), pa.concat_arrays(learn), pa.array(sizes, pa.int64())]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays([*lists, pa.array([len(index)], pa.int64()), pa.array([len(words)], pa.int64()),
                                           pa.array([pack_keys(words)]), pa.array([pack_planes(index.astype(np.int32))])],
                                          ["ids", "learn", "sizes", "n_tokens", "n_words", "words", "tokens"])

    def work(batches):
        held, count = ([], [], [], []), 0
        for batch in even_batches(batches):
            tokens, sizes = text_tokens(batch.column(2))
            for kept, new in zip(held, (batch.column(0), batch.column(1), sizes, tokens)):
                kept.append(new)
            count += len(tokens)
            if count >= BLOCK_TOKENS:
                yield block(*held)
                held, count = ([], [], [], []), 0
        if count:
            yield block(*held)

    return docs.mapInArrow(work, f"ids array<{id_kind}>, learn array<boolean>, sizes array<long>, n_tokens long, n_words long, words binary, tokens binary")


class Block:
    """A packed block opened again, with its distinct word pairs in order."""

    def __init__(self, columns: dict):
        self.sizes = np.array(columns["sizes"], np.int64)
        self.words = unpack_keys(columns["words"], columns["n_words"])
        self.tokens = unpack_planes(columns["tokens"], columns["n_tokens"], np.int32).astype(np.int64)
        self.learn = np.repeat(np.array(columns["learn"], bool), self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.append(0, self.tokens[:-1])
        before[self.starts] = np.searchsorted(self.words, END)
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = pairs // len(self.words), pairs % len(self.words)

    def keys(self) -> np.ndarray:
        """One number for each distinct word, then one for each distinct pair."""
        return np.concatenate([self.words, mix(self.words[self.first] * _STEP + self.words[self.second])])

    def counts(self) -> np.ndarray:
        """How often each of them occurs in texts to learn from."""
        return np.concatenate([np.bincount(of[self.learn], minlength=n) for of, n in ((self.tokens, len(self.words)), (self.pair_of, len(self.first)))])


def by_shard(keys: np.ndarray, n_words: int, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its keys: those of words first, then those of pairs, both by rising key."""
    shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
    order = np.append(np.arange(n_words), n_words + np.argsort(keys[n_words:]))  # words are in order already
    order = order[np.argsort(shard[order], kind="stable")]
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    for k in range(shards):
        if own := ends[k] - (ends[k - 1] if k else 0):
            yield k, order[ends[k] - own:ends[k]]


def total_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard the corpus-wide counts of the block's n-grams; some rows also carry their shard's sums."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                keys, counts = block.keys(), block.counts()
                for shard, at in by_shard(keys, len(block.words), shards):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int64()), pa.array([row["block"]], pa.int64()), pa.array([len(at)], pa.int64()), pa.array([int((at < len(block.words)).sum())], pa.int64()),
                         pa.array([pack_keys(keys[at])]), pa.array([pack(counts[at].astype(np.int64))])], ["shard", "block", "n", "n_words", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack_keys(r["keys"], r["n"]) for r in rows]
        counts = np.concatenate([unpack(r["counts"], len(k), np.int64) for r, k in zip(rows, keys)])
        is_word = np.concatenate([np.arange(len(k)) < r["n_words"] for r, k in zip(rows, keys)])
        _, one, of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.zeros(len(one), np.int64)
        np.add.at(totals, of, counts)
        words = totals[is_word[one]]
        answers = np.split(totals[of], np.cumsum([len(k) for k in keys])[:-1])
        rest = [0] * (len(rows) - 1)
        return pa.table({"shard": table["shard"], "block": table["block"], "n": table["n"], "totals": pa.array([pack(a) for a in answers], pa.binary()),
                         "all_tokens": pa.array([int(words.sum()), *rest], pa.int64()), "all_words": pa.array([int((words > 0).sum()), *rest], pa.int64())})

    asked = blocks.mapInArrow(ask, "shard long, block long, n long, n_words long, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(add_up, "shard long, block long, n long, totals binary, all_tokens long, all_words long")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", strength: float = 300.0) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn`` holds.

    Tokens are words between ASCII white space, A-Z in lower case, then one end per text.
    Columns: doc_id, learned (whether the row was learned from), n_tokens, n_known (tokens
    seen in learned texts), train_tokens, base_score (log10 probability under single words,
    one added to each count) and score (log10 probability under word pairs). ``strength`` is
    the weight m of the single words in a pair's probability. Null texts count as empty and
    hold one token, their end; where ``learn`` is null it does not hold. Repeated rows are
    each learned from and scored. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_kind = dict(rows.dtypes)["doc_id"]
    blocks = pack_blocks(rows, id_kind).checkpoint().withColumn("block", F.monotonically_increasing_id())
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    shards = tokens // SHARD_NGRAMS + 1
    totals = total_counts(blocks, shards).checkpoint()
    known = totals.agg(F.sum("all_tokens").alias("n"), F.sum("all_words").alias("v")).first()
    n, v = known.n or 0, known.v or 0

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = Block(row)
        keys = block.keys()
        counts = np.zeros(len(keys), np.int64)
        answers = {r["shard"]: r for r in right.to_pylist()}
        for shard, at in by_shard(keys, len(block.words), shards):
            counts[at] = unpack(answers[shard]["totals"], answers[shard]["n"], np.int64)
        words, pairs = counts[:len(block.words)], counts[len(block.words):]
        single = (words + 1) / (n + v + 1)
        seen = pairs > 0
        first, second = block.first[seen], block.second[seen]
        trie = NgramTrie(np.log10(single), np.log10(strength / (words + strength)), first, second,
                         np.log10((pairs[seen] + strength * single[second]) / (words[first] + strength)))
        of_pair = trie.score(block.first, block.second)
        sums = [np.add.reduceat(x, block.starts) for x in ((words > 0)[block.tokens].astype(np.int64), np.log10(single)[block.tokens], of_pair[block.pair_of])]
        ids = left["ids"].combine_chunks().flatten()
        return pa.table({"doc_id": ids, "learned": pa.array(row["learn"], pa.bool_()), "n_tokens": pa.array(block.sizes), "n_known": pa.array(sums[0]),
                         "train_tokens": pa.array(np.full(len(ids), n)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"doc_id {id_kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
