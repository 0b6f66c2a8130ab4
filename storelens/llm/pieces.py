"""Encoding texts as SentencePiece ids and decoding them, by the best path over known pieces.

Pieces lie in a double-array trie, and a Viterbi pass picks the segmentation with the highest
sum of log scores. Bytes that no piece covers become byte pieces. A space is written as a
marker, and one marker leads every text, as SentencePiece does. The marker is a byte of its
own here, so a text that already contains the marker's character decodes exactly as well.

No piece crosses from a word into the following space, so each distinct word of a batch is
segmented once, all words side by side in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storelens.llm.slices import by_slices

MARKER = 0xFF  # never part of UTF-8
WORD = re.compile(r" +[^ ]*")
#: Longer words are segmented one by one, as a column per byte would waste memory.
WIDE_BYTES = 48


@dataclass
class Trie:
    """States are places in ``base``; ``base[state] + byte`` is the next one if ``check`` names the state."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> Trie:
        children: dict[bytes, list[int]] = {b"": []}
        for text in pieces:
            for n in range(len(text), 0, -1):
                known = text[:n] in children
                children.setdefault(text[:n], [])
                parent = children.setdefault(text[:n - 1], [])
                if text[n - 1] not in parent:
                    parent.append(text[n - 1])
                elif known:
                    break
        size = 2 * len(children) + 1024
        base, check, piece = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        taken = bytearray(size)
        taken[0], check[0], low = 1, -2, 1
        todo = [(b"", 0)]
        while todo:
            text, state = todo.pop()
            piece[state] = pieces.get(text, -1)
            if codes := children[text]:
                first, free = min(codes), taken.find(0, low)
                while any(free - first + c >= size or taken[free - first + c] for c in codes) or free < first:
                    if (free := taken.find(0, free + 1)) < 0 or free + 256 >= size:
                        taken.extend(bytes(size))
                        base, check, piece = np.append(base, np.zeros(size, np.int64)), np.append(check, np.full(size, -1)), np.append(piece, np.full(size, -1))
                        free, size = max(free, size - 256), 2 * size
                base[state] = free - first
                for c in codes:
                    taken[free - first + c], check[free - first + c] = 1, state
                    todo.append((text + bytes([c]), free - first + c))
                low = max(low, taken.find(0, low) if len(codes) > 1 else low)
        # Room for any byte after the last state, so lookups need no bounds check.
        return cls(np.append(base, np.zeros(256, np.int64)), np.append(check, np.full(256, -1)), np.append(piece, np.full(256, -1)))


@dataclass
class PieceModel:
    """The trie, the log score of every id, the ids of single bytes and the bytes of every id."""

    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]

    @property
    def fallback(self) -> float:
        """The score of one byte piece: below any piece, so bytes stand only where nothing else fits."""
        return float(self.scores.min()) - 10


@lru_cache(maxsize=4)
def load_model(model_file: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback.

    A unigram model brings log scores. The scores of a merge model only rank its pieces;
    there, a piece gets the log of a share that falls with its rank, as word counts do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = np.zeros(256, np.int64)
    texts, pieces = [], {}
    given = np.array([model.get_score(i) for i in ids])
    for i in ids:
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            texts.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(b"".join(bytes([MARKER]) if c == "▁" else c.encode() for c in text))
            pieces[texts[-1]] = i
    ranked = given.min() < -1000
    scores = -np.log(np.arange(len(given)) + 10.0) if ranked else given
    return PieceModel(Trie.build(pieces), scores, byte_ids, texts)


def best_path(word: bytes, model: PieceModel) -> list[int]:
    """The ids of one word, by Viterbi over its bytes."""
    base, check, piece = model.trie.base, model.trie.check, model.trie.piece
    best, back = [0.0] + [-np.inf] * len(word), [(0, 0)] * (len(word) + 1)
    for i in range(len(word)):
        if best[i] + model.fallback > best[i + 1]:
            best[i + 1], back[i + 1] = best[i] + model.fallback, (i, int(model.byte_ids[word[i]]))
        state = 0
        for j in range(i, len(word)):
            following = base[state] + word[j]
            if check[following] != state:
                break
            state = following
            if (k := piece[state]) >= 0 and best[i] + model.scores[k] > best[j + 1]:
                best[j + 1], back[j + 1] = best[i] + model.scores[k], (i, int(k))
    ids, at = [], len(word)
    while at:
        at, k = back[at]
        ids.append(k)
    return ids[::-1]


def best_paths(words: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Segment many words of one length (a row of bytes each): all ids, and how many each word has."""
    n, length = words.shape
    trie = model.trie
    best = np.full((length + 1, n), -np.inf)
    source, chosen = np.zeros((length + 1, n), np.int8), np.zeros((length + 1, n), np.int32)
    best[0] = 0
    for i in range(length):
        better = best[i] + model.fallback > best[i + 1]
        best[i + 1][better] = best[i][better] + model.fallback
        source[i + 1][better], chosen[i + 1][better] = i, model.byte_ids[words[better, i]]
        alive, state = np.arange(n), np.zeros(n, np.int64)
        for j in range(i, length):
            following = trie.base[state] + words[alive, j]
            on = trie.check[following] == state
            alive, state = alive[on], following[on]
            if not len(alive):
                break
            k = trie.piece[state]
            score = np.where(k >= 0, best[i][alive] + model.scores[k], -np.inf)
            win = score > best[j + 1][alive]
            rows = alive[win]
            best[j + 1][rows], source[j + 1][rows], chosen[j + 1][rows] = score[win], i, k[win]
    ids, at, rows = np.full((n, length), -1, np.int32), np.full(n, length), np.arange(n)
    for slot in range(length - 1, -1, -1):
        open_rows = rows[at > 0]
        ids[open_rows, slot] = chosen[at[open_rows], open_rows]
        at[open_rows] = source[at[open_rows], open_rows]
    return ids[ids >= 0], (ids >= 0).sum(axis=1)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after the other."""
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def encode_batch(texts: list[str | None], model: PieceModel) -> pa.ListArray:
    """The ids of each text; a null text counts as empty and has none."""
    rows = [WORD.findall(" " + t) if t else [] for t in texts]
    every = list(chain.from_iterable(rows))
    number = {w: i for i, w in enumerate(dict.fromkeys(every))}
    words = [w.encode().replace(b" ", b"\xff") for w in number]
    size = np.array([len(w) for w in words], np.int64)
    counts, starts, found, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
    for length in np.unique(size):
        of = np.flatnonzero(size == length)
        if length <= WIDE_BYTES:
            ids, n = best_paths(np.frombuffer(b"".join(words[i] for i in of), np.uint8).reshape(-1, length), model)
        else:
            paths = [best_path(words[i], model) for i in of]
            ids, n = np.array([k for p in paths for k in p], np.int32), np.array([len(p) for p in paths])
        counts[of], starts[of] = n, total + np.cumsum(n) - n
        found.append(ids)
        total += len(ids)
    in_text = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    flat = gather(np.concatenate(found), starts[in_text], counts[in_text]) if found else np.zeros(0, np.int32)
    ends = np.concatenate([[0], np.cumsum(counts[in_text])])[np.cumsum([0] + [len(row) for row in rows])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def decode_batch(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """The texts of lists of ids: pieces joined, markers as spaces, without the leading one."""
    table = np.frombuffer(b"".join(model.texts).replace(b"\xff", b" "), np.uint8)
    size = np.array([len(t) for t in model.texts], np.int64)
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    data = gather(table, (np.cumsum(size) - size)[flat], size[flat])
    rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(size[flat])])[rows]
    keep = np.ones(len(data), bool)
    heads = ends[:-1][np.diff(ends) > 0]
    keep[heads] = data[heads] != 32
    ends -= np.concatenate([[0], np.cumsum(~keep)])[ends]
    return pa.StringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[keep]))


def encoder(spark: SparkSession, model_file: str):
    """A function from a text column to its column of ids; the model goes to each worker once."""
    model = spark.sparkContext.broadcast(load_model(model_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: encode_batch(part.to_pylist(), model.value), texts, pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, model_file: str):
    """A function from a column of ids to its text column; null lists decode to an empty text."""
    model = spark.sparkContext.broadcast(load_model(model_file))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        parts = [decode_batch(ids.slice(start, 1000), model.value) for start in range(0, len(ids), 1000)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))
