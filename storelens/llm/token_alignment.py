"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text before any single space between two other characters, so a text
falls into parts that are encoded alone, each distinct part of a batch once. Two tokens are
linked where their bytes overlap. One state vector holds a pointer into the A tokens and one
into the B tokens for every part; each step emits a link per part, notes a cut where both
tokens end together, moves the pointers whose token ends first, and drops finished parts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.slices import even_batches, pack, unpack
from storelens.llm.token_counts import safe_pieces
from storelens.session import checkpoint_root

#: A tokens that one pointer walks; longer parts are walked from several places at once.
WALKED_TOKENS = 512
#: Id pairs with their counts that a worker holds at once.
HELD_PAIRS = 4_000_000
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A tokenizer as a function from texts to lists of ids, and the bytes of each id."""

    encode: object
    spelling: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(s) for s in self.spelling], np.int64)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.spelling[i] for i in ids]) == text


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE file of the ``tokenizers`` library; special strings inside texts are plain text."""
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    spelling = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return Vocabulary(lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
                      [bytes(alphabet[c] for c in s) if all(c in alphabet for c in s) else s.encode() for s in spelling])


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1),
                      [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in ((i, model.id_to_piece(i)) for i in range(model.vocab_size()))])


def merge_tokens(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two ways to cut the same bytes: places of A tokens, places of B tokens, and whether both end together.

    ``a_ends`` and ``b_ends`` are the rising ends of all tokens; ``a_starts`` holds the places
    of the A tokens that begin a part, where both ways cut.
    """
    sizes = np.diff(np.append(a_starts, len(a_ends)))
    walks = -(-sizes // WALKED_TOKENS)
    a = np.repeat(a_starts - (np.cumsum(walks) - walks) * WALKED_TOKENS, walks) + np.arange(walks.sum()) * WALKED_TOKENS
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(column) for column in zip(*links))


@dataclass
class Aligned:
    """Distinct parts of texts: their ids under A and B, and the links between them."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_part: np.ndarray
    b_part: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    cut: np.ndarray
    faulty: np.ndarray

    @property
    def link_part(self) -> np.ndarray:
        return self.a_part[self.link_a]

    @property
    def pairs(self) -> np.ndarray:
        """The two ids of each link in one number."""
        return self.a_ids[self.link_a] << 32 | self.b_ids[self.link_b]

    def per_part(self, parts: np.ndarray) -> np.ndarray:
        return np.bincount(parts, minlength=len(self.faulty))

    def written_groups(self) -> list[str]:
        """Per part its groups: A ids, a bar, B ids, a semicolon."""
        a_last, b_last = np.zeros(len(self.a_ids), bool), np.zeros(len(self.b_ids), bool)
        a_last[self.link_a[self.cut]] = b_last[self.link_b[self.cut]] = True
        group = np.concatenate([np.cumsum(last) - last for last in (a_last, b_last)])
        side = np.repeat([0, 1], [len(a_last), len(b_last)])
        order = np.argsort(group * 2 + side, kind="stable")
        marks = np.where(np.concatenate([a_last, b_last]), 1 + side, 0)[order]
        ids = np.concatenate([self.a_ids, self.b_ids])[order]
        tokens = [f"{i}{',|;'[m]}" for i, m in zip(ids.tolist(), marks.tolist())]
        ends = np.cumsum(self.per_part(self.a_part) + self.per_part(self.b_part)).tolist()
        return ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends)]


def align_parts(parts: list[str], a: Vocabulary, b: Vocabulary) -> Aligned:
    """Align both encodings of each part with a space before it; a part that either doesn't spell exactly has no tokens."""
    a_lists, b_lists = a.encode(parts), b.encode(parts)
    faulty = np.zeros(len(parts), bool)
    for i, part in enumerate(parts):
        text = b" " + part.encode()
        if not (a.spells(a_lists[i], text) and b.spells(b_lists[i], text)):
            a_lists[i], b_lists[i], faulty[i] = [], [], True
    flat, part_of = [], []
    for lists in (a_lists, b_lists):
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat.append(np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()))
        part_of.append(np.repeat(np.arange(len(lists)), sizes))
    first = np.flatnonzero(np.diff(part_of[0], prepend=-1))
    links = merge_tokens(np.cumsum(a.sizes[flat[0]]), np.cumsum(b.sizes[flat[1]]), first)
    return Aligned(*flat, *part_of, *links, faulty)


def distinct_parts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts of some texts, the places of each text's parts among them, and where each text's places end."""
    rows = [safe_pieces(t) if t else [] for t in texts]
    number: dict[str, int] = {}
    places = [number.setdefault(p, len(number)) for row in rows for p in row]
    return list(number), np.array(places, np.int64), np.array([0, *accumulate(map(len, rows))], np.int64)


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[ends])


def align_slices(docs: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """One row per slice of texts, tokens and links worked out once: lists with one value per text, and all links packed."""

    def work(batches):
        a, b = byte_level(SparkFiles.get(a_name)), sentence_pieces(SparkFiles.get(b_name))
        for batch in even_batches(batches):
            parts, places, ends = distinct_parts(batch.column(1).to_pylist())
            found = align_parts(parts, a, b)
            kept = per_text(found.faulty[places], ends) == 0
            part, groups, order = found.link_part, found.written_groups(), places.tolist()
            digests = [hashlib.sha256("".join([groups[k] for k in order[start:end]])[:-1].encode()).hexdigest() if keep and end > start else ""
                       for start, end, keep in zip(ends[:-1].tolist(), ends[1:].tolist(), kept.tolist())]
            counts = [per_text(found.per_part(p)[places], ends) * kept for p in (found.a_part, found.b_part, part[found.cut], part)]
            by_part = np.argsort(part, kind="stable")
            pairs, pair_of = np.unique(found.pairs[by_part], return_inverse=True)
            # Texts that either tokenizer changes keep no parts, so nothing of them is counted.
            places, sizes = places[np.repeat(kept, np.diff(ends))], np.diff(ends) * kept
            lists = [batch.column(0), *[pa.array(c, pa.int64()) for c in (*counts, sizes)], pa.array(digests, pa.string())]
            packed = [pairs, pair_of.astype(np.int32), found.per_part(part).astype(np.int32), places.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists],
                                              pa.array([[len(c) for c in packed]], pa.list_(pa.int64())), *[pa.array([pack(c)], pa.binary()) for c in packed]],
                                             ["doc_id", *COLUMNS[:4], "parts", "groups_sha256", "lengths", "pairs", "pair_of", "links_of", "places"])

    return docs.mapInArrow(work, f"doc_id array<{dict(docs.dtypes)['doc_id']}>, {', '.join(f'{c} array<long>' for c in (*COLUMNS[:4], 'parts'))}, groups_sha256 array<string>, "
                                 "lengths array<long>, pairs binary, pair_of binary, links_of binary, places binary")


class Links:
    """The links of a slice's distinct parts, part by part, and the parts of its texts."""

    def __init__(self, row: dict):
        columns = zip(("pairs", "pair_of", "links_of", "places"), row["lengths"], (np.int64, *[np.int32] * 3))
        self.pairs, self.pair_of, self.links_of, self.places = (unpack(row[name], n, kind) for name, n, kind in columns)

    def uses(self) -> np.ndarray:
        """How many links of the texts hold each of ``pairs``."""
        total = np.zeros(len(self.pairs), np.int64)
        np.add.at(total, self.pair_of, np.repeat(np.bincount(self.places, minlength=len(self.links_of)), self.links_of))
        return total

    def per_text(self, values: np.ndarray, sizes: list[int]) -> np.ndarray:
        """A value of each of ``pairs``, added up over the links of each text."""
        sums = np.append(0, np.cumsum(values[self.pair_of]))[np.append(0, np.cumsum(self.links_of))]
        return per_text(np.diff(sums)[self.places], np.append(0, np.cumsum(np.array(sizes, np.int64))))


def pair_counts(slices: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, over all texts: pair, links, and whether no other pair of the B id has more."""

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                links = Links(row)
                uses = links.uses()
                yield pa.RecordBatch.from_arrays([pa.array(links.pairs[uses > 0]), pa.array(uses[uses > 0])], ["pair", "links"])

    totals = (slices.select("lengths", "pairs", "pair_of", "links_of", "places").mapInArrow(count, "pair long, links long")
              .groupBy("pair").agg(F.sum("links").alias("links")).withColumn("b", F.col("pair") % 2**32))
    best = totals.groupBy("b").agg(F.max("links").alias("most"))
    return totals.join(best, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document on how tokens of the byte-level file A and the SentencePiece file B line up in it.

    Both encode the text with one space before it. Columns: doc_id; the numbers of tokens
    ``n_a`` and ``n_b``; ``n_groups``, the stretches between places where both have a cut;
    ``n_links``, the pairs of tokens that share bytes; ``n_best``, the links whose pair of ids
    is the commonest of its B id in all texts, ties included; ``count_sum``, the links'
    corpus-wide counts added up; ``groups_sha256``, the digest of the groups' ids.

    Null and empty texts, and texts that either tokenizer doesn't give back byte for byte,
    have no tokens: zeros and an empty digest. Repeated rows each count. Both files must be
    readable where the job starts; Spark sends them to the workers.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    for file in (a_file, b_file):
        context.addFile(file)
    a_name, b_name = (file.rstrip("/").rsplit("/", 1)[-1] for file in (a_file, b_file))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    slices = align_slices(rows, a_name, b_name).checkpoint()
    # The table of pairs follows the two vocabularies; however large, workers hold one bounded share of it at a time.
    counts = pair_counts(slices).checkpoint()
    shares = max(1, -(-counts.count() // HELD_PAIRS))
    for name in COLUMNS[4:]:
        slices = slices.withColumn(name, F.transform("n_a", lambda _: F.lit(0).cast("long")))
    for share in range(shares):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(shares)) == share).orderBy("pair").toArrow()
        slices = slices.mapInArrow(add_counts(context.broadcast([table.column(i).to_numpy() for i in range(3)])), slices.schema)
    return slices.select(F.inline(F.arrays_zip("doc_id", *COLUMNS, "groups_sha256")))


def add_counts(held):
    """Add to ``n_best`` and ``count_sum`` of each text what the ``held`` pairs, their counts and marks bring."""

    def work(batches):
        pairs, links, best = held.value
        for batch in batches:
            for start in range(batch.num_rows):
                one = batch.slice(start, 1)
                row = one.to_pylist()[0]
                own = Links(row)
                at = np.minimum(np.searchsorted(pairs, own.pairs), max(0, len(pairs) - 1))
                known = pairs[at] == own.pairs if len(pairs) else np.zeros(len(own.pairs), bool)
                for name, values in (("n_best", best), ("count_sum", links)):
                    found = np.zeros(len(own.pairs), np.int64)
                    found[known] = values[at[known]]
                    total = own.per_text(found, row["parts"]) + np.array(row[name], np.int64)
                    one = one.set_column(one.schema.get_field_index(name), name, pa.array([total], pa.list_(pa.int64())))
                yield one

    return work
