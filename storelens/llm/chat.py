"""Chat transcripts as training text, assembled column by column.

Every turn becomes ``<|turn|>role<|text|>content<|end|>``. For a whole batch of turns the
byte length of each piece gives its place in one output buffer; markers, roles and contents
are then copied there with index arrays, without building a string per turn.

Control strings inside roles and contents get a backslash after their first character, so no
text can end its turn or open another. Reading back removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.slices import even_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that tokenizers or chat models read as commands.
CONTROLS = [TURN, TEXT, END, "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>",
            "<|startoftext|>", "<|im_start|>", "<|im_end|>"]
_RESTS = "|".join(re.escape(c[1:]).replace("/", r"\/") for c in CONTROLS)
ESCAPE = rf"([<\[])(\\*)({_RESTS})"
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?=(?:{_RESTS}))")
PARSE = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
#: Contents longer than this are copied as a block; index arrays cost eight bytes per byte.
BLOCK_BYTES = 100_000
FORMATTED = "conv_id {id}, part int, n_turns int, text string, loss_starts array<long>, loss_ends array<long>"


def escape(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(values, ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The start of each string and all their bytes, without a copy."""
    values = values.cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return offsets, np.frombuffer(values.buffers()[2] or b"", np.uint8)


def assemble(roles: pa.Array, contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns, and where each turn starts, its content starts and its content ends."""
    pieces = [TURN, roles, TEXT, contents, END]
    read = [_bytes_of(p) if isinstance(p, pa.Array) else (None, np.frombuffer(p.encode(), np.uint8)) for p in pieces]
    lengths = np.column_stack([np.full(len(roles), len(data)) if offsets is None else np.diff(offsets) for offsets, data in read])
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if len(roles) else 0, np.uint8)
    for k, (offsets, data) in enumerate(read):
        if offsets is None:
            out[starts[:, k, None] + np.arange(len(data))] = data
            continue
        long = lengths[:, k] > BLOCK_BYTES
        for i in np.flatnonzero(long):
            out[starts[i, k]:ends[i, k]] = data[offsets[i]:offsets[i + 1]]
        size = lengths[~long, k]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(starts[~long, k], size) + within] = data[np.repeat(offsets[:-1][~long], size) + within]
    return out, starts[:, 0], starts[:, 3], ends[:, 3]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for batch in even_batches(batches):
        ids = batch.column("conv_id")
        roles, contents = batch.column("role"), batch.column("text")
        out, turn_at, from_byte, to_byte = assemble(escape(roles), escape(contents))
        new = np.ones(batch.num_rows, bool)
        here, before = ids.slice(1), ids.slice(0, len(ids) - 1)
        new[1:] = pc.coalesce(pc.not_equal(here, before), pc.xor(pc.is_null(here), pc.is_null(before))).to_numpy(zero_copy_only=False)
        heads = np.flatnonzero(new)
        first = ids[0].as_py()
        part = part + 1 if first == last else 0
        parts = np.zeros(len(heads), np.int32)
        parts[0] = part
        last, part = ids[-1].as_py(), part if len(heads) == 1 else 0
        # Code points before each byte turn byte places into text places.
        points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
        base = np.repeat(points[turn_at[heads]], np.diff(np.append(heads, batch.num_rows)))
        loss = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
        spans = np.concatenate([[0], np.cumsum(loss)])[np.append(heads, batch.num_rows)].astype(np.int32)
        offsets = np.append(turn_at[heads], len(out)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            ids.take(pa.array(heads)), pa.array(parts), pa.array(np.diff(np.append(heads, batch.num_rows)).astype(np.int32)),
            pa.StringArray.from_buffers(len(heads), pa.py_buffer(offsets), pa.py_buffer(out)),
            pa.ListArray.from_arrays(spans, pa.array((points[from_byte] - base)[loss], pa.int64())),
            pa.ListArray.from_arrays(spans, pa.array((points[to_byte] - base)[loss], pa.int64())),
        ], ["conv_id", "part", "n_turns", "text", "loss_starts", "loss_ends"])


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training text of each conversation (conv_id, turn, role, text), its turns in order.

    Columns: conv_id, part, n_turns, text, loss_starts, loss_ends. The loss spans cover the
    assistant's contents, as places in ``text``. A conversation that is longer than one batch
    continues in the rows with the next ``part``, cut between turns, all in one partition and
    in order, so no task holds a whole long conversation. Null roles and contents count as
    empty; turns with equal numbers follow in the order of role and content; null turn numbers
    come first; repeated rows are repeated turns; turns without a conversation id form one
    conversation; other columns are ignored.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(_format, FORMATTED.format(id=kind))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, content) pairs of a formatted text."""
    return [(unescape(role), unescape(content)) for role, content in PARSE.findall(text)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def finished(kind):
        return pa.RecordBatch.from_arrays(
            [pa.array([state[0]], kind), pa.array([state[1]], pa.int64()), pa.array([state[2].hexdigest()]),
             pa.array([state[3]], pa.int64()), pa.array([state[4].hexdigest()]), pa.array([state[5]], pa.int64())], names)

    state, kind = None, None
    for batch in even_batches(batches):
        kind = batch.schema.field(0).type
        for row in batch.to_pylist():
            if row["part"] == 0:
                if state:
                    yield finished(kind)
                state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = read_turns(row["text"])
            state[1] += len(turns)
            for role, content in turns:
                state[2].update(f"{role}\n{content}\n".encode())
            for start, end in zip(row["loss_starts"], row["loss_ends"]):
                content = unescape(row["text"][start:end])
                state[3] += len(content)
                state[4].update(content.encode())
            state[5] += len(row["text"])
    if state:
        yield finished(kind)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from :func:`format_chats`: turn count, digests and lengths.

    The digests run along the parts of a conversation, so it is never held whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
