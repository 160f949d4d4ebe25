"""Conversations as training text with a loss mask, put together in columns of bytes.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Where a role or a
text itself holds a control string, a backslash after the string's first
character makes it harmless; strings that already look escaped get one more, so
``unescape`` restores every text exactly.

The turns of a task are not formatted one by one.  The lengths of all segments
(marks, roles, texts) give their places by a cumulative sum, and numpy scatters
the bytes of the Arrow columns to these places in one buffer allocated before.

Rows: a null role or text counts as empty.  Turns are ordered by ``turn`` (null
first), those with the same number by role and text; repeated rows are all
kept.  A conversation is one row unless its turn numbers leave 0 to 999 or it
is longer than 8 MB; then it has several, in order of ``piece`` and ``part``,
so that no conversation has to fit into one task.  Without turns there are no
rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.operators.staging import stage

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat models read as control tokens. The first character of each is found nowhere else in any of
# them, so they can't overlap.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
TURNS_PER_PIECE = 1000
PART_BYTES = 8_000_000
# Bytes that are scattered at once; each needs eight bytes for its place.
BLOCK_BYTES = 4_000_000

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_ESCAPED = re.compile(rf"([{_HEADS}])\\(\\*(?:{_TAILS}))")
FORMATTED = "conv_id long, piece long, part int, formatted string, loss array<struct<start:long,length:long>>"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(rf"([{_HEADS}])(\\*)({_TAILS})"), F.lit(r"$1\\$2$3"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text) if "\\" in text else text


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the length of each."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """The formatted turns in one buffer, where each begins (and the last ends), and where its text begins."""
    marks = [np.frombuffer(m.encode(), dtype=np.uint8) for m in (START, MIDDLE, END)]
    (role_bytes, role_lengths), (text_bytes, text_lengths) = _bytes_of(roles), _bytes_of(texts)
    lengths = np.empty((len(roles), 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = map(len, marks)
    lengths[:, 1], lengths[:, 3] = role_lengths, text_lengths
    ends = np.cumsum(lengths).reshape(lengths.shape)
    begins = ends - lengths
    buffer = pa.allocate_buffer(int(lengths.sum()))
    out = np.frombuffer(buffer, dtype=np.uint8)
    for segment, mark in zip((0, 2, 4), marks):
        out[begins[:, segment, None] + np.arange(len(mark))] = mark
    for segment, data in ((1, role_bytes), (3, text_bytes)):
        moved = begins[:, segment] - (np.cumsum(lengths[:, segment]) - lengths[:, segment])
        out[np.repeat(moved, lengths[:, segment]) + np.arange(len(data))] = data
    return buffer, np.append(begins[:, 0], len(out)), begins[:, 3]


def _format_turns(turns: pa.Table, first_part: int) -> pa.RecordBatch:
    """A row for each run of turns of one conversation and piece; the first run is part ``first_part`` of its piece."""
    roles, texts = turns["role"].combine_chunks(), turns["text"].combine_chunks()
    buffer, offsets, text_at = assemble(roles, texts)
    first = _run_starts(turns)
    bounds = np.append(first, len(turns))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets[bounds]), buffer)
    trained = pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
    run = np.searchsorted(first, np.flatnonzero(trained), "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(text_at[trained] - offsets[first][run]), pc.binary_length(texts).cast(pa.int64()).filter(pa.array(trained))], ["start", "length"]
    )
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(run, np.arange(len(first) + 1)), pa.int32()), spans)
    parts = np.zeros(len(first), dtype=np.int32)
    parts[:1] = first_part
    heads = turns.take(pa.array(first))
    columns = [heads["conv_id"].combine_chunks(), heads["piece"].combine_chunks(), pa.array(parts), formatted.cast(pa.string()), loss]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "part", "formatted", "loss"])


def _run_starts(turns: pa.Table) -> np.ndarray:
    """Rows at which another conversation or piece begins."""
    new = np.zeros(len(turns), dtype=bool)
    new[:1] = True
    for name in ("conv_id", "piece"):
        column = turns[name].combine_chunks()
        values, missing = column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
        new[1:] |= (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])
    return np.flatnonzero(new)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The turns of all batches in blocks of about ``BLOCK_BYTES``; a longer turn is a block of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, "right")))
            yield pa.Table.from_batches([batch.slice(at, end - at)])
            at = end


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format turns that come in order; the last conversation of a block waits for the next one."""
    waiting = cut = None
    part = 0
    for block in _blocks(batches):
        if cut is not None:
            # The block may go on with the conversation that was cut.
            part = part + 1 if len(_run_starts(pa.concat_tables([cut, block.slice(0, 1)]))) == 1 else 0
            cut = None
        if waiting is not None:
            block = pa.concat_tables([waiting, block])
        last = int(_run_starts(block)[-1])
        if last:
            yield _format_turns(block.slice(0, last), part)
            part = 0
        waiting = block.slice(last)
        if pc.sum(pc.binary_length(waiting["text"])).as_py() > PART_BYTES:
            yield _format_turns(waiting, part)
            waiting, cut = None, waiting.slice(len(waiting) - 1)
    if waiting is not None:
        yield _format_turns(waiting, part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, part, formatted, loss`` of ``turns(conv_id, turn, role, text)``.

    ``loss`` has the place of each assistant text in ``formatted``: its first
    byte and its length in bytes.
    """
    piece = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / TURNS_PER_PIECE).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), piece.alias("piece"), "turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    rows = rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "turn", "role", "text")
    return rows.drop("turn").mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = (turn.removesuffix(END).split(MIDDLE, 1) for turn in formatted.split(START)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows of one conversation."""
    own, rows = None, []

    def row() -> tuple:
        conv_id, turns, loss, n_turns, loss_chars, chars = own
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def packed() -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for conv_id, formatted, loss in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "loss"))):
            if own is None or own[0] != conv_id:
                if own is not None:
                    rows.append(row())
                own = [conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            turns = read_turns(formatted)
            own[1].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            data = formatted.encode()
            trained = "".join(unescape(data[s["start"] : s["start"] + s["length"]].decode()) for s in loss)
            own[2].update(trained.encode())
            own[3:] = own[3] + len(turns), own[4] + len(trained), own[5] + len(formatted)
        if rows:
            yield packed()
            rows = []
    if own is not None:
        rows.append(row())
        yield packed()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation as read back: its turns and the text under the loss mask.

    A digest needs a conversation's text in order.  Conversations of one piece
    are read where they were formatted; only longer ones are brought together
    again, and stream through a task part by part.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    long = stage(turns.where((F.col("turn") < 0) | (F.col("turn") >= TURNS_PER_PIECE)).select("conv_id").distinct(), "long-conversations")
    if long.isEmpty():
        return format_conversations(turns).mapInArrow(_digest, DIGEST)
    # Null ids are one conversation, which a join on equal ids would lose.
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    long = long.withColumnRenamed("conv_id", "long_id")
    short = format_conversations(turns.join(long, same, "left_anti"))
    pieces = format_conversations(turns.join(long, same, "left_semi")).repartition("conv_id").sortWithinPartitions("conv_id", "piece", "part")
    return short.mapInArrow(_digest, DIGEST).unionByName(pieces.mapInArrow(_digest, DIGEST))
