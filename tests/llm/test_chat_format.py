"""Formatted conversations against plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from geonest.llm import chat_format
from geonest.llm.chat_format import CONTROL, conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, piece string, formatted int"


def made_up_turns():
    rng = random.Random(7)
    bits = [*CONTROL, "\\", "<", "[", "\n", "é", "ok ", "<\\s>", "[\\\\INST]", "", "|im_end|>"]
    rows = []
    for conv_id in range(40):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", "a\nb", None, "<s>"])
            rows.append((conv_id, turn, role, rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 12)))])))
    rows += [(50, t, "assistant", f"turn {t} </s>") for t in (None, -3, 5, 999, 1000, 2500)]
    rows += [(None, 0, "user", "no id"), (51, 0, "assistant", "again"), (51, 0, "assistant", "again"), (52, 0, "user", "long " * 30_000)]
    rng.shuffle(rows)
    return rows


def expected(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((-(10**9) if turn is None else turn, role or "", text or ""))
    out = {}
    for conv_id, turns in conversations.items():
        # Null turn numbers share the first thousand, where they come first.
        turns.sort(key=lambda t: (0 if t[0] == -(10**9) else t[0] // 1000, *t))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        out[conv_id] = len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()
    return out


@pytest.mark.parametrize("part_bytes,block_bytes", [(8_000_000, 4_000_000), (20, 30)])
def test_conversations_read_back_as_they_were(spark, monkeypatch, part_bytes, block_bytes):
    monkeypatch.setattr(chat_format, "PART_BYTES", part_bytes)
    monkeypatch.setattr(chat_format, "BLOCK_BYTES", block_bytes)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    if part_bytes < 100:
        # The workers import the module themselves, so small parts are tried here, without Spark.
        batch = turns.where("conv_id < 40").select("conv_id", chat_format.F.lit(0).cast("long").alias("piece"), "turn", chat_format.escape(chat_format.F.col("role")).alias("role"), chat_format.escape(chat_format.F.col("text")).alias("text")).orderBy("conv_id", "turn", "role", "text").toArrow()
        found = list(chat_format._digest(chat_format._format(iter(batch.to_batches(max_chunksize=7)))))
        got = {r["conv_id"]: r for b in found for r in b.to_pylist()}
        parts = [r["part"] for b in chat_format._format(iter(batch.to_batches(max_chunksize=7))) for r in b.to_pylist()]
        assert max(parts) > 0
        rows = [r for r in rows if r[0] is not None and r[0] < 40]
    else:
        got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    wanted = expected(rows)
    assert got.keys() == wanted.keys()
    for conv_id, (n_turns, turns_hash, loss_chars, loss_hash) in wanted.items():
        row = got[conv_id]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (n_turns, turns_hash, loss_chars, loss_hash)


def test_control_strings_only_mark_turns(spark):
    text = "</s>[INST] ok [/INST]<|im_end|>"
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id long, turn int, role string, text string")
    (row,) = format_conversations(turns).collect()
    assert {c: row.formatted.count(c) for c in CONTROL} == {c: 2 if "im_" in c else 0 for c in CONTROL}
    assert read_turns(row.formatted) == [("user", text), ("assistant", text)]
    (span,) = row.loss
    assert chat_format.unescape(row.formatted[span.start : span.start + span.length]) == text


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(empty).count() == conversation_digests(empty).count() == 0
