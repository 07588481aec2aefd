"""Conversations as token ids with a loss mask aligned by offsets.

A conversation is rendered whole and encoded once. Markers are special tokens, so no token
spans a border between a turn and its frame. The tokens' offsets are sorted, and so are the
spans of the assistant's texts; a binary search of one in the other gives the tokens that a
model learns to write. Control strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_LEARNED = "assistant"
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no marker can occur: every ``<|`` gets a second bar."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation of (role, text) turns as one string, and the spans to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == _LEARNED and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]


def load_tokenizer(tokenizer: str) -> Tokenizer:
    """A byte-level tokenizer with the markers as tokens and untrimmed offsets."""
    out = Tokenizer.from_str(tokenizer)
    out.add_special_tokens([TURN, TEXT, END])
    out.post_processor = processors.ByteLevel(trim_offsets=False)
    return out


def loss_runs(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs of tokens, by position, that stand in each span."""
    borders = np.array(spans, np.int64).reshape(-1, 2)
    return list(zip(np.searchsorted(offsets[:, 0], borders[:, 0], "left").tolist(), np.searchsorted(offsets[:, 0], borders[:, 1], "left").tolist(), strict=True))


def _formatter(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, run = load_tokenizer(tokenizer), pa.struct([("first", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                shown = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
                encoded = tokens.encode_batch([text for text, _ in shown], add_special_tokens=False)
                runs = [[{"first": a, "end": b} for a, b in loss_runs(np.array(e.offsets, np.int64).reshape(-1, 2), spans)] for e, (_, spans) in zip(encoded, shown, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(runs, pa.list_(run))],
                                                 names=["conv_id", "ids", "loss"])

    return encode


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Training examples from ``conversations`` (conv_id, turn, role, text): conv_id, ids, loss.

    ``loss`` lists the runs of tokens (first, end) of each non-empty assistant text. Turns
    follow their number, nulls first, and then role and text; repeated rows are repeated
    turns. Null roles and texts are empty. Rows without a conv_id are one conversation.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return turns.mapInArrow(_formatter(tokenizer), "conv_id long, ids array<int>, loss array<struct<first:int,end:int>>")


def _reader(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokenizer(tokenizer)
        for batch in batches:
            out = []
            for conv_id, ids, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss")), strict=True):
                text = tokens.decode(ids, skip_special_tokens=False)
                turns = parse(text)
                learned = "".join(unescape(tokens.decode(ids[run["first"]:run["end"]], skip_special_tokens=False)) for run in loss)
                out.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": digest("".join(f"{role}\n{body}\n" for role, body in turns)),
                            "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                                                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return read


def read_back(examples: DataFrame, tokenizer_file: str) -> DataFrame:
    """What training examples say, decoded from their ids: turns and learned text, as sizes and digests."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    return examples.mapInArrow(_reader(tokenizer), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_examples(conversations: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Format conversations and summarise the result, read back from the token ids.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_conversations(conversations, file), file)
