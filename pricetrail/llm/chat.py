"""Render conversations for training and mark the tokens that count in the loss.

A turn is its role, a separator, its text and a separator. The separator is the
tokenizer's control token, so no token reaches over a turn's edge. Inside roles and
texts it is escaped, and can be restored. A conversation is rendered whole and
encoded once. Its tokens' offsets are then matched with the sorted spans of the
assistant's texts by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

SEPARATOR = "<|endoftext|>"
#: The role whose texts are learnt.
LEARNT = "assistant"
FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """The text without any separator in it."""
    return text.replace("\\", "\\\\").replace(SEPARATOR, "<\\" + SEPARATOR[1:])


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray]:
    """A conversation's text, and the start and end of each text to learn."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
        start = at + len(role) + len(SEPARATOR)
        if turn["role"] == LEARNT and text:
            spans.append((start, start + len(text)))
        parts += [role, SEPARATOR, text, SEPARATOR]
        at = start + len(text) + len(SEPARATOR)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for tokens that overlap a span. Spans are sorted and apart, so the first
    one ending after a token's start is the only one to look at."""
    at = np.searchsorted(spans[:, 1], starts, "right")
    return np.append(spans[:, 0], np.iinfo(np.int64).max)[at] < ends


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a token's offsets include its leading space
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, formatted (the rendered text), the tokens' ids, starts and ends
    in it, and loss (whether a token belongs to an assistant's text). Turns are in
    order of turn, then role and text; a null role or text is empty; repeated rows
    are turns of their own; rows without conv_id form one conversation. A
    conversation is one training example and is held in memory whole.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for i in range(0, len(batch), 200):
                some = batch.slice(i, 200)
                rendered = [render(t) for t in some["turns"].to_pylist()]
                columns: list[list] = [[], [], [], []]
                for (text, spans), e in zip(rendered, tokenizer.encode_batch([t for t, _ in rendered], add_special_tokens=False)):
                    offsets = np.array(e.offsets, np.int64).reshape(-1, 2)
                    for column, values in zip(columns, (e.ids, offsets[:, 0], offsets[:, 1], mask(offsets[:, 0], offsets[:, 1], spans))):
                        column.append(values)
                kinds = [pa.int32()] * 3 + [pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [some["conv_id"], pa.array([t for t, _ in rendered], pa.string()), *[pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds)]],
                    names=["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(encode, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold: conv_id, turns (role and text, both
    restored), learnt (all text under the loss mask, restored) and formatted_chars."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt, sizes = [], [], []
            for text, starts, ends, loss in zip(*(batch[c].to_pylist() for c in ("formatted", "starts", "ends", "loss"))):
                parts = [unescape(p) for p in text.split(SEPARATOR)[:-1]]
                turns.append([{"role": r, "text": t} for r, t in zip(parts[::2], parts[1::2])])
                sizes.append(len(text))
                on = np.array(loss, bool)
                start, end = np.array(starts, np.int64)[on], np.array(ends, np.int64)[on]
                new = np.flatnonzero(start[1:] > end[:-1]) + 1  # tokens that share a character overlap
                runs = zip(start[np.append(0, new)], end[np.append(new - 1, -1)]) if len(start) else ()
                learnt.append("".join(unescape(text[a:b]) for a, b in runs))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, kind), pa.array(learnt, pa.string()), pa.array(sizes, pa.int64())],
                                             names=["conv_id", "turns", "learnt", "formatted_chars"])

    return formatted.mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string>>, learnt string, formatted_chars long")


def conversation_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Counts and digests of each formatted conversation, read back from it, to
    check an export against its source without comparing texts."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(format_conversations(turns, tokenizer_file)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
