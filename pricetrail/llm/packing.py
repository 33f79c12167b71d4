"""Pack documents into fixed-length training sequences by best fit.

Documents are tokenized once and stored. Only those longer than a sequence are
cut: their first piece takes what is left over, all others fill a sequence.
Packing then runs in bulk-synchronous rounds over lengths, longest first. In a
round all pieces of one length sweep the gaps in order of size and take the
smallest that hold them; pieces that want the same gap are served in order of
their rank; the gaps shrink, and the next length follows.

As all pieces of a length are alike and so are all gaps with the same history, a
round works on counts. Their number depends on the sequence length alone, not on
the documents. Ranks are computed where the pieces lie, and each piece finds its
place by a search in the rounds' results.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm import tokens
from pricetrail.llm.tables import numbered, stored, with_place

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_into_pieces(docs: DataFrame, ranks_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document (null text: empty) and the end id, in pieces
    of at most `capacity` ids; ids are little-endian unsigned 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*tokens.token_ids(ranks_file, text.as_py() or ""), end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    out.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > 2_000_000:
                    yield _batch(out)
                    out, size = [], 0
            if out:
                yield _batch(out)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))


def plan_places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by rank.

    Each row serves the pieces of one `length` from `rank` on until the next row:
    `each` of them side by side in a sequence from `offset` on, beginning with
    sequence `first`.
    """
    gaps: list[tuple[int, int, int]] = []  # (size, first sequence, sequences), smallest gap first
    rows, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, 0, 0))
            if at < len(gaps):
                size, first, many = gaps.pop(at)
            else:
                each = capacity // length
                size, first, many = capacity, n_sequences, -(-left // each)
                n_sequences += many
            each = size // length
            rows.append((length, rank, first, each, capacity - size))
            full, rest = divmod(min(left, each * many), each)
            for gap, start, n in ((size - each * length, first, full), (size - rest * length, first + full, int(rest > 0)),
                                  (size, first + full + (rest > 0), many - full - (rest > 0))):
                if gap and n:
                    insort(gaps, (gap, start, n))
            rank, left = rank + full * each + rest, left - full * each - rest
    return pd.DataFrame(sorted(rows), columns=["length", "rank", "first", "each", "offset"], dtype="int64")


def pack(docs: DataFrame, ranks_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Places every document in sequences of at most `capacity` token ids.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids, ids_crc32 (checksum of `ids`), sequence_id and
    offset (its place there, without gaps from 0). An empty or null text is a
    piece that holds the end id alone. Repeated rows are packed each; no rows
    give no pieces. Other columns are not read.
    """
    pieces = cut_into_pieces(docs, ranks_file, end_id, capacity).withColumn("ids_crc32", F.crc32("ids"))
    pieces = stored(with_place(pieces), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_places(counts, capacity)
    most = max(counts.values(), default=0) + 1  # beyond every rank, so that (length, rank) is one sortable number
    keys = (plan["length"] * most + plan["rank"]).to_numpy()
    rank0, first, each, offset = (plan[c].to_numpy() for c in ("rank", "first", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * most + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - rank0[at]
        return pd.DataFrame({"sequence_id": first[at] + nth // each[at], "offset": offset[at] + nth % each[at] * length.to_numpy()})

    ranked = numbered(pieces, "length", "rank").withColumn("at", place("length", "rank"))
    return ranked.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
