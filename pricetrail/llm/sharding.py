"""Spread documents over shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring, its virtual nodes. A document's id
hashes to a place on the ring and belongs to the next node clockwise. A shard
takes no more bytes than its bound; what would overflow it continues clockwise
to the next shard that has room. So the bound holds by construction, and when a
shard is added or grows full only documents near its nodes move.

The ring is cut into many small slots. Spark adds up the bytes of each slot, the
slots are dealt out, and each document follows its slot. The slots' number
depends on the shards alone. An id repeated so often that its slot is far above
the others has its rows spread over the slots that follow, so that no id can
outgrow a shard.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import numbered, stored, with_place

#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def _points(shards: int, nodes: int, slots: int) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node in ring order; a shard's points don't depend on the others."""
    def at(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]) % slots
    return sorted((at(s, n), s) for s in range(shards) for n in range(nodes))


def deal_slots(sizes: np.ndarray, shards: int, nodes: int, slack: float) -> np.ndarray:
    """The shard of every slot of the ring, from the slots' bytes.

    A slot belongs to the next node clockwise. One that would lift that shard above
    (1 + slack) times the mean goes on clockwise; if whole slots leave room
    nowhere, it goes to the emptiest shard.
    """
    points = _points(shards, nodes, len(sizes))
    places, owners = np.array(points).T
    home = np.searchsorted(places, np.arange(len(sizes))) % len(points)
    bound = (1 + slack) * sizes.sum() / shards
    load, out = np.zeros(shards), np.zeros(len(sizes), np.int64)
    for slot in np.lexsort((np.arange(len(sizes)), -sizes)):  # large slots first, so that small ones fill up
        clockwise = chain(range(home[slot], len(points)), range(home[slot]))
        shard = next((owners[n] for n in clockwise if load[owners[n]] + sizes[slot] <= bound), None)
        if shard is None:
            shard = load.argmin()
        out[slot] = shard
        load[shard] += sizes[slot]
    return out


def shard_documents(docs: DataFrame, shards: int = 40, nodes: int = 128, slots: int = 1 << 16,
                    slack: float = 0.002) -> DataFrame:
    """Assigns each document to a shard, with shard sizes in bytes near equal.

    Returns a row per row of `docs`: doc_id, size (UTF-8 bytes of the text and a
    fixed amount per row), text_crc32, shard (from 0) and slot (its number within
    the shard, without gaps from 0). A null text has no bytes; a null id is an id
    like any other. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    rows = rows.withColumn("ring", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    rows = stored(with_place(rows), "sizes")
    sizes = _slot_sizes(rows, slots)
    spread = np.maximum(1, sizes * slots / max(1, sizes.sum()) // 64).astype("int64")
    if spread.max() > 1:
        rows = rows.withColumn("ring", _spread(spread)("ring", F.xxhash64("row")))
        sizes = _slot_sizes(rows, slots)
    dealt = deal_slots(sizes, shards, nodes, slack)

    @F.pandas_udf("int")
    def shard_of(ring: pd.Series) -> pd.Series:
        return pd.Series(dealt[ring.to_numpy()])

    placed = rows.withColumn("shard", shard_of("ring"))
    return numbered(placed, "shard", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def _slot_sizes(rows: DataFrame, slots: int) -> np.ndarray:
    sizes = np.zeros(slots)
    for r in rows.groupBy("ring").agg(F.sum("size").alias("size")).collect():  # at most `slots` rows
        sizes[r["ring"]] = r["size"]
    return sizes


def _spread(spread: np.ndarray):
    @F.pandas_udf("int")
    def moved(ring: pd.Series, salt: pd.Series) -> pd.Series:
        at = ring.to_numpy()
        return pd.Series((at + salt.to_numpy() % spread[at]) % len(spread))
    return moved
