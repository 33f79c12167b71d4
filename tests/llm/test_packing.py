import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetrail.llm.packing import pack, plan_places
from pricetrail.sources.tables import read_input

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def check(docs, capacity):
    """Every document is whole, every sequence gapless; returns the number of sequences."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = sorted([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in docs.collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, RANKS, capacity=capacity).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= capacity and r["ids_crc32"] == zlib.crc32(r["ids"])
        pieces[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = []
    for rows in pieces.values():
        rows.sort()
        copies = sum(piece == 0 for piece, _, _ in rows)
        rows = rows[::copies]
        text = []
        for nth, (piece, start, ids) in enumerate(rows):
            assert (piece, start) == (nth, len(text))
            assert len(ids) == capacity or nth == 0
            text += ids
        texts += [text] * copies
    assert sorted(texts) == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(map(len, expected))


def test_odd_rows(spark):
    docs = spark.createDataFrame([  # made up, also the texts that hold a control token
        (1, None, 5), (2, "", 5), (3, "word " * 100, 5), (4, "same text", 5), (4, "same text", 5), (5, "same text", 5),
        (None, "no id", 5), (6, "a" * 3000, 5), (7, "<|endoftext|> is text, Éé 漢字", 5),
        (8, "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", 5),
    ], "doc_id long, text string, length int")
    check(docs, 16)
    assert pack(docs.limit(0), RANKS).count() == 0


def test_given_documents_fill_their_sequences(spark, sf0001):
    sequences, ids = check(read_input(spark, sf0001, "documents"), 1024)
    assert sequences <= 1.02 * ids / 1024 + 1


@pytest.mark.parametrize("seed", range(20))
def test_rounds_match_best_fit_piece_by_piece(seed):
    capacity = 50
    lengths = np.random.default_rng(seed).integers(1, capacity + 1, 300)
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gaps.append((min(fits) if fits else capacity) - length)
        if fits:
            gaps.remove(min(fits))
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan = plan_places(counts, capacity)
    ends = [(r.first + n // r.each) for i, r in enumerate(plan.itertuples()) for n in range(
        (plan["rank"][i + 1] if i + 1 < len(plan) and plan["length"][i + 1] == r.length else counts[r.length]) - r.rank)]
    assert len(ends) == 300 and len(set(ends)) == len(gaps)


def test_a_text_of_white_space_alone(spark):
    docs = spark.createDataFrame([(1, " " * 2_000_000), (2, "a" + "\n" * 1_300_000), (3, "b")], "doc_id long, text string")
    check(docs, 1024)
