"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The control token. It is in no rank file; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (base64 token and rank per line), loaded once
    per Python worker. Encode with `allowed_special="all"`, so that the control token
    in a text is one id, as the vocabulary has it."""
    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(Path(ranks_file).stem, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _slower(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def token_ids(ranks_file: str, text: str) -> list[int]:
    """Ids of a whole text. The fast tokenizer gives up on a million white spaces in a
    row; such texts go to the slower one, whose file lies beside the ranks as .json."""
    try:
        return load(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return _slower(str(Path(ranks_file).with_suffix(".json"))).encode(text, add_special_tokens=False).ids
