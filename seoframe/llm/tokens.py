"""Byte-level BPE token ids of whole texts, from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How this family of tokenizers splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's text, to ship to tasks: executors need not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder that gives the same ids as the tokenizer itself.

    In such a vocabulary ids rise in the order of the merges, and bytes appear
    as printable characters: those that print stand for themselves, the others
    for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    tokenizer = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in tokenizer["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _plain_tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer  # seldom needed, and large for every task to hold

    return Tokenizer.from_str(tokenizer_json)


def token_ids(tokenizer_json: str, text: str) -> np.ndarray:
    """Ids of a text.  The fast encoder gives up on about a million white-space characters in a row; the
    tokenizer itself then takes over, for that text alone."""
    try:
        return encoding(tokenizer_json).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_plain_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)
