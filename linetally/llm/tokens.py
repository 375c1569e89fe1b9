"""Byte-level BPE tokenizers loaded from a vocabulary file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import tiktoken

# How texts are cut before pairs are merged, as the vocabularies expect it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The English vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_vocabulary(path: str) -> bytes:
    """The file's content, read once by the caller and sent to the tasks with their code."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """Control strings in texts are ordinary text to this tokenizer."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
