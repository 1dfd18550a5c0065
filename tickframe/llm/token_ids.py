"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

# How the vocabulary splits text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The special token, whose id follows those of the ranks.
SPECIAL = "<|endoftext|>"


def vocabulary_path() -> str:
    """The vocabulary of 50,257 ids, as ranks, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file, which goes to the tasks."""
    with open(path or vocabulary_path(), "rb") as file:
        return file.read()


@cache
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def document_encoder(vocabulary: bytes, end_id: int) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids and ``end_id``, as unsigned 32-bit integers.

    A null text is empty. Where a text holds the string of the special token, it
    gets that token's id.
    """
    encode = _encoding(vocabulary).encode
    return lambda text: np.array([*encode(text or "", allowed_special="all"), end_id], np.uint32)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Starts and ends of a document's pieces: as few as can be, of which only the first may be shorter than ``capacity``."""
    ends = list(range((length - 1) % capacity + 1, length + 1, capacity))
    return list(zip([0, *ends], ends))
