"""Byte-level BPE tokens inside Spark tasks.

The driver reads the vocabulary (about a megabyte) and ships it with the task, so executors need no
files.  Each Python worker builds its encoder once.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this family cut a text into pieces before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: Byte sequences with their ranks, and special tokens with their ids.
Vocabulary = tuple[bytes, tuple[tuple[str, int], ...]]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A file of byte sequences and ranks; by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR.

    Special tokens are those of the tokenizer description beside it (the same name with ``.json``), if there is one.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    described, special = os.path.splitext(path)[0] + ".json", ()
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            special = tuple((t["content"], t["id"]) for t in json.load(file).get("added_tokens", ()))
    with open(path, "rb") as file:
        return file.read(), special


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, np.ndarray]:
    words, special = vocabulary
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, words.splitlines())}
    tokens = ranks | {name.encode(): number for name, number in special}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, number in tokens.items():
        lengths[number] = len(token)
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(special)), lengths


def token_ids(vocabulary: Vocabulary, text: str | None) -> np.ndarray:
    """Ids of the whole text; the name of a special token in it is that token, null is empty."""
    if not text:
        return np.zeros(0, np.uint32)
    return _encoder(vocabulary)[0].encode_to_numpy(text, allowed_special="all")


def token_ends(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Where each token ends in the text's UTF-8 bytes."""
    return np.cumsum(_encoder(vocabulary)[1][ids])
