"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's splitter runs out of stack on very long runs of blanks.
LONG_BLANKS = re.compile(r"\s{50000}")


class Encoder:
    """Encodes texts with the vocabulary files of ``folder``; special tokens' strings are plain text.

    tiktoken gives the same ids as tokenizers here, several times faster, so tokenizers only
    takes the texts that tiktoken cannot.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @cached_property
    def _fast(self):
        import tiktoken

        with open(os.path.join(self.folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _thorough(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, f"{VOCABULARY}.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        if LONG_BLANKS.search(text):
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(folder)
