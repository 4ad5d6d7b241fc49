"""Fast encoding by a byte-level BPE vocabulary file, through its merge ranks."""

from __future__ import annotations

import functools
import json
from array import array

import numpy as np

from streamworks.llm.bpe import WORDS, byte_letters


class ByteTokenizer:
    """Encoder of whole texts. Token ids must grow with the merge ranks, as they do in files of this kind."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[*ranks.values()]] = [*map(len, ranks)]

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids; a special token's own string gives its id."""
        return array("i", self._encoding.encode(text, allowed_special="all")).tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Packed 32-bit ids; special tokens' strings are plain text."""
        return array("i", self._encoding.encode_ordinary(text)).tobytes()


@functools.cache
def load(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once per process."""
    return ByteTokenizer(path)
