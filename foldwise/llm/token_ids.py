"""Token ids of whole texts from a byte-level vocabulary."""

from __future__ import annotations

import base64
import re

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space of the split pattern, so many times that the pattern could not step back over it.
LONG_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class TokenEncoder:
    """Encodes a text with a byte-level BPE rank file; ``<|endoftext|>`` in a text becomes its own id."""

    def __init__(self, rank_file: str):
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
        self.unsplit = Encoding("white-space", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str, end_id: int) -> np.ndarray:
        """Unsigned 32-bit ids of ``text``, then ``end_id``."""
        parts, at = [], 0
        for white in LONG_WHITE.finditer(text):
            # the last white space before a word belongs to the word
            end = white.end() - (white.end() < len(text) and not text.startswith(END_OF_TEXT, white.end()))
            parts += [self.encoding.encode_to_numpy(text[at:white.start()], allowed_special="all"),
                      self.unsplit.encode_to_numpy(text[white.start():end])]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], allowed_special="all"), np.array([end_id], np.uint32)])
