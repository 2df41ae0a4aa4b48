"""Encode texts chunk by chunk and remember frequent chunks.

A chunk is a run of white space and the characters up to the next one. The
supported tokenizers never join a character with white space that follows
it, so the ids of a text are those of its chunks in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: The characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class ChunkEncoder:
    """Turns texts into bytes of token ids; ``encode_many`` encodes a list of chunks."""

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], remembered: int = 400_000):
        self.encode_many = encode_many
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        parts = [CHUNK.findall(x) for x in texts]
        fresh = list({c for p in parts for c in p if c not in self.known})
        self.known.update(zip(fresh, self.encode_many(fresh)))
        known = self.known
        for p in parts:
            yield b"".join([known[c] for c in p])
        # The first chunks seen are the frequent ones: later ones go once the memory is full.
        for c in fresh[:max(0, len(known) - self.remembered)]:
            del known[c]
