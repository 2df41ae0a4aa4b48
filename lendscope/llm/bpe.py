"""Byte-pair encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds every vocabulary token in a piece of text.
The encoder takes the longest token at each position, provided that it is
compatible with the one before: the merges must leave the boundary between
the two standing. If no token fits, it steps back and takes a shorter one. A
sequence whose neighbours are all compatible is exactly what the merge rules
produce, and each position fails once at most, so the work grows with the
length of the piece.

Decoding looks ids up in one array of token bytes and an array of offsets.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from lendscope.llm.common import with_arrow_columns
from lendscope.llm.text_chunks import ChunkEncoder

#: Stands for the end-of-word suffix; the byte alphabet has no such character.
END = "\x00"
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BacktrackingEncoder:
    """Encodes as the merge rules of a ``tokenizers`` BPE file do."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError(f"{path} holds no plain BPE model")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens with special matching rules")
        self.tools = Tokenizer.from_file(path)
        self.suffix = model.get("end_of_word_suffix") or ""
        ids = {self._marked(token): i for token, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

        self.length = dict.fromkeys(ids.values(), 0) | {i: len(token) for token, i in ids.items()}
        self.rank = dict.fromkeys(ids.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, both = ids[self._marked(left)], ids[self._marked(right)], ids[self._marked(left + right)]
            if both in self.halves or max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError(f"{path}: merge {rank} doesn't follow from earlier ones")
            self.rank[both], self.halves[both], self.merged[a, b] = rank, (a, b), rank
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            self.matches.add_word(token, i)
        self.matches.make_automaton()
        self.compatible = lru_cache(500_000)(self._compatible)

    def _marked(self, token: str) -> str:
        return token[:-len(self.suffix)] + END if self.suffix and token.endswith(self.suffix) else token

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge would have crossed the boundary between two neighbouring tokens.

        The merges are undone from the last to the first. At each stage two parts face each other; if
        a rule joins them and comes before the rules that put them into their own tokens, it would
        have been applied. Of equal rules the leftmost match goes first.
        """
        left_until = right_until = NEVER
        while True:
            rule = self.merged.get((left, right))
            if rule is not None and rule < left_until and rule <= right_until:
                return False
            made_left, made_right = self.rank[left], self.rank[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self.halves[left][1]
            else:
                right_until, right = made_right, self.halves[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, written in the byte alphabet."""
        piece += END if self.suffix else ""
        size, length = len(piece), self.length
        starts: list[list[int]] = [[] for _ in range(size)]
        for last, token in self.matches.iter(piece):
            starts[last + 1 - length[token]].append(token)  # shorter ones come first
        chosen: list[int] = []
        failed, at = set(), 0
        while at < size:
            options = starts[at]
            while options:
                token = options.pop()
                if at + length[token] not in failed and (not chosen or self.compatible(chosen[-1], token)):
                    chosen.append(token)
                    at += length[token]
                    break
            else:
                if not chosen:
                    raise ValueError(f"the vocabulary can't spell {piece!r}")
                failed.add(at)
                at -= length[chosen.pop()]
        return chosen

    def encode_chunk(self, chunk: str) -> list[int]:
        """Token ids of a text whose inner boundaries are those of the tokenizer."""
        found: list[int] = []
        for part in self.added_pattern.split(chunk) if self.added else [chunk]:
            if part in self.added:
                found.append(self.added[part])
            elif part:
                plain = self.tools.normalizer.normalize_str(part) if self.tools.normalizer else part
                for piece, _ in self.tools.pre_tokenizer.pre_tokenize_str(plain):
                    found += self.encode_piece(piece)
        return found

    def encode_many(self, chunks: list[str]) -> list[bytes]:
        return [np.array(self.encode_chunk(c), "<u4").tobytes() for c in chunks]


class OffsetDecoder:
    """Turns ids back into text with one byte array and one offset array."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_level = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        alphabet = byte_alphabet()
        pieces = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            pieces[i] = bytes(alphabet[c] for c in token) if self.byte_level else token.encode() + b" "
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        found = self.data[where].tobytes()
        return found.decode("utf-8", "replace") if self.byte_level else found[:-1].decode()


@lru_cache(2)
def load_coder(path: str) -> tuple[ChunkEncoder, OffsetDecoder]:
    """The encoder and decoder of a vocabulary file, built once for each Python worker."""
    return ChunkEncoder(BacktrackingEncoder(path).encode_many), OffsetDecoder(path)


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` to each row.

    ``vocabulary`` is the path of a ``tokenizers`` BPE file that every worker can read. Null texts
    count as empty and have no ids. Repeated rows stay, and so do all other columns; columns that
    already bear the names of the two new ones are replaced.
    """
    def make():
        encoder, decoder = load_coder(vocabulary)

        def compute(texts: list[str]) -> list[list]:
            ids = list(encoder(texts))
            return [ids, [decoder.decode(np.frombuffer(x, "<u4")) for x in ids]]
        return compute

    fields = StructType([StructField("token_ids", BinaryType()), StructField("decoded", StringType())])
    return with_arrow_columns(docs, text, fields, make)


def bpe_round_trip(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
