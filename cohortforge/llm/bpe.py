"""Byte-level BPE encoding and decoding from a rank file.

Each match of the split pattern is encoded on its own. A minimal perfect hash
over the vocabulary answers matches that are one token; every other match is
merged pair by pair, lowest rank first and leftmost on ties, with a heap of
candidate pairs over a linked list of its bytes. Time per match is
O(n log n), so a very long unbroken text is safe.

A null text is encoded as an empty one: an empty id list. Decoding an id list
gives back the exact bytes. All other columns pass through unchanged.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame

from .frames import schema_with, with_columns
from .pieces import PieceEncoder, batches_by_size, encode_texts

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MASK = 2**64 - 1


class PerfectHash:
    """A minimal perfect hash from each of n distinct keys to its own slot of n.

    Keys fall into buckets by their hash. Buckets, largest first, each try
    displacements until all their keys land in free slots; a bucket of one key
    stores its free slot outright."""

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), max(1, len(keys) // 3)
        held: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            held[h % self.buckets].append(i)
        self.moves, slots = [0] * self.buckets, [-1] * self.n
        order = sorted(range(self.buckets), key=lambda b: -len(held[b]))
        free = None
        for b in order:
            if len(held[b]) > 1:
                move = 1
                while True:
                    landed = [self._slot(hashes[i], move) for i in held[b]]
                    if len(set(landed)) == len(landed) and all(slots[s] < 0 for s in landed):
                        break
                    move += 1
                self.moves[b] = move
            elif held[b]:
                free = free if free is not None else iter([s for s in range(self.n) if slots[s] < 0])
                landed = [next(free)]
                self.moves[b] = -1 - landed[0]
            else:
                continue
            for i, s in zip(held[b], landed):
                slots[s] = i
        self.keys = [keys[i] for i in slots]
        self.order = slots

    def _slot(self, h: int, move: int) -> int:
        return (((h ^ (move * 0x9E3779B97F4A7C15 & _MASK)) * 0xD6E8FEB86659FD93 & _MASK) >> 32) * self.n >> 32

    def find(self, key: bytes) -> int:
        """The position of key among the keys given, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % self.buckets]
        slot = -1 - move if move < 0 else self._slot(h, move)
        return self.order[slot] if self.keys[slot] == key else -1


class BytePairCodec:
    """Encodes and decodes with the ranks of a rank file (base64 token and rank a line)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = [line.split() for line in rank_file.splitlines() if line]
        self.tokens = [base64.b64decode(token) for token, _ in lines]
        self.ids = [int(rank) for _, rank in lines]
        ranks = dict(zip(self.tokens, self.ids))
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # Every two tokens that make a third one when joined.
        self.pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.whole, self.split = PerfectHash(self.tokens), regex.compile(pattern)
        by_id = dict(zip(self.ids, self.tokens))
        self.table = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.large_binary())

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a match that is not itself a token."""
        pairs, n = self.pairs, len(piece)
        part = [self.bytes[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The token that each part makes with the next one, or -1.
        makes = [pairs.get(a << 32 | b, -1) for a, b in zip(part, part[1:])]
        makes.append(-1)
        # token * n + position orders pairs by rank, then leftmost first
        heap = [token * n + i for i, token in enumerate(makes) if token >= 0]
        heapify(heap)
        while heap:
            token, i = divmod(heappop(heap), n)
            if makes[i] != token:
                continue  # one of the two has been merged since
            j = after[i]
            part[i], part[j], makes[j] = token, -1, -1
            k = after[i] = after[j]
            makes[i] = -1
            if k < n:
                before[k] = i
                if (made := pairs.get(token << 32 | part[k])) is not None:
                    makes[i] = made
                    heappush(heap, made * n + i)
            if (h := before[i]) >= 0:
                makes[h] = made = pairs.get(part[h] << 32 | token, -1)
                if made >= 0:
                    heappush(heap, made * n + h)
        return [p for p in part if p >= 0]

    def encode_match(self, match: bytes) -> list[int]:
        at = self.whole.find(match)
        return [self.ids[at]] if at >= 0 else self.merge(match)

    def encode_pieces(self, pieces: list[str]):
        for piece in pieces:
            ids = array("I")
            for match in self.split.findall(piece):
                ids.extend(self.encode_match(match.encode()))
            yield ids.tobytes()

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list."""
        tokens = self.table.take(lists.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the rank file")
        # The tokens lie side by side, so a text is the stretch from its first token to its last.
        ends = np.concatenate(([0], lists.value_lengths().fill_null(0).to_numpy().cumsum()))
        offsets = pa.array(np.frombuffer(tokens.buffers()[1], np.int64)[ends + tokens.offset])
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, offsets.buffers()[1], tokens.buffers()[2]])
        return pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> tuple[BytePairCodec, PieceEncoder]:
    codec = BytePairCodec(rank_file)
    return codec, PieceEncoder(codec.encode_pieces)


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """docs with the token ids of column `text` in column `ids` (replaced if present)."""

    def run(batches):
        _, encoder = _codec(rank_file)
        for batch in batches:
            for first, texts in batches_by_size(batch.column(text)):
                starts, values = encode_texts(texts, encoder)
                yield with_columns(batch.slice(first, len(texts)), {ids: pa.ListArray.from_arrays(starts, pa.array(values))})

    return docs.mapInArrow(run, schema_with(docs, {ids: "array<int>"}))


def decode(docs: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """docs with the bytes that column `ids` stands for in column `decoded`; a null list gives null."""

    def run(batches):
        codec, _ = _codec(rank_file)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                yield with_columns(part, {decoded: codec.decode(part.column(ids))})

    return docs.mapInArrow(run, schema_with(docs, {decoded: "binary"}))
