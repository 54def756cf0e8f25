"""Cutting text where byte-level BPE never merges, and encoding each piece once.

A byte-level BPE pre-tokenizer never joins a non-space character to the white
space that follows it, nor a letter to a mark or digit. Text can therefore be cut
into pieces (one optional space or line break and the characters up to the next
white space) whose encodings, joined, equal the encoding of the whole text.
Pieces repeat, so a bounded memory of encoded pieces replaces most of the
encoding work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word of common Latin letters is a piece without the marks that follow it;
# the lookahead leaves words that go on with other letters whole.
_PIECE = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^\W\d_])|[ \n]?\S+|\s+(?!\S)|\s")
# Python counts these four separators as white space, Unicode does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
# All white space of Unicode.
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_RAGGED = f"{_SPACE}{{3}}|{_SPACE}{{2}}$"
_JOINT = "\x01"  # marks a word that follows without a space


def split_pieces(text: str) -> list[str]:
    return [text] if any(c in text for c in _SEPARATORS) else _PIECE.findall(text)


class PieceEncoder:
    """Encodes distinct pieces through encode_many, which turns a list of pieces
    into packed little-endian 32-bit ids. At most `limit` short pieces are
    remembered; when they are too many, only those that were met again stay."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], limit: int = 300_000, longest: int = 48):
        self.encode_many, self.limit, self.longest = encode_many, limit, longest
        self.known: dict[str, bytes] = {}
        self.common: dict[str, bytes] = {}  # those of known that later texts held too

    def encode(self, pieces: list[str]) -> list[bytes]:
        out = list(map(self.known.get, pieces))
        new = [i for i, packed in enumerate(out) if packed is None]
        again = {piece: packed for piece, packed in zip(pieces, out) if packed is not None}
        self.common = self.common | again if len(self.common) < self.limit // 2 else again
        if len(self.known) + len(new) > self.limit:
            self.known = dict(self.common)
        for i, packed in zip(new, self.encode_many([pieces[i] for i in new])):
            out[i] = packed
            if len(pieces[i]) <= self.longest:
                self.known[pieces[i]] = packed
        return out


def batches_by_size(texts: pa.Array, most: int = 4_000_000):
    """(first, texts) slices of about `most` bytes and one text more at most; null texts are empty."""
    ends = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most)) + 1
        yield first, texts[first:end].fill_null("")
        first = end


def encode_texts(texts: pa.Array, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of each text begin (and the last ones end), and all ids.

    Texts are cut before every space, line break and mark that ends a word, and
    each distinct word is encoded once. White space of three characters in a row,
    or two at the end, can be one token, so texts that hold such are cut by a pattern.
    A word stands for itself if it starts with a line break, for what follows the
    joint if it starts with that, and else for a space and itself."""
    whole = pc.or_(pc.match_substring_regex(texts, _RAGGED), pc.match_substring(texts, _JOINT))
    opened = pc.binary_join_element_wise(_JOINT, texts.filter(pc.invert(whole)), "")
    parted = pc.replace_substring_regex(opened, "([a-z])([.,])", rf"\1 {_JOINT}\2")
    lists = pc.split_pattern(pc.replace_substring(parted, "\n", " \n"), " ")
    if ragged := texts.filter(whole).to_pylist():
        lists = pa.concat_arrays([lists, pa.array([[_JOINT + p for p in split_pieces(t)] for t in ragged], lists.type)])
        lists = lists.take(pa.array(np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))))
    words = lists.flatten().dictionary_encode()
    packed = encoder.encode([w if w[:1] == "\n" else w[1:] if w[:1] == _JOINT else " " + w for w in words.dictionary.to_numpy(zero_copy_only=False)])
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"))).take(words.indices)
    starts = ids.offsets.to_numpy()[np.concatenate(([0], lists.value_lengths().to_numpy().cumsum()))]
    return starts - starts[0], ids.flatten().to_numpy()
