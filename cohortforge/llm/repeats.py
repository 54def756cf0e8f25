"""Removing long byte strings that repeat anywhere in a corpus.

A byte goes if it lies in a string of `length` bytes that also starts somewhere
else, in the same document or another. Strings are judged on the input, so all
of their copies go.

1. Every window of `length` bytes is filed under its anchor: the 64-byte string
   in it of least hash. Neighbouring windows with one anchor form a stretch.
   Equal windows have equal anchors, so they meet under the same key.
2. Equal stretches are counted as one. A stretch whose anchor occurs once is
   dropped; of the others one copy of the text is fetched.
3. A task takes all stretches of some anchors and cuts them into phrases where
   the content says so. A suffix array of the phrases tells how far each place
   matches another; a window whose whole phrases match nowhere is ruled out.
   What is left is compared exactly by 64-bit fingerprints.
4. An anchor inside a footer or licence line has as many different stretches as
   there are texts around it. If they are too long for one task, their windows
   are dealt out by fingerprint instead: equal windows still meet.

The documents' text is shuffled twice, everything else is small numbers.

A null text is an empty one. Rows that are equal in doc_id and text are two
copies of each other. A null doc_id is allowed. Texts shorter than `length`
keep all bytes. Columns of other names pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import schema_with, with_columns
from .storage import stored
from .suffix_order import longest_shared, suffix_array

ANCHOR, CUT = 64, 8  # bytes of an anchor, and of the string that decides on a phrase cut
CHUNK = 1 << 17  # windows looked at together, which bounds memory for very long texts
BLOCK = 1 << 21  # bytes of stretches sorted together, and one anchor's more at most
LARGE = 1 << 20  # bytes of different stretches from which an anchor's windows are dealt out


class Fingerprints:
    """64-bit polynomial fingerprints of all substrings of a byte array."""

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 2**64)
    BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = 1 << (len(data) + 1).bit_length()
            for name, base in (("powers", self.BASE), ("inverses", self.INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(Fingerprints, name, np.cumprod(table, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.BYTES[data] * self.powers[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """Of every substring of `size` bytes."""
        return self._mixed((self.sums[size:] - self.sums[:-size]) * self.inverses[: len(self.sums) - size])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of `width` neighbours, by doubling."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    return least


def stretches(text: bytes, length: int):
    """(anchor, string, start, windows) arrays of a text, a chunk at a time."""
    data = np.frombuffer(text, np.uint8)
    for first in range(0, len(data) - length + 1, CHUNK):
        prints = Fingerprints(data[first : first + CHUNK + length - 1])
        hashes = prints.all(ANCHOR)
        # The low bits hold the place, so that the first of equal anchors in a window is taken.
        bits = np.uint64((CHUNK + length).bit_length())
        placed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        least = least_in_windows(placed, length - ANCHOR + 1)
        starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        ends = np.append(starts[1:], len(least))
        anchors = hashes[(least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
        yield anchors, prints.of(starts, ends - 1 + length), starts + first, ends - starts


def window_places(texts: list[bytes], length: int):
    """The joined texts, where each begins, and for every window its text and its place in it."""
    sizes = np.array([len(t) for t in texts])
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, owner, within


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int):
    """For stretches that hold every anchor's whole group: (stretch, first, end)
    arrays, one entry for each run of windows that occur elsewhere."""
    data, offsets, owner, within = window_places(texts, length)
    sizes = np.array([len(t) for t in texts])
    windows = sizes - length + 1
    starts = offsets[owner] + within
    prints = Fingerprints(data)
    # Phrase cuts: about every 64th place, chosen by the bytes that follow it.
    is_cut = np.append((prints.all(CUT) & np.uint64(63)) == 0, np.zeros(CUT, bool))
    string_of = np.repeat(np.arange(len(texts)), sizes)
    cuts = np.flatnonzero(is_cut)
    cuts = cuts[cuts + CUT <= (offsets + sizes)[string_of[cuts]]]
    before = np.zeros(len(data) + 1, np.int64)  # cuts before each place
    before[cuts + 1] = 1
    before = before.cumsum()
    possible = np.ones(len(starts), bool)
    if len(cuts):
        followed = np.append(string_of[cuts[1:]] == string_of[cuts[:-1]], False)
        phrases = np.zeros(len(cuts), np.int64)  # 0 ends a string
        at = np.flatnonzero(followed)
        phrases[at] = np.unique(prints.of(cuts[at], cuts[at + 1] + CUT), return_inverse=True)[1] + 1
        first, last = before[starts], before[starts + length - CUT + 1] - 1
        needed = last - first
        matched = longest_shared(phrases, suffix_array(phrases), 0, int(needed.max(initial=0)))
        possible = (needed <= 0) | (matched[np.minimum(first, len(cuts) - 1)] >= needed) | (copies[owner] > 1)
    repeated = copies[owner] > 1
    rest = np.flatnonzero(possible)
    _, same, counts = np.unique(prints.of(starts[rest], starts[rest] + length), return_inverse=True, return_counts=True)
    repeated[rest] |= counts[same] > 1
    opens = np.flatnonzero(repeated & ((within == 0) | ~np.append(False, repeated[:-1])))
    closes = np.flatnonzero(repeated & ((within == windows[owner] - 1) | ~np.append(repeated[1:], False)))
    return owner[opens], within[opens], within[closes] + 1


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """key and spans (start, end in bytes) of every document with repeated strings.
    key: struct of doc_id and the hash of the text, which document_key() gives."""
    keyed = docs.select(document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))

    def find(batches):
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                for anchor, string, start, windows in stretches(text.as_buffer().to_pybytes(), length):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(start), i))), pa.array(anchor.view(np.int64)), pa.array(string.view(np.int64)), pa.array(start), pa.array(windows)], ["key", "anchor", "string", "start", "windows"])

    places = stored(keyed.mapInArrow(find, "key struct<doc_id:bigint,mark:bigint>, anchor long, string long, start long, windows long"), "stretches")
    strings = places.groupBy("anchor", "string").agg(F.count("*").alias("copies"), F.first("key").alias("key"), F.first("start").alias("start"), F.first("windows").alias("windows"))
    anchors = strings.groupBy("anchor").agg(F.sum("copies").alias("copies"), (F.sum(F.col("windows") + (length - 1)) > LARGE).alias("large")).where("copies > 1").select("anchor", "large")
    wanted = stored(strings.join(anchors, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "string", "copies", "start", "windows", "large")).alias("wanted")), "wanted-stretches")

    def fetch(batches):
        for batch in batches:
            for text, asked in zip(batch.column(0), batch.column(1)):
                text, rows = text.as_buffer().to_pybytes(), pa.array(asked.values).flatten()
                pieces = pa.array([text[a : a + n + length - 1] for a, n in zip(rows[3].to_pylist(), rows[4].to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows[:3], pieces, rows[5]], ["anchor", "string", "copies", "piece", "large"])

    fetched = stored(keyed.join(wanted, "key").select("text", "wanted").mapInArrow(fetch, "anchor long, string long, copies long, piece binary, large boolean"), "stretch-texts")

    def judge(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK and row[0] != held[-1][0]:
                    yield judged(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield judged(held)

    def judged(rows):
        owner, first, end = repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]), length)
        anchor, string = (np.array([r[i] for r in rows], np.int64)[owner] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, string, first, end)], ["anchor", "string", "first", "end"])

    def spread(batches):
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                data, offsets, owner, within = window_places(part.column(3).to_pylist(), length)
                starts = offsets[owner] + within
                prints = Fingerprints(data).of(starts, starts + length)
                yield pa.RecordBatch.from_arrays([*(part.column(k).take(pa.array(owner)) for k in range(3)), pa.array(within), pa.array(prints.view(np.int64))], ["anchor", "string", "copies", "place", "print"])

    def runs(batches):
        for batch in batches:
            if len(batch):
                places = batch.column(2).flatten().to_numpy()
                owner = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
                opens = np.flatnonzero(np.append(True, (places[1:] != places[:-1] + 1) | (owner[1:] != owner[:-1])))
                ends = places[np.append(opens[1:], len(places)) - 1] + 1
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(owner[opens])) for k in range(2)), pa.array(places[opens]), pa.array(ends)], ["anchor", "string", "first", "end"])

    kind = "anchor long, string long, first long, end long"
    windows = fetched.where("large").mapInArrow(spread, "anchor long, string long, copies long, place long, print long")
    # Written first: the planner then knows its true size and broadcasts it only if it is small.
    again = stored(windows.groupBy("print").agg(F.sum("copies").alias("copies")).where("copies > 1").select("print"), "repeated-prints")
    dealt = windows.join(again, "print").groupBy("anchor", "string").agg(F.sort_array(F.collect_list("place")).alias("places")).mapInArrow(runs, kind)
    whole = fetched.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(judge, kind)
    found = stored(whole.union(dealt), "repeated-windows")
    spans = places.join(found, ["anchor", "string"]).select("key", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end") + (length - 1)).alias("end")).alias("span"))
    return stored(spans.groupBy("key").agg(F.collect_list("span").alias("spans")), "repeated-spans")


def document_key() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def without_repeats(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """docs with n_bytes, n_removed, n_spans and kept: the bytes left of each text.
    With as_text, kept is text: characters that a cut has split are left out."""
    spans = repeated_spans(docs, length).toDF("_key", "_spans")  # names that the input is not likely to have
    joined = docs.withColumn("_key", document_key()).join(spans, "_key", "left").drop("_key")
    new = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "string" if as_text else "binary"}

    def cut(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.slice(first, 500), []
                for text, spans in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                    data, at, kept = (text or "").encode(), 0, []
                    runs = merged([(s["start"], s["end"]) for s in spans or ()])
                    for a, b in runs:
                        kept.append(data[at:a])
                        at = b
                    left = b"".join([*kept, data[at:]])
                    rows.append((len(data), sum(b - a for a, b in runs), len(runs), left.decode(errors="ignore") if as_text else left))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
                yield with_columns(part, {n: pa.array(c, k) for n, c, k in zip(new, zip(*rows), kinds)}).drop_columns(["_spans"])

    return joined.mapInArrow(cut, schema_with(joined, new, without=("_spans",)))
