"""Token-id files: one zstandard frame per document and a trailing seek table.

A shard holds, for a run of documents in ascending doc_id order, one
independent zstandard frame per document (its ids as little-endian unsigned
32-bit integers), then a skippable frame with the doc_ids, then the seek table
of the public zstandard seekable format with one checksum per frame (the low
32 bits of XXH64 over the decompressed bytes). Any zstandard tool can decode a
shard, and a reader fetches and decompresses only the documents it asks for.

Rows with a null doc_id sort first; a null text is an empty document and still
gets the end id. Repeated doc_ids each keep a frame. An empty table makes no
shard and reads back as no rows. Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import PieceEncoder, batches_by_size, encode_texts
from .storage import new_folder, stored

# Values of the zstandard seekable format.
SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(2**63)  # stands for a null doc_id in a shard's index
ENCODED_BYTES = 2_000_000  # text encoded at once, about; it needs many times its size


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


class ShardWriter:
    """Writes one shard document by document; only the index stays in memory."""

    def __init__(self, sink, level: int = 1):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=level)
        self.doc_ids, self.table = array("q"), array("I")

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.sink.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.table.extend((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        index = self.doc_ids.tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index)
        self.table.extend((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = self.table.tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(entries) + 9) + entries)
        self.sink.write(struct.pack("<IBI", len(self.table) // 3, 0x80, SEEKABLE_MAGIC))
        self.sink.close()


class ShardReader:
    """Random access to one shard: reads the seek table first, then only the
    frames asked for, and checks each against its checksum."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != 0x80:
            raise ValueError("not a token file: its seek table is missing")
        table = np.frombuffer(source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.ends = table[:, 0].astype(np.int64).cumsum()
        self.table = table[:-1]
        self.doc_ids = np.frombuffer(source.read_at(int(table[-1, 0]) - 8, int(self.ends[-1] - table[-1, 0]) + 8), "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def lengths(self) -> np.ndarray:
        """Tokens of each document, from the seek table alone."""
        return self.table[:, 1].astype(np.int64) // 4

    def read(self, places: Iterable[int]) -> Iterator[np.ndarray]:
        for i in places:
            packed, size, check = map(int, self.table[i])
            ids = self.unpacker.decompress(self.source.read_at(packed, int(self.ends[i]) - packed), max_output_size=size)
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
                raise ValueError(f"checksum of document {self.doc_ids[i]} does not match")
            yield np.frombuffer(ids, "<u4")


class JoinedEncoder:
    """Encodes many pieces in one call of the tokenizer: they are joined to one
    text, and the known byte length of every token tells where each piece ends.
    Pieces that could merge with their neighbours are encoded alone."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        tokens = tokenizer.get_vocab()
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths[list(tokens.values())] = [len(t) for t in tokens]  # a byte-level token has one character a byte

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __call__(self, pieces: list[str]) -> list[bytes]:
        apart = [p[:1] not in (" ", "\n") or p[-1].isspace() for p in pieces]
        joined = [p for p, alone in zip(pieces, apart) if not alone]
        # Some pieces at a time, because the tokenizer needs far more memory than its text.
        ids = np.concatenate([self._ids("".join(joined[i : i + 5000])) for i in range(0, len(joined) + 1, 5000)])
        ends = np.cumsum([len(p.encode()) for p in joined], dtype=np.int64)
        cuts = np.concatenate(([0], np.searchsorted(self.lengths[ids].cumsum(), ends) + 1)) * 4
        packed = ids.tobytes()
        parts = (packed[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))
        return [self._ids(p).tobytes() if alone else next(parts) for p, alone in zip(pieces, apart)]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return PieceEncoder(JoinedEncoder(tokenizer))


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode docs (doc_id, text) into shards under folder, in ascending doc_id
    order. Returns the manifest: path, first_doc_id, documents, tokens. Each
    attempt of a task writes a file of its own name, and only files of finished
    tasks are in the manifest, so a retried task leaves no half shard behind."""
    end = struct.pack("<I", end_id)

    def write(batches):
        encoder, writer, first, tokens = _encoder(tokenizer_json), None, None, 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for at, texts in batches_by_size(batch.column(1), ENCODED_BYTES):
                starts, values = encode_texts(texts, encoder)
                for doc_id, a, b in zip(doc_ids[at:], starts.tolist(), starts[1:].tolist()):
                    ids = values[a:b].tobytes()
                    if writer is None:
                        fs, root = filesystem(folder)
                        fs.create_dir(root, recursive=True)
                        name, first = f"tokens-{uuid.uuid4().hex}.zst", doc_id
                        writer = ShardWriter(fs.open_output_stream(f"{root}/{name}", compression=None))
                    writer.add(doc_id, ids + end)
                    tokens += len(ids) // 4 + 1
        # This process waits for its next task, so memory that it keeps is missing to others.
        pa.default_memory_pool().release_unused()
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_doc_id": pa.array([first], pa.int64()), "documents": [len(writer.doc_ids)], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = ordered.mapInArrow(write, "path string, first_doc_id long, documents long, tokens long")
    return stored(manifest, "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before
    it), n_tokens and ids. The running total over shards sorts one row a shard."""
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fs, name = filesystem(path)
                with fs.open_input_file(name) as source:
                    reader = ShardReader(source)
                    lengths = reader.lengths()
                    starts = start + np.concatenate(([0], lengths.cumsum()))[:-1]
                    for i in range(0, len(lengths), 200):
                        part = slice(i, i + 200)
                        ids = list(reader.read(range(i, min(i + 200, len(lengths)))))
                        offsets = np.concatenate(([0], lengths[part].cumsum())).astype(np.int32)
                        doc_ids = reader.doc_ids[part]
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(starts[part]), pa.array(lengths[part]), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32)))], ["doc_id", "start", "n_tokens", "ids"])

    # By number, so that few rows with much work each aren't put together in one task.
    dealt = shards.select("path", "before").repartition(max(1, manifest.count()), "path")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids array<int>")


def token_file_digest(spark: SparkSession, docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write docs as token files, read them back and describe each document:
    doc_id, start, n_tokens and the crc32 of its ids as 32-bit little-endian integers."""
    import zlib

    manifest = write_token_files(docs, tokenizer_json, new_folder(spark, "tokens"))

    def digest(batches):
        for batch in batches:
            ids, lists = batch.column("ids"), []
            values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            lists = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(lists, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(manifest).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
