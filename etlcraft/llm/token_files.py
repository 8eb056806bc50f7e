"""Token files with random access: directly addressable codes stored in Parquet.

A segment holds the ids of consecutive documents.  Each id is cut into 8-bit
chunks, lowest first.  Level 0 has the first chunk of every id and a bitmap
that says which ids go on; level 1 has the second chunk of those that do, and
so on.  A directory of ones before every 512th bit finds an id's place on the
next level, so any token is read without decoding what lies before it.

One segment is one row of a Parquet table: the folder can lie in any store that
Spark writes to, and a lost task is simply written again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlcraft.llm.tokens import default_tokenizer, encoder, forget_encoders
from etlcraft.session import new_work_location
from etlcraft.sources.tables import read_table

END = 2
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 500_000
_BLOCK = 64  # bytes of bitmap for each entry of the directory: 512 bits
_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint32)


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as directly addressable codes."""
    parts, left = [], ids.astype(np.uint32)
    while len(left) or not parts:
        more = left > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.concatenate([bitmap, np.zeros(-len(bitmap) % _BLOCK, np.uint8)])
        ones = _ONES[bitmap].reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
        directory = np.cumsum(ones, dtype=np.uint32) - ones
        parts.append(struct.pack("<I", len(left)) + left.astype(np.uint8).tobytes() + bitmap.tobytes() + directory.astype("<u4").tobytes())
        left = left[more] >> 8
    return struct.pack("<B", len(parts)) + b"".join(parts)


class TokenCodes:
    """Random access to what ``encode_ids`` wrote."""

    def __init__(self, raw: bytes):
        self.levels, at = [], 1
        for _ in range(raw[0]):
            n, = struct.unpack_from("<I", raw, at)
            blocks = -(-n // (8 * _BLOCK))
            chunks = np.frombuffer(raw, np.uint8, n, at + 4)
            bitmap = np.frombuffer(raw, np.uint8, blocks * _BLOCK, at + 4 + n)
            self.levels.append((chunks, bitmap, np.frombuffer(raw, "<u4", blocks, at + 4 + n + blocks * _BLOCK)))
            at += 4 + n + blocks * (_BLOCK + 4)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, at: int) -> int:
        """Ones before bit ``at``."""
        _, bitmap, directory = self.levels[level]
        block, byte = at // (8 * _BLOCK), at // 8
        if block == len(directory):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        part = int(bitmap[byte]) & ((1 << at % 8) - 1)
        return int(directory[block]) + int(_ONES[bitmap[block * _BLOCK:byte]].sum()) + part.bit_count()

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; only their own chunks are read."""
        found = np.zeros(max(0, stop - start), dtype=np.uint32)
        rows = np.arange(len(found))
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start >= stop:
                break
            found[rows] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start]
            rows = rows[bits.astype(bool)]
            start = self._rank(level, start) if len(rows) else 0
            stop = start + len(rows)
        return found

    def __getitem__(self, at: int) -> int:
        return int(self.slice(at, at + 1)[0])


def write_token_files(docs: DataFrame, location: str, tokenizer: str | None = None, end: int = END, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write segments in ascending doc_id order to ``location``.

    Each document ends with id ``end``; a null text is empty.  A null doc_id
    comes first.  Rows that share a doc_id follow each other, ordered by text.
    """
    path = tokenizer or default_tokenizer()
    last = np.array([end], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        keys: list[pa.Array] = []
        size = 0

        def close() -> pa.RecordBatch:
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            codes = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            one = pa.array([0, len(ids)], pa.int32())
            key = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size], pa.int64()), pa.ListArray.from_arrays(one, key), pa.ListArray.from_arrays(one, lengths), pa.array([codes], pa.binary())], names)

        for batch in batches:
            first = 0  # row of the batch whose doc_id the open segment still lacks
            for row, own in enumerate(encoder(path).encode_column(batch["text"])):
                ids.append(own + last)
                size += len(own) // 4 + 1
                if size >= segment_ids:
                    keys.append(batch["doc_id"].slice(first, row + 1 - first))
                    yield close()
                    ids, keys, size, number, first = [], [], 0, number + 1, row + 1
            # copied, as a slice would keep the texts of the whole batch in memory
            keys.append(batch["doc_id"].take(pa.array(range(first, len(batch)), pa.int64())))
        if ids:
            yield close()

    names = ["part", "segment", "n_ids", "doc_ids", "lengths", "codes"]
    kind = dict(docs.dtypes)["doc_id"]
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, f"part int, segment int, n_ids long, doc_ids array<{kind}>, lengths array<long>, codes binary").write.option("compression", "zstd").parquet(location)


def read_token_files(spark: SparkSession, location: str, with_ids: bool = False) -> DataFrame:
    """One row per document in ``location``: doc_id, start, n_tokens, ids_crc32, and its ids if asked for."""
    stored = spark.read.parquet(location)
    kind = dict(stored.dtypes)["doc_ids"][6:-1]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()  # the worker may have written the files before
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch["lengths"][row].values.to_numpy()
                codes = TokenCodes(batch["codes"][row].as_py())
                starts = np.cumsum(lengths) - lengths
                whole = memoryview(codes.slice(0, len(codes)).astype("<u4", copy=False).tobytes())
                ids = [whole[4 * a:4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                same = [pa.array(np.full(len(ids), batch[c][row].as_py(), np.int32)) for c in ("part", "segment")]
                crc = pa.array([zlib.crc32(x) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([*same, batch["doc_ids"][row].values, pa.array(starts), pa.array(lengths), crc] + [pa.array(ids, pa.binary())] * with_ids, names)

    names = ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    found = stored.select("part", "segment", "doc_ids", "lengths", "codes").mapInArrow(documents, f"part int, segment int, doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
    # ids before each part (a row for each written partition), then before each segment of the part
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_part_start"))
    inside = Window.partitionBy("part").orderBy("segment")
    bases = stored.select("part", "segment", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("_start")).join(parts, "part")
    columns = ["doc_id", (F.col("start") + F.col("_start") + F.col("_part_start")).alias("start"), "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return found.join(bases, ["part", "segment"]).select(*columns)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files and list the documents as read back from them."""
    location = new_work_location(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), location)
    return read_token_files(spark, location)
