"""Pack documents into training sequences of a fixed number of tokens.

Most sequences hold a few documents, so the packing is planned on the
histogram of lengths, not on documents.  Patterns of up to three lengths that
fill a sequence exactly are enumerated, non-negative least squares finds how
often to repeat each so that together they use up the histogram, the counts
are rounded, and best fit packs what is left.  The plan's size depends on the
sequence length alone; Spark then deals the documents to the planned places.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlcraft.llm.tokens import default_tokenizer, encoder
from etlcraft.session import materialize
from etlcraft.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
#: Pieces ranked by one window group; only sets how the ranking is spread.
SLICE_ROWS = 20_000


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 separator: int = SEPARATOR, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut only what exceeds ``capacity``.

    A document is its ids followed by ``separator``.  A longer one becomes
    pieces of ``capacity`` ids, the first of which takes the remainder.
    ``with_ids`` adds the ids as little-endian unsigned 32-bit integers.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder(path).encode_column(batch["text"])):
                ids += end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, size, capacity)]):
                    length = capacity if piece else first
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((row, piece, start, length, zlib.crc32(own), own if with_ids else b""))
            row, piece, start, length, crc, own = zip(*rows, strict=True) if rows else [()] * 6
            out = [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(out + [pa.array(own, pa.binary())] * with_ids, names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none), largest first, that sum to ``capacity``."""
    sizes = np.flatnonzero(present[:capacity + 1])
    sizes = sizes[sizes > 0]
    has = present[:capacity + 1].copy()
    has[0] = True
    found = [np.array([[capacity, 0, 0]])] if has[capacity] else []
    for a in sizes[sizes < capacity].tolist():
        b = np.concatenate([[0], sizes])
        b = b[(b <= a) & (capacity - a - b <= a) & (capacity - a - b >= 0)]
        c = capacity - a - b
        keep = has[c] & (c <= b)
        if keep.any():
            found.append(np.column_stack([np.full(keep.sum(), a), b[keep], c[keep]]))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def fit_patterns(patterns: np.ndarray, histogram: np.ndarray, steps: int = 120) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - histogram|, by accelerated projected gradient."""
    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], weights=x, minlength=len(histogram)) for k in range(3))
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    degree = used(np.ones(len(patterns)))
    # a bound on the curvature seen by each pattern: how many patterns share its lengths
    rate = 1 / np.maximum(1, 3 * degree[patterns].max(axis=1))
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        gap = target - used(ahead)
        new = np.maximum(0, ahead + rate * gap[patterns].sum(axis=1))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def plan_packing(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences), using each length as often as it occurs."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns = _patterns(left > 0, capacity)
    if len(patterns):
        # rounding the running sum keeps the total where most counts are below one
        whole = np.diff(np.floor(np.concatenate([[0], np.cumsum(fit_patterns(patterns, left))])))
        for k in np.flatnonzero(whole):
            lengths = tuple(int(v) for v in patterns[k] if v)
            times = min(int(whole[k]), *(int(left[v]) // lengths.count(v) for v in lengths))
            if times > 0:
                plan.append((lengths, times))
                for v in lengths:
                    left[v] -= times
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled together."""
    rooms: list[int] = []  # sorted free spaces that open sequences have
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(room: int, lengths: tuple[int, ...], times: int) -> None:
        if room not in open_:
            bisect.insort(rooms, room)
            open_[room] = []
        open_[room].append((lengths, times))

    for size in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[size])
        while todo:
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                each = min(capacity // size, todo)
                put(capacity - each * size, (size,) * each, todo // each)
                todo -= todo // each * each
                continue
            room = rooms[at]
            lengths, times = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // size, todo)
            filled = min(times, todo // each)
            put(room - each * size, lengths + (size,) * each, filled)
            if times > filled:
                put(room, lengths, times - filled)
            todo -= filled * each
    return [x for group in open_.values() for x in group]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, start, length, ...).

    Every piece is placed once; the pieces of a sequence lie side by side from
    offset 0.  Repeated rows are separate pieces, and an empty input gives an
    empty result.  ``pieces`` is read several times: pass a stored table.
    """
    slices = 1 + pieces.count() // SLICE_ROWS
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    sliced = pieces.select(*own, F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(slices)).alias("_slice"))
    counts = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():  # at most one row per length
        histogram[length] = n

    first, taken, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for lengths, times in plan_packing(histogram, capacity):
        offset = 0
        for v in lengths:
            first.append((v, taken[v], sequence, offset))
            taken[v] += times
            offset += v
        sequence += times
    places = np.array(sorted(first), dtype=np.int64).reshape(-1, 4)
    starts = (places[:, 0] << 44) + places[:, 1]

    before = counts.select("length", "_slice", (F.sum("_n").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_n")).alias("_before"))
    order = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = sliced.withColumn("_rank", F.row_number().over(order)).join(before, ["length", "_slice"])
    ranked = ranked.select(*own, (F.col("_before") + F.col("_rank") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["sequence_id"].to_numpy()
            row = places[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], batch.schema.names)

    return ranked.mapInArrow(place, ranked.schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents``, tokenized and packed into sequences of 2048 ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(materialize(token_pieces(docs), "token-pieces"))
