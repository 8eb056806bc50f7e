"""Remove passages that an earlier document already holds, to the byte.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller doc_id.  Comparing all such windows takes a suffix array
of the collection; it is built in many independent parts.  A window belongs to
the part that its smallest hashed 20-byte piece names, so equal windows always
meet.  Neighbouring windows mostly name the same piece and travel as one string.

1. Each block of documents sends the names it has, and learns which of them
   other documents have too.
2. It sends only the strings of those, once for all its documents.
3. Each part builds the Burrows-Wheeler transform and common prefixes of its
   strings column by column, and answers with the smallest document of each window.
4. The block cuts its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.llm.collection_bwt import least_owner_of_windows
from etlcraft.llm.shingles import mixed, substring_hashes
from etlcraft.sources.tables import read_table

WIDTH = 50
PIECE = 20
#: Text in a block, and in one step within it.
BLOCK_BYTES = 4_000_000
STEP_BYTES = 500_000
#: Strings whose transform is built at once.
PART_STRINGS = 2000
_LAST = np.iinfo(np.int64).max
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Runs(NamedTuple):
    """Neighbouring windows with the same name, in some of a block's documents."""

    raw: np.ndarray  # the documents' bytes, each followed by 0xFF
    first: int  # number of the first document
    ends: np.ndarray  # where each document ends in raw
    start: np.ndarray  # of each run: its first window
    windows: np.ndarray
    name: np.ndarray
    doc: np.ndarray  # its document, from first


def window_runs(texts: list[bytes], width: int = WIDTH) -> Iterator[Runs]:
    """The runs of all windows of ``texts``, a few texts at a time."""
    at, span = 0, width - PIECE + 1
    while at < len(texts):
        size, stop = 0, at
        while stop < len(texts) and (stop == at or size + len(texts[stop]) < STEP_BYTES):
            size += len(texts[stop]) + 1
            stop += 1
        raw = np.frombuffer(b"\xff".join(texts[at:stop]) + b"\xff", np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts[at:stop]]) - 1
        n = max(0, len(raw) - width)
        two = raw.astype(np.uint64)
        two = two[:-1] | (two[1:] << np.uint64(8))
        four = two[:-2] | (two[2:] << np.uint64(16))
        eight = four[:-4] | (four[4:] << np.uint64(32))
        pieces = max(0, len(raw) - PIECE + 1)
        low = mixed(eight[:pieces] * _FACTORS[0] + eight[8:8 + pieces] * _FACTORS[1] + four[16:16 + pieces] * _FACTORS[2])
        reach = 1
        while 2 * reach <= span:  # the least of the next 1, 2, 4, ... pieces
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        low = np.minimum(low[:n], low[span - reach:span - reach + n])
        doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))[:n]
        inside = ends[doc] - np.arange(n) >= width
        head = inside.copy()
        head[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
        start = np.flatnonzero(head)
        stops = np.flatnonzero(inside & ~np.append(inside[1:] & ~head[1:], False)) + 1
        # a long run (of repetitive text) becomes several
        parts = -(-(stops - start) // span)
        offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * span
        start, stops = np.repeat(start, parts) + offset, np.repeat(stops, parts)
        yield Runs(raw, at, ends, start, np.minimum(span, stops - start), mixed(low[start]), doc[start] + at)
        at = stop


def _hashes(runs: Runs, width: int) -> np.ndarray:
    """A hash of each run's string."""
    return substring_hashes(runs.raw, runs.start, runs.start + runs.windows + width - 1)


def _documents(block: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    ids = block["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()
    return ids, [t.encode("utf-8") for t in block["text"].fill_null("").to_pylist()]


def _names(block: pa.Table, parts: int, width: int) -> pa.Table:
    """The block's names for each part, those of several documents twice."""
    ids, texts = _documents(block)
    found = [np.unique(np.column_stack([r.name, ids[r.doc].view(np.uint64)]), axis=0) if len(r.name) < 2 else _pairs(r.name, ids[r.doc]) for r in window_runs(texts, width)]
    name, owner = (np.concatenate([f[:, k] for f in found]) for k in (0, 1))
    order = np.lexsort((owner, name))
    name, owner = name[order], owner[order]
    head = np.append(True, name[1:] != name[:-1])[:len(name)]
    other = np.flatnonzero(~head[1:] & (owner[1:] != owner[:-1])) + 1
    name = np.concatenate([name[head], np.unique(name[other])])
    part = (name % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return _by_part(part[order], (name[order] // np.uint64(parts)).astype("<u4"), block["_block"][0].as_py())


def _pairs(name: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Distinct neighbours only: a cheap first reduction."""
    keep = np.append(True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1]))
    return np.column_stack([name[keep], owner[keep].view(np.uint64)])


def _by_part(part: np.ndarray, values: np.ndarray, block: int) -> pa.Table:
    """One row for each part, with its values as bytes."""
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    blobs = [x.tobytes() for x in np.split(values, heads[1:])] if len(heads) else []
    return pa.table({"part": pa.array(part[heads], pa.int32()), "block": pa.array(np.full(len(heads), block, np.int32)), "names": pa.array(blobs, pa.binary())})


def _shared_names(part: pa.Table) -> pa.Table:
    """Of the names sent to a part, those sent more than once, for each block that has them."""
    sent = [np.unique(np.frombuffer(b, "<u4")) for b in part["names"].to_pylist()]
    every = np.sort(np.concatenate([np.frombuffer(b, "<u4") for b in part["names"].to_pylist()]))
    often = np.unique(every[1:][every[1:] == every[:-1]])
    shared = [s[np.isin(s, often, assume_unique=True)].tobytes() for s in sent]
    return pa.table({"part": part["part"], "block": part["block"], "names": pa.array(shared, pa.binary())}).filter(pa.array([bool(s) for s in shared]))


def _send_strings(block: pa.Table, shared: pa.Table, parts: int, width: int) -> pa.Table:
    """The block's distinct strings under shared names, each with its smallest document."""
    known = [np.frombuffer(b, "<u4").astype(np.uint64) * np.uint64(parts) + np.uint64(p) for p, b in zip(shared["part"].to_pylist(), shared["names"].to_pylist(), strict=True)]
    wanted = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)
    strings: list[bytes] = []
    found = [np.zeros((0, 3), np.uint64)]
    if len(block) and len(wanted):
        ids, texts = _documents(block)
        for runs in window_runs(texts, width):
            name = _sent_form(runs.name, parts)
            some = np.flatnonzero(_is_in(name, wanted))
            some = some[np.argsort(ids[runs.doc[some]], kind="stable")]
            hashes, first = np.unique(_hashes(runs, width)[some], return_index=True)
            some = some[first]
            raw = runs.raw.tobytes()
            strings += [raw[a:b] for a, b in zip(runs.start[some].tolist(), (runs.start + runs.windows + width - 1)[some].tolist(), strict=True)]
            found.append(np.column_stack([hashes, name[some], ids[runs.doc[some]].view(np.uint64)]))
    hashes, name, owner = np.concatenate(found).T
    owner = owner.view(np.int64) if len(owner) else owner.astype(np.int64)
    order = np.lexsort((owner, hashes))
    order = order[np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]]
    name = name[order].astype(np.int64)
    number = block["_block"][0].as_py() if len(block) else 0
    return pa.table({"part": pa.array((name % parts).astype(np.int32)), "block": pa.array(np.full(len(name), number, np.int32)), "name": pa.array(name // parts),
                     "string": pa.array([strings[k] for k in order.tolist()], pa.binary()), "owner": pa.array(owner[order])})


def _sent_form(name: np.ndarray, parts: int) -> np.ndarray:
    n = np.uint64(parts)
    return ((name // n) & np.uint64(0xFFFFFFFF)) * n + name % n


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _string_hashes(strings: pa.BinaryArray) -> np.ndarray:
    """A hash of each string, for a few of them at a time."""
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    raw = np.frombuffer(strings.buffers()[2], np.uint8)
    out = []
    for at in range(0, len(strings), STEP_BYTES // WIDTH):
        some = ends[at:at + STEP_BYTES // WIDTH + 1]
        out.append(substring_hashes(raw[some[0]:some[-1]], some[:-1] - some[0], some[1:] - some[0]))
    return np.concatenate(out).view(np.int64)


def _answer(part: pa.Table, width: int) -> pa.Table:
    """The smallest document of each window, for the blocks whose own documents with the string all come later.

    One number stands for a string whose windows all have the same.  Where a
    name has one distinct string, that is the smallest document with the string.
    """
    part = part.sort_by("name").combine_chunks()
    names, blocks, owners = (part[c].to_numpy() for c in ("name", "block", "owner"))
    strings = part["string"].chunk(0)
    hashes = _string_hashes(strings)
    heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    sizes = np.diff(np.append(heads, len(names)))
    low = np.repeat(np.minimum.reduceat(owners, heads), sizes)
    high = low.copy()
    mixed_names = np.minimum.reduceat(hashes, heads) != np.maximum.reduceat(hashes, heads)
    hard = np.flatnonzero(np.repeat(mixed_names, sizes))
    several: dict[int, bytes] = {}
    at = 0
    while at < len(hard):
        last = names[hard[min(at + PART_STRINGS, len(hard)) - 1]]
        stop = int(np.searchsorted(names[hard], last, side="right"))  # a name stays whole
        rows = hard[at:stop]
        one: dict[bytes, int] = {}
        own = strings.take(pa.array(rows)).to_pylist()
        for s, owner in zip(own, owners[rows].tolist(), strict=True):
            one[s] = min(owner, one.get(s, _LAST))
        found = least_owner_of_windows(list(one), np.fromiter(one.values(), np.int64, len(one)), width)
        least = {s: (int(x.min()), int(x.max()), x) for s, x in zip(one, found, strict=True)}
        for row, s in zip(rows.tolist(), own, strict=True):
            low[row], high[row], windows = least[s]
            if low[row] < min(high[row], owners[row]):
                several[row] = windows.astype("<i8").tobytes()
        at = stop
    some = np.flatnonzero(low < owners)
    single = low.astype("<i8").tobytes()
    sent = [several[k] if k in several else single[8 * k:8 * k + 8] for k in some.tolist()]
    return pa.table({"block": pa.array(blocks[some]), "hash": pa.array(hashes[some]), "least": pa.array(sent, pa.binary())})


def _cut(block: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    """The block's documents without the bytes that earlier documents hold."""
    ids, texts = _documents(block)
    late = np.where(ids == _LAST, np.iinfo(np.int64).min, ids)  # without an id, no document is earlier
    every = list(window_runs(texts, width))
    # the smallest document for each string: the block's own, unless an answer names another
    strings = [_hashes(r, width).view(np.int64) for r in every]
    known, row = np.unique(np.concatenate([np.zeros(0, np.int64), *strings]), return_inverse=True)
    own = np.full(len(known), _LAST)
    np.minimum.at(own, row, np.concatenate([np.zeros(0, np.int64), *[ids[r.doc] for r in every]]))
    sent = answers["least"].to_pylist()
    place = np.searchsorted(known, answers["hash"].to_numpy())
    single = np.array([len(x) == 8 for x in sent], dtype=bool)
    own[place[single]] = np.frombuffer(b"".join(x for x in sent if len(x) == 8), "<i8")
    several = np.full(len(known), -1)
    several[place[~single]] = np.flatnonzero(~single)
    removed, spans, kept = [], [], []
    for runs, hashes in zip(every, strings, strict=True):
        change = np.zeros(len(runs.raw) + 1, dtype=np.int32)
        key = np.searchsorted(known, hashes)
        some = np.flatnonzero((own[key] < late[runs.doc]) | (several[key] >= 0))
        if len(some):
            n = runs.windows[some]
            begin = np.cumsum(n) - n
            smallest = np.repeat(own[key[some]], n)
            for k in np.flatnonzero(several[key[some]] >= 0).tolist():
                smallest[begin[k]:begin[k] + n[k]] = np.frombuffer(sent[several[key[some[k]]]], "<i8")
            at = np.repeat(runs.start[some] - begin, n) + np.arange(n.sum())
            at = at[smallest < np.repeat(late[runs.doc[some]], n)]
            change[at] += 1  # a window is in one run only
            change[at + width] -= 1
        gone = np.cumsum(change[:-1]) > 0
        heads = gone & ~np.append(False, gone[:-1])
        stay, start = ~gone, 0
        for end in runs.ends.tolist():
            removed.append(int(gone[start:end].sum()))
            spans.append(int(heads[start:end].sum()))
            kept.append(runs.raw[start:end][stay[start:end]].tobytes() if removed[-1] else texts[len(kept)])
            start = end + 1
    out = block.drop_columns(["_block"])
    for name, values, kind in (("n_bytes", [len(t) for t in texts], pa.int64()), ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64()), ("kept", kept, pa.binary())):
        out = out.append_column(name, pa.array(values, kind))
    return out


def remove_repeats(docs: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...) with n_bytes, n_removed, n_spans and kept.

    ``kept`` has the remaining bytes of the text as UTF-8, which may begin or
    end within a character.  A null text is empty.  Rows that share a doc_id
    do not take bytes from each other, and a row without a doc_id keeps all of
    its own and takes none.  ``width`` is from 21 to 130.
    """
    own = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept", "_block")]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = parts = 1 + total // block_bytes
    dealt = docs.select(*own, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("_block"))
    grouped = dealt.groupBy("_block")
    lists = "part int, block int, names binary"
    names = grouped.applyInArrow(lambda b: _names(b, parts, width), lists)
    shared = names.groupBy("part").applyInArrow(_shared_names, lists)
    strings = grouped.cogroup(shared.groupBy("block")).applyInArrow(lambda b, s: _send_strings(b, s, parts, width), "part int, block int, name long, string binary, owner long")
    answers = strings.groupBy("part").applyInArrow(lambda p: _answer(p, width), "block int, hash long, least binary")
    result = dealt.drop("_block").withColumns({"n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long"), "kept": F.lit(b"")}).schema
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(lambda b, a: _cut(b, a, width), result)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of each of the ``documents`` no earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
