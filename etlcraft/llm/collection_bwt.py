"""Burrows-Wheeler transform and common prefixes of many short strings, built column by column.

Every round inserts one more symbol of each string, from the last to the first.
The suffixes that begin with a symbol are ordered as the places of that symbol
in the transform so far, so a round needs one stable sort of the transform and
one merge of the new suffixes into it; the common prefix of two new neighbours
is one symbol longer than the shortest between the places they came from.
"""

from __future__ import annotations

import numpy as np


def transform(columns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform and the common prefix of each suffix with the one before it.

    ``columns[k]`` has each string's symbol number k from its end, above 0;
    0 ends a string.  Strings have 1 to 250 symbols.
    """
    n = len(lengths)
    # the transform's symbol in the high byte, the common prefix in the low one
    both = columns[0].astype(np.uint16) << 8
    newest, who = np.arange(n), np.arange(n, dtype=np.int32)  # places of the suffixes inserted last, and whose they are
    for k in range(1, int(lengths.max()) + 1):
        going = lengths[who] >= k
        newest, who = newest[going], who[going]
        bwt = (both >> 8).astype(np.uint8)
        order = np.argsort(bwt, kind="stable")[len(bwt) - np.count_nonzero(bwt):]  # where a string began, nothing comes before
        is_new = np.zeros(len(bwt), dtype=bool)
        is_new[newest] = True
        fresh = np.flatnonzero(is_new[order])
        who = who[np.searchsorted(newest, order[fresh])]

        # the new suffixes and those right after them have a new neighbour before them
        touched = np.union1d(fresh, fresh[fresh + 1 < len(order)] + 1)[::-1]
        place, before = order[touched], order[np.maximum(touched - 1, 0)]
        alike = (touched > 0) & (bwt[before] == bwt[place])
        ranges = np.column_stack([np.where(alike, before + 1, 0), np.where(alike, place + 1, 1)]).ravel()
        least = np.minimum.reduceat(np.append(both.astype(np.uint8), 0), ranges)[::2]

        symbols = np.where(lengths[who] > k, columns[min(k, len(columns) - 1)][who], 0)
        newest = fresh + n
        old = np.ones(len(both) + len(newest), dtype=bool)
        old[newest] = False
        merged = np.empty(len(old), dtype=np.uint16)
        merged[old] = both
        merged[newest] = symbols.astype(np.uint16) << 8
        touched += n
        merged[touched] = (merged[touched] & 0xFF00) | np.where(alike, least + 1, 0).astype(np.uint16)
        both = merged
    return (both >> 8).astype(np.uint8), both.astype(np.uint8)


def least_owner_of_windows(strings: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each string and each of its windows of ``width`` bytes, the smallest owner of any string that holds the window.

    The strings are UTF-8 text of ``width`` to 250 bytes.
    """
    n = len(strings)
    lengths = np.array([len(s) for s in strings])
    longest = int(lengths.max())
    # right-aligned, so that a column has the symbols at one distance from the ends; byte 0xFF never occurs
    grid = np.frombuffer(b"".join(s.rjust(longest, b"\xff") for s in strings), np.uint8).reshape(n, longest)
    columns = np.ascontiguousarray((grid + np.uint8(1)).T[::-1])
    bwt, common = transform(columns, lengths)

    order = np.argsort(bwt, kind="stable")
    skipped = int(np.searchsorted(bwt[order], 1))
    rank = np.empty(len(bwt), dtype=np.int64)
    rank[order] = np.arange(len(bwt)) - skipped + n
    place = np.empty((n, longest - width + 1), dtype=np.int64)
    at = np.arange(n)
    for k in range(1, longest + 1):  # from each string's end to its start
        at = np.where(lengths >= k, rank[at], at)
        if k >= width:
            place[:, k - width] = at
    held = np.arange(longest - width + 1) <= (lengths - width)[:, None]
    smallest = np.full(len(bwt), np.iinfo(np.int64).max)
    smallest[place[held]] = np.broadcast_to(owners[:, None], held.shape)[held]
    heads = common < width
    heads[0] = True
    groups = np.minimum.reduceat(smallest, np.flatnonzero(heads))
    found = groups[(np.cumsum(heads) - 1)[place]]
    return [row[:m][::-1] for row, m in zip(found, (lengths - width + 1).tolist(), strict=True)]
