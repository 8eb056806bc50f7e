"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space as the byte-level pre-tokenizer sees it (Unicode's White_Space).
_WS = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+").findall

#: White space that splitting at each space would part wrongly: a space after white space, before more of it or the end.
_UNEVEN = f"[{_WS}] (?:[{_WS}]|$)"

#: Pieces that hold white space besides one space before a word, and so are several pieces or white space only.
_SEVERAL = f"(?s:.)[{_WS}]|^[{_WS.replace(' ', '')}](?s:.)"

#: Marks that end many words; an apostrophe is not one, because it also begins endings such as 's.
_MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~"

#: Pieces that a Python worker remembers before it forgets the rare ones; bounds its memory to some 40 MB.
CACHED_PIECES = 600_000
#: Texts, and bytes unless a single text has more, that are split into pieces at once.
BLOCK_TEXTS = 10_000
BLOCK_BYTES = 8_000_000
#: Words that the tokenizer gets in one call.
CALL_WORDS = 100
_encoders: dict[str, PieceEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    A byte-level BPE never merges across the boundary between a word and the
    white space after it, so a text's ids are those of its space-separated
    pieces in turn.  Words repeat, so most pieces are looked up.  Arrow splits the
    texts, finds their distinct pieces and joins the ids.  Once ``cached_pieces``
    are known, those met in a single block of texts are forgotten.
    """

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        special = "".join("|" + re.escape(t) for t in self.special)
        self.uneven, self.several = _UNEVEN + special, _SEVERAL + special
        self.newline = self._ids("\n")[0]
        self.cached_pieces = cached_pieces
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.repeated = np.zeros(0, dtype=bool)  # known pieces that a later block had again

    @property
    def known(self) -> set[str]:
        """The pieces whose ids are remembered."""
        return set(self.words.to_pylist())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: pa.Array) -> None:
        blank = pc.match_substring_regex(words, f"^[{_WS}]*$")
        alone, words = words.filter(blank), words.filter(pc.invert(blank))
        ids = [pa.array([self._ids(w).tobytes() for w in alone.to_pylist()], pa.binary())]
        if len(words):  # one call for many words, which newlines keep apart
            calls = pa.array([*range(0, len(words), CALL_WORDS), len(words)], pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(calls, words), "\n").to_pylist()
            found = np.concatenate([x for text in texts for x in (self._ids(text), [self.newline])]).astype("<u4")
            apart = found == self.newline
            ends = np.flatnonzero(apart) - np.arange(len(words))
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
            ids.append(pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(found[~apart])]))
        self.words, self.ids = pa.concat_arrays([self.words, alone, words]), pa.concat_arrays([self.ids, *ids])
        self.repeated = np.append(self.repeated, np.zeros(len(self.words) - len(self.repeated), dtype=bool))

    def _forget_rare(self) -> None:
        kept = self.repeated if self.repeated.sum() <= self.cached_pieces // 2 else np.zeros_like(self.repeated)
        self.words, self.ids = (x.filter(pa.array(kept)) for x in (self.words, self.ids))
        self.repeated = np.zeros(len(self.words), dtype=bool)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``, which are learned if they are new."""
        coded = words.dictionary_encode()
        at = pc.index_in(coded.dictionary, self.words)
        if at.null_count:
            self.repeated[at.drop_null().to_numpy()] = True
            if len(self.words) + at.null_count > self.cached_pieces:
                self._forget_rare()
                at = pc.index_in(coded.dictionary, self.words)
            self._learn(coded.dictionary.filter(at.is_null()))
            at = pc.index_in(coded.dictionary, self.words)
        return self.ids.take(at).take(coded.indices)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each of ``pieces``, each a word with at most one space before it, or white space only."""
        # letters and the marks after them never merge
        words = pc.utf8_rtrim(pieces, _MARKS)
        marked = pc.and_(pc.match_substring_regex(words, r"\pL$"), pc.not_equal(words, pieces))
        marks = pc.replace_substring_regex(pieces.filter(marked), r"^(?s:.*)\pL", "")
        found = self._look_up(pa.concat_arrays([pc.if_else(marked, words, pieces), marks]))
        ids, ends = found[:len(pieces)], found[len(pieces):]
        return pc.replace_with_mask(ids, marked, pc.binary_join_element_wise(ids.filter(marked), ends, b""))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """As ``encode``, for a column of any size: only one block is split at a time."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, side="right"))
            size = min(max(stop - at, 1), BLOCK_TEXTS)
            yield from self.encode(texts.slice(at, size))
            at += size

    def encode(self, texts: list[str] | pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        uneven = pc.match_substring_regex(column, self.uneven)
        split = pc.split_pattern(pc.if_else(uneven, "", column), " ")
        starts = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        # a text's first word has no space before it; an uneven text counts as one word
        first = pc.if_else(uneven, column, split.values.take(split.offsets[:-1]))
        pieces = pa.concat_arrays([pc.binary_join_element_wise(" ", coded.dictionary, ""), first])
        codes = coded.indices.to_numpy().copy()
        codes[starts[:-1]] = np.arange(len(coded.dictionary), len(pieces))

        several = pc.match_substring_regex(pieces, self.several)
        mixed = pieces.filter(several).to_pylist()
        whole = {k: self._ids(p).tobytes() for k, p in enumerate(mixed) if any(s in p for s in self.special)}  # such a token also splits white space
        inner = pa.array([[] if k in whole else _PIECES(p) for k, p in enumerate(mixed)], pa.list_(pa.string()))
        found = self._piece_ids(pa.concat_arrays([pc.if_else(several, "", pieces), inner.values]))
        joined = pc.binary_join(pa.ListArray.from_arrays(inner.offsets, found[len(pieces):]), b"")
        if whole:
            joined = pa.array([whole.get(k, x) for k, x in enumerate(joined.to_pylist())], pa.binary())
        ids = pc.replace_with_mask(found[:len(pieces)], several, joined).take(pa.array(codes))
        _, offsets, raw = ids.buffers()
        ends = np.frombuffer(offsets, np.int32, len(ids) + 1)[starts].tolist()
        for start, end in pairwise(ends):
            yield raw[start:end].to_pybytes()


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for ``path``, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Free what this Python worker remembers of pieces, for tasks that come after all tokenizing.

    Arrow keeps freed memory for later; it goes back to the system as well.
    """
    _encoders.clear()
    pa.default_memory_pool().release_unused()
