"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is a trie stored as a table of edges.  A frontier of states
(word, position, node, edits) walks it: a state stands for a word that, after
one edit, has led to a node with its characters up to a position.  Each level
joins the frontier with the edge table; states that reach the end of both
words are neighbours.

Three things keep the frontier small.  Words of one length share a trie.  An
edit starts no earlier than half-way through a word, where the trie is sparse;
edits in the first half are found in a trie of the reversed words.  And an
edge spans the largest power of two of characters that its word has left, so
that the levels grow with the logarithm of the longest word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlcraft.llm.shingles import mixed, substring_hashes
from etlcraft.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times more frequent a word's form must be.
FORM_RATIO = 10
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CHARACTERS_AT_ONCE = 200_000
_EDGES = "kind string, node long, label long, child long"
_STATES = "kind string, word long, position int, node long, label long, rest array<long>"


def _typed(node: np.ndarray, length: np.ndarray, backward: bool) -> np.ndarray:
    """Node ids of the tries: a hash of the path, the words' length and the direction."""
    return mixed(node ^ (length.astype(np.uint64) * np.uint64(2) + np.uint64(backward)) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


class _Paths:
    """The characters of many words in one array, with hashes of any part of them."""

    def __init__(self, words: list[str], backward: bool):
        self.backward = backward
        text = "".join(w[::-1] for w in words) if backward else "".join(words)
        self.raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        # one row for each position from the middle of a word to its end
        per_word = self.length - self.length // 2 + 1
        self.word = np.repeat(np.arange(len(words)), per_word)
        self.at = np.arange(len(self.word)) - np.repeat(np.cumsum(per_word) - per_word, per_word) + (self.length // 2)[self.word]

    def part(self, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return substring_hashes(self.raw, self.start[word] + start, self.start[word] + end)

    def nodes(self, word: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        return _typed(self.part(word, np.zeros_like(at), at), length, self.backward)


def _span(left: np.ndarray) -> np.ndarray:
    """The characters that an edge covers where ``left`` remain: their largest power of two."""
    return np.int64(1) << (np.frexp(left.astype(np.float64))[1].astype(np.int64) - 1)


def _word_ids(words: list[str]) -> np.ndarray:
    p = _Paths(words, False)
    return p.part(np.arange(len(words)), np.zeros(len(words), np.int64), p.length).view(np.int64)


def trie_edges(words: list[str]) -> Iterator[pa.RecordBatch]:
    """Edges on the paths of ``words``: spans to follow, single characters to put in place of another, and ends of words."""
    def edges(kind: str, node: np.ndarray, label: np.ndarray, child: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"kind": pa.repeat(kind, len(node)), "node": node, "label": label, "child": child})

    ids, ends = _word_ids(words), np.arange(len(words))
    for backward in (False, True):
        p = _Paths(words, backward)
        inner = p.at < p.length[p.word]
        word, at = p.word[inner], p.at[inner]
        length = p.length[word]
        node, span = p.nodes(word, at, length), _span(length - at)
        yield edges("follow", node, p.part(word, at, at + span).view(np.int64), p.nodes(word, at + span, length))
        yield edges("replace", node, p.raw[p.start[word] + at].astype(np.int64), p.nodes(word, at + 1, length))
        yield edges("end", p.nodes(ends, p.length, p.length), np.zeros_like(ends), ids)


def first_states(words: list[str]) -> Iterator[pa.RecordBatch]:
    """States of ``words`` around their edit: one character deleted, or about to be replaced.

    ``rest`` holds the hashes of the spans that are still to be followed.  An
    insertion is the deletion seen from the other word.
    """
    ids = _word_ids(words)
    for backward in (False, True):
        p = _Paths(words, backward)
        inner = p.at < p.length[p.word]
        word, at = p.word[inner], p.at[inner]
        length, here = p.length[word], p.raw[p.start[word] + at].astype(np.int64)
        after = np.append(p.raw, np.uint64(0))[p.start[word] + at + 1].astype(np.int64)
        rows, labels, where = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], at + 1
        while len(todo := np.flatnonzero(where < length)):
            span = _span(length[todo] - where[todo])
            rows.append(todo)
            labels.append(p.part(word[todo], where[todo], where[todo] + span).view(np.int64))
            where[todo] += span
        row = np.concatenate(rows)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(word)))]).astype(np.int32)
        rest = pa.ListArray.from_arrays(offsets, np.concatenate(labels)[np.argsort(row, kind="stable")])

        def states(kind: str, node: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"kind": pa.repeat(kind, len(word)), "word": ids[word], "position": (at + 1).astype(np.int32),
                                    "node": node, "label": label, "rest": rest})

        yield states("replace", p.nodes(word, at, length), here)
        # of equal characters in a row, deleting the last stands for all
        yield states("delete", p.nodes(word, at, length - 1), here).filter(pa.array((here != after) | (at == length - 1)))


def named_words(words: list[str]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"id": _word_ids(words), "text": pa.array(words, pa.string())})


def _by_word(words: DataFrame, rows_of: Callable[[list[str]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, characters = [], 0
            for word in batch.column(0).to_pylist():
                some.append(word)
                characters += len(word)
                if characters >= _CHARACTERS_AT_ONCE:
                    yield from rows_of(some)
                    some, characters = [], 0
            if some:
                yield from rows_of(some)

    return words.select("word").mapInArrow(run, schema)


def edited_states(words: DataFrame, edges: DataFrame) -> DataFrame:
    """The frontier just after each word's edit: word, position, node and the spans still to be followed."""
    # a word has many states, more than the planner expects of the small table they come from: no broadcast
    states = _by_word(words, first_states, _STATES).hint("merge")
    # the replaced character: any other one that leaves the same node; the pair's smaller character looks for the larger
    branches = edges.filter("kind = 'replace'").groupBy("node").agg(F.collect_set(F.struct("label", "child")).alias("branches"))
    replaced = (states.filter("kind = 'replace'").join(branches.filter(F.size("branches") > 1), "node")
                .select("word", "position", F.explode(F.expr("filter(branches, b -> b.label > label)")).alias("branch"), "rest")
                .select("word", "position", F.col("branch.child").alias("node"), "rest"))
    return replaced.unionByName(states.filter("kind = 'delete'").select("word", "position", "node", "rest"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct texts in ``word`` that are one edit apart, in both orders.

    Null and empty words have no neighbours; repeated ones count once.
    """
    words = words.select("word").filter("word <> ''").distinct()
    spark = words.sparkSession
    edges = materialize(_by_word(words, trie_edges, _EDGES), "trie-edges")
    frontier = materialize(edited_states(words, edges), "trie-frontier")
    follow = edges.filter("kind = 'follow'").groupBy("node", "label").agg(F.min("child").alias("child"))
    ended = []
    while True:
        ended.append(frontier.filter(F.size("rest") == 0).select("word", "node"))
        going = frontier.filter(F.size("rest") > 0).withColumn("label", F.element_at("rest", 1))
        if going.isEmpty():
            break
        frontier = materialize(going.join(follow, ["node", "label"])
                               .select("word", "position", F.col("child").alias("node"), F.expr("slice(rest, 2, size(rest))").alias("rest")), "trie-frontier")
    found = spark.createDataFrame([], "word long, node long")
    for level in ended:
        found = found.unionByName(level)
    ends = edges.filter("kind = 'end'").select("node", F.col("child").alias("near")).distinct()
    pairs = found.join(ends, "node").select("word", "near")
    pairs = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()
    named = materialize(_by_word(words, named_words, "id long, text string"), "trie-words")
    texts = pairs.join(named.select(F.col("id").alias("word"), F.col("text").alias("a")), "word").join(named.select(F.col("id").alias("near"), F.col("text").alias("b")), "near")
    # ids are hashes, so the texts decide
    return texts.filter(F.levenshtein("a", "b", 1) == 1).select(F.col("a").alias("word"), F.col("b").alias("near"))


def variant_groups(counts: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Each word's usual spelling, from a table of distinct words (word, n).

    Null and empty words are left out.  A word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is at least ``form_ratio`` times as frequent;
    ``root`` is the last word on the way from form to form.  Returns word,
    form, root, n, n_near and form_n.
    """
    counts = materialize(counts.filter("word <> ''"), "word-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    is_form = -F.col("best.minus") >= form_ratio * F.col("n")
    words = materialize(counts.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus")).alias("form_n")), "word-forms")
    # each step doubles the distance; frequencies grow from form to form, so ways are short and never turn back
    steps = words.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left")
        if longer.filter("further is not null").isEmpty():
            break
        steps = materialize(longer.select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return words.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_of(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every maximal run of at least ``min_length`` Latin letters in ``text``, with only A-Z lower-cased: doc_id, word.

    A null text has no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
    return docs.select("doc_id", run.alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word of at least ``min_length`` characters occurs, if at least ``min_count`` times: word, n."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
