"""Spelling variants against brute force, on words made up for the test."""

import random

import pytest

from etlcraft.llm import spelling
from etlcraft.session import materialize


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    few = {"".join(rng.choices("abü", k=rng.randint(1, 6))) for _ in range(250)}
    long = ["xy" * 700, "xy" * 700 + "x", "xy" * 350 + "z" + "xy" * 350, "y" + "xy" * 700, "xy" * 699 + "xz", "aaaaaaaa", "aaaaaaa", "aaaaaabaa", "naïvete", "naivete"]
    return sorted(few) + long


def test_near_words_match_brute_force(spark, words):
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    df = spark.createDataFrame([(w, 1) for w in [*words, *words[:9], "", None]], "word string, node int")
    got = [tuple(r) for r in spelling.near_words(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_states_are_not_broadcast(spark, capsys):
    words = materialize(spark.createDataFrame([("letters",), ("latters",)], "word string"), "words")  # a stored table, known to be small
    edges = materialize(spelling._by_word(words, spelling.trie_edges, spelling._EDGES), "edges")
    spelling.edited_states(words, edges).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forms_and_roots(spark):
    counts = {"receive": 5000, "recieve": 40, "recive": 500, "reciev": 4, "receives": 900, "unrelated": 3, "untie": 30, "untia": 300, "untib": 300, "untic": 2}
    got = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")).collect()}
    assert got == {
        "receive": (None, "receive", 5000, 2, None),
        "recive": ("receive", "receive", 500, 2, 5000),
        "recieve": ("recive", "receive", 40, 2, 500),
        "reciev": ("recieve", "receive", 4, 1, 40) if not one_edit("reciev", "recive") else ("recive", "receive", 4, 2, 500),
        "receives": (None, "receives", 900, 1, None),
        "unrelated": (None, "unrelated", 3, 0, None),
        "untie": ("untia", "untia", 30, 3, 300),
        "untia": (None, "untia", 300, 3, None),
        "untib": (None, "untib", 300, 3, None),
        "untic": ("untia", "untia", 2, 3, 300),
    }


def test_counts_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen STRAßEN straßen-bahnhof x" + " Bahnhof" * 5000, "a"), (2, None, "b"), (3, "", "c"), (None, "BAHNHOFÜ bahnhofÜ bahnhofü", "d")],
                                 "doc_id long, text string, word string")
    assert {tuple(r) for r in spelling.count_words(spelling.words_of(docs)).collect()} == {("straßen", 3), ("bahnhof", 5001), ("bahnhofÜ", 2)}


def test_empty_table(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
