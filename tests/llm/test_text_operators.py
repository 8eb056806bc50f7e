"""Text operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from etlcraft.llm import mixing, packing, shingle_join, substring_dedup, token_files, tokens, toxicity, url_filter
from etlcraft.llm.collection_bwt import least_owner_of_windows
from etlcraft.llm.tokens import BLOCK_TEXTS, PieceEncoder, default_tokenizer, encoder, forget_encoders
from etlcraft.session import materialize

SCHEMA = "doc_id long, text string, source string, copy string, score string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(40), [text(rng.randint(1, 200)) for _ in range(25)]
    out = [(k, t, f"s{k % 3}") for k, t in enumerate(base)]
    out += [(100 + k, t, "s0") for k, t in enumerate(base[:8])]  # exact copies
    out += [(200 + k, t + " tail", "s1") for k, t in enumerate(base[:12])]  # near copies
    out += [(300 + k, f"{text(20)}\n{shared} {text(20)}", None) for k in range(5)]
    return out + [(400, None, "s0"), (401, "", "s0"), (402, "  \n", None), (None, base[0], "s1"), (403, "a" * 3000, "s2"), (3, base[3], "s0"), (404, text(6000), "s2")]


def test_pieces_have_the_ids_of_whole_texts():
    encoder, rng = PieceEncoder(default_tokenizer(), cached_pieces=50), random.Random(2)
    parts = ["a", "é", "'s", " ", "  ", "\n", "1", "***", ".", "'", "<|endoftext|>", "\x85", "\x1c", "\xa0", "日本", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    whole = Tokenizer.from_file(default_tokenizer())
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_piece_once_without_gaps(spark, rows):
    capacity = 256
    pieces = materialize(packing.token_pieces(frame(spark, rows), capacity, with_ids=True), "test")
    got = packing.pack(pieces, capacity).toPandas()
    whole = Tokenizer.from_file(default_tokenizer())
    want = sorted(tuple(whole.encode(t or "", add_special_tokens=False).ids + [0]) for _, t, _ in rows)
    got = got.sort_values(["doc_id", "ids_crc32", "piece"])
    docs = {}
    for r in got.sort_values(["start"]).itertuples():
        assert r.length == len(r.ids) // 4 <= capacity and (r.piece == 0 or r.length == capacity) and r.ids_crc32 == zlib.crc32(r.ids)
        if r.doc_id == r.doc_id and r.doc_id != 3:  # one id is repeated, one is null
            docs.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert set(map(tuple, docs.values())) <= set(want) and got.length.sum() == sum(map(len, want))
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= capacity
    assert got.sequence_id.nunique() <= 1.03 * got.length.sum() / capacity + 1  # close to the least possible


def test_token_files_round_trip(spark, rows, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("tokens") / "files")
    token_files.write_token_files(frame(spark, rows), location, segment_ids=500)
    got = token_files.read_token_files(spark, location, with_ids=True).toPandas().sort_values("start")
    whole = Tokenizer.from_file(default_tokenizer())
    order = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    assert [np.frombuffer(x, "<u4").tolist() for x in got["ids"]] == [whole.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in order]
    assert got.start.tolist() == [0, *np.cumsum(got.n_tokens)[:-1]]


def test_a_full_encoder_forgets_only_rare_words():
    encoder = PieceEncoder(default_tokenizer(), cached_pieces=1000)
    for block in range(20):  # words made up for the test: one in every block, the others once
        list(encoder.encode([" often" + "".join(f" once{block}x{k}" for k in range(100))]))
        assert len(encoder.known) <= 1000
        assert " often" in encoder.known
    assert " once0x0" not in encoder.known


def test_a_word_is_remembered_once_whatever_marks_follow_it():
    encoder = PieceEncoder(default_tokenizer())
    list(encoder.encode(["A word, a word; (word)."]))
    assert {" word", ",", ";"} <= set(encoder.known) and {" word,", " word;"}.isdisjoint(encoder.known)


def test_a_column_is_encoded_a_block_at_a_time():
    encoder, sizes = PieceEncoder(default_tokenizer()), []
    whole, texts = encoder.encode, [f"text {k}" for k in range(1000)]
    expected = list(whole(texts))
    encoder.encode = lambda some: sizes.append(len(some)) or whole(some)
    assert list(encoder.encode_column(pa.array(texts))) == expected
    assert sum(sizes) == 1000 and max(sizes) <= BLOCK_TEXTS


def test_long_texts_are_encoded_in_smaller_blocks(monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 1000)
    encoder, sizes = PieceEncoder(default_tokenizer()), []
    whole, texts = encoder.encode, ["four" * 100] * 5 + ["", "long" * 1000, "end"]
    encoder.encode = lambda some: sizes.append(len(some)) or whole(some)
    assert list(encoder.encode_column(pa.array(texts))) == list(whole(texts))
    assert sizes == [2, 2, 2, 1, 1]


def test_a_forgotten_encoder_starts_afresh():
    first = encoder(default_tokenizer())
    ids = list(first.encode(["some words, some more"]))
    forget_encoders()
    again = encoder(default_tokenizer())
    assert again is not first and not again.known
    assert list(again.encode(["some words, some more"])) == ids


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50256, 70_000, 2**32 - 1], 2000).astype(np.uint32)
    codes = token_files.TokenCodes(token_files.encode_ids(ids))
    assert [codes[k] for k in range(len(ids))] == ids.tolist()
    assert codes.slice(511, 1025).tolist() == ids[511:1025].tolist()
    assert len(token_files.TokenCodes(token_files.encode_ids(ids[:0]))) == 0


def test_windows_find_their_smallest_owner():
    rng = random.Random(1)
    for _ in range(100):
        width = rng.randint(1, 6)
        strings = ["".join(rng.choices("abé", k=rng.randint(width, 12))).encode() for _ in range(rng.randint(1, 12))]
        owners = np.array([rng.randint(0, 9) for _ in strings])
        want = [[min(o for t, o in zip(strings, owners, strict=True) if s[k:k + width] in t) for k in range(len(s) - width + 1)] for s in strings]
        assert [x.tolist() for x in least_owner_of_windows(strings, owners, width)] == want


@pytest.mark.parametrize("block_bytes", [4_000_000, 3_000])
def test_repeats_are_removed_to_the_byte(spark, rows, block_bytes):
    docs = [(i, (t or "").encode()) for i, t, _ in rows]
    first = {}
    for i, raw in docs:
        for k in range(len(raw) - 49):
            if i is not None:
                first[raw[k:k + 50]] = min(i, first.get(raw[k:k + 50], i))
    want = []
    for i, raw in docs:
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 49):
            if i is not None and first[raw[k:k + 50]] < i:
                gone[k:k + 50] = True
        spans = int((gone & ~np.append(False, gone)[:-1]).sum())
        want.append((str(i), len(raw), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()))
    got = substring_dedup.remove_repeats(frame(spark, rows), block_bytes=block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == sorted(want)


def test_similar_texts_match_brute_force(spark, rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    n = len(rows)
    linked = [[j for j in range(n) if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(n)]
    want = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := set(linked[todo.pop()]) - seen)
            seen |= new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        want.append((str(rows[i][0]), min(ids), len(linked[i])))
    got = shingle_join.similar_texts(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.class_id, r.n_links) for r in got) == sorted(want)


def test_large_groups_of_near_copies_keep_all_links(spark):
    """More near copies than a bucket or a tile holds."""
    text = " ".join(f"word{k}" for k in range(60))
    got = shingle_join.similar_texts(spark.createDataFrame([(k, f"{text} {k}") for k in range(700)], "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 699)}


def test_longer_texts_are_linked_to_a_large_group_of_near_copies(spark):
    """Similarities of 0.80 to 0.85 to each of 1,000 texts, which differ from one another."""
    text = " ".join(f"word{k}" for k in range(200))
    rows = [(k, f"{text} {k}") for k in range(1000)]
    rows += [(1000 + k, " ".join([text, *(f"own{k}x{j}" for j in range(35 + k % 13))])) for k in range(300)]
    got = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id >= 1000").collect()
    assert len(got) == 300 and {r.class_id for r in got} == {0} and min(r.n_links for r in got) >= 1000


def test_texts_that_only_share_a_line_are_not_split_again(spark, monkeypatch):
    """1,000 texts with one line in common, each with one near copy."""
    line, steps = " ".join(f"word{k}" for k in range(16)), []
    own = [f"{line} " + " ".join(f"own{k}x{j}" for j in range(40)) for k in range(1000)]
    rows = [(k, t) for k, t in enumerate(own)] + [(1000 + k, f"{t} tail") for k, t in enumerate(own)]
    monkeypatch.setattr(shingle_join, "materialize", lambda df, label: steps.append(label) or materialize(df, label))
    got = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(k, k % 1000, 1) for k in range(2000)]
    assert "typical-distances" not in steps


def test_texts_that_are_split_again_bring_their_signatures(spark, monkeypatch):
    """No split looks up the signatures of all texts again."""
    steps, text = [], " ".join(f"word{k}" for k in range(60))
    monkeypatch.setattr(shingle_join, "materialize", lambda df, label: steps.append((label, df.columns)) or materialize(df, label))
    got = shingle_join.similar_texts(spark.createDataFrame([(k, f"{text} {k}") for k in range(300)], "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 299)}
    later = [columns for label, columns in steps if label == "buckets"][1:]
    assert later and all("signature" in columns for columns in later)


def test_mixing_repeats_sources_to_their_weights(spark):
    docs = frame(spark, [(k, "abc", "big" if k % 10 else "small") for k in range(20_000)] + [(-1, None, None)])
    got = mixing.mix_sources(docs, weights={"big": 1.0, "small": 1.0}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in got}
    assert set(counts) == {"big", "small"} and all(9_300 < n < 10_700 for n in counts.values())
    one = sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert one == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()), key=str)


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(k, "text", "s", k, k, k) for k in range(50)], "doc_id long, text string, source string, cdf long, drawn long, document long")
    got = mixing.mix_sources(docs, epochs=3.0)
    assert got.columns == [*docs.columns, "copy"]
    assert got.count() > 50 and got.filter("cdf <> doc_id or drawn <> doc_id or document <> doc_id").isEmpty()


def test_poisson_quantiles():
    for rate in (0.3, 4.0, 900.0):
        cdf = mixing.poisson_cdf(rate)
        chance = np.diff(cdf, prepend=0)
        assert cdf[-1] == pytest.approx(1) and (chance * np.arange(len(cdf))).sum() == pytest.approx(rate)


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(200)]
    rows = []
    for k in range(600):
        text = rng.choices(words, k=40)
        if k % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["zounderhead", "zlockwit"])  # made-up insults
        rows.append((k, " ".join(text), "s"))
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(500)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, toxic int")
    docs = frame(spark, rows + [(600, None, "s"), (None, "zlockwit", "s")])
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == 602 and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] is not None and 500 <= r["doc_id"] < 600)
    untrained = toxicity.score_texts(docs, toxicity.train(docs, labels.limit(0)))
    assert {r["score"] for r in untrained.collect()} == {0.5}


def test_long_texts_that_are_toxic_throughout():
    """Very long texts hold most hashed n-grams by chance, also those that speak for clean texts."""
    rng = random.Random(4)
    def words(n):
        return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]
    common, friendly = words(200), words(60)
    texts = [" ".join(rng.choices(common, k=30) + (["zlockwit"] if k % 2 else rng.choices(friendly, k=12))) for k in range(400)]  # a made-up insult
    model = toxicity.fit_model(texts, np.arange(400) % 2)
    for n in (100, 3_000, 60_000):
        clean, toxic = (" ".join(w for k in range(n // 20) for w in [*words(19), *rng.choices(some, k=3)]) for some in (friendly, ["zlockwit"]))
        assert model.score(clean) < 0.5 < model.score(toxic)


def test_a_toxic_passage_counts_alike_in_short_and_long_texts():
    rng = random.Random(5)
    common = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(200)]
    def text(n):
        return " ".join(rng.choices(common, k=n))
    insult = " zlockwit " * 2  # made up for the test
    model = toxicity.fit_model([text(40) + insult * (k % 2) for k in range(400)], np.arange(400) % 2)
    for n in (0, 10, 330, 340, 1_000, 8_000):  # up to 48,000 characters before and after
        assert model.score(text(n) + text(n)) < 0.5 < model.score(text(n) + insult + text(n))


def test_url_rules_and_names(spark):
    urls = {"https://News.ORG/x": ("org/", "allow"), "http://a.example.org/es/1": ("example.org/es/", "block"), "http://example.org/en/12?q": ("example.org/en/1", "block"),
            "http://x.com/fr/": ("com/fr/", "allow"), "http://x.com/de/1": ("com/de/", "block"), "http://cheappillsonline.net/en/1": (None, "block"),
            "http://dailynews.net/en/1": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://news.org?x": (None, "allow")}
    got = url_filter.judge_urls(spark.createDataFrame([(u, "z") for u in urls], "url string, host string")).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == urls
