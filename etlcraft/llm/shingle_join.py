"""Similar documents by word shingles: a chosen-path join with exact checks.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least a threshold.  Texts with the same shingles are handled as
one.  Each run of the join samples a token (one of a text's minimum hashes) and
splits the texts by it; small buckets are compared in full.  At first all tokens
are tried: a text with few tokens in large buckets, such as one that only shares a
common line with many others, has met whatever resembles it in a small one and is
done.  In a large bucket every other text is compared with the bucket's typical signature.  Texts near that are
done, as whatever resembles them cannot be far from it and is linked to them; the
others are split again, by several tokens at once, so that a pair parted by one
token can meet under another.  Copies with edits of their own lie nearer to the
typical signature than to each other, so that a large group of them is done early.  There are as many runs as a pair at the threshold needs to be
found with the wanted probability at any depth.  Pairs that look
similar by their minimum hashes form families, and within a family every pair is
checked on whole shingle sets, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from etlcraft.llm.components import connected_components
from etlcraft.llm.shingles import mixed, shingle_hashes
from etlcraft.llm.vector_links import spanning_roots
from etlcraft.session import materialize
from etlcraft.sources.tables import read_table

MIN_JACCARD = 0.8
RECALL = 0.99999
TOKENS = 48  # minimum hashes of a text
BUCKET_ROWS = 100  # larger buckets are split again
NEAR_TYPICAL = 14  # texts that differ from their bucket's typical signature in so many tokens at most are not split again
TYPICAL_OF = 64  # texts of a bucket that give its typical signature
MAX_DEPTH = 6  # texts that share so many sampled tokens are one family without a comparison
TILE_ROWS = 512
_SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(texts: list[str]) -> Iterator[tuple[int, bytes]]:
    """For each text, a key shared by texts with the same shingles and its minimum hashes; key 0 for a text without words."""
    at = 0
    while at < len(texts):
        size, stop = 0, at
        while stop < len(texts) and (size == 0 or size + len(texts[stop]) < 200_000):  # fits in a core's cache
            size += len(texts[stop]) + 1
            stop += 1
        hashes, counts = shingle_hashes(texts[at:stop])
        some = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[some]
        least = np.zeros((stop - at, TOKENS), dtype="<u4")
        keys = np.zeros(stop - at, dtype=np.int64)
        if len(some):
            for k, seed in enumerate(_SEEDS):
                least[some, k] = np.minimum.reduceat((hashes * seed) >> np.uint64(32), starts)
            keys[some] = mixed(np.add.reduceat(mixed(hashes), starts)).view(np.int64) | 1
        yield from zip(keys.tolist(), map(bytes, least), strict=True)
        at = stop


def search_plan(min_jaccard: float, recall: float) -> tuple[int, int, int]:
    """Tokens that a similar pair shares at least, runs, and tokens by which a large bucket is split at once.

    Half of the pairs that ``recall`` lets go may share fewer tokens, the
    other half may be parted in all runs, even if every bucket is split down to
    the last depth.
    """
    lost = (1 - recall) / 2
    chance = np.array([math.comb(TOKENS, m) * min_jaccard ** m * (1 - min_jaccard) ** (TOKENS - m) for m in range(TOKENS + 1)])
    least = max(1, int(np.searchsorted(np.cumsum(chance), lost, side="right")))
    same = np.arange(least, TOKENS + 1) / TOKENS
    branches = math.ceil(1.6 / min_jaccard)  # more than one of them keeps a pair together on average
    found = np.ones(len(same))  # by splitting a bucket that holds both, down to the last depth
    for _ in range(MAX_DEPTH - 1):
        found = 1 - (1 - same * found) ** branches
    runs = 1
    while (chance[least:] * (1 - same * found) ** runs).sum() > lost:
        runs += 1
    return least, runs, branches


def _part(bucket: str, token: Column, *branch: str) -> Column:
    """The path of the part of ``bucket`` whose texts share the value of their token number ``token``."""
    return F.xxhash64(bucket, *branch, F.substring("signature", (4 * token + 1).cast("int"), F.lit(4)))


@F.pandas_udf(IntegerType())
def _differing(signature: pd.Series, other: pd.Series) -> pd.Series:
    """In how many tokens two signatures differ."""
    a, b = (np.frombuffer(b"".join(x), "<u4").reshape(-1, TOKENS) for x in (signature, other))
    return pd.Series((a != b).sum(axis=1), dtype="int32")


@F.pandas_udf(BinaryType())
def _typical(signatures: pd.Series) -> pd.Series:
    """The most common value of each token among several signatures."""
    def most_common(tokens: np.ndarray) -> int:
        values, counts = np.unique(tokens, return_counts=True)
        return values[counts.argmax()]

    return signatures.map(lambda some: np.apply_along_axis(most_common, 0, np.frombuffer(b"".join(some), "<u4").reshape(-1, TOKENS)).astype("<u4").tobytes())


def candidate_links(classes: DataFrame, min_jaccard: float = MIN_JACCARD, recall: float = RECALL) -> DataFrame:
    """Links (a, b) that join the keys of ``classes`` (key, signature) into families of possibly similar texts."""
    least, runs, branches = search_plan(min_jaccard, recall)
    found: list[DataFrame] = []
    members = classes.select("key", F.explode(F.sequence(F.lit(0), F.lit(max(runs, TOKENS) - 1))).alias("run"), "signature")
    members = members.select("key", "run", _part("run", F.col("run") % TOKENS).alias("path"))
    for depth in range(1, MAX_DEPTH + 1):
        sizes = members.groupBy("path").agg(F.count("*").alias("size"), F.min_by("key", F.xxhash64("key", "path")).alias("centre")).filter("size > 1")
        shared = materialize(members.join(sizes, "path"), "buckets")
        found.append(_compare_buckets(shared.filter(F.col("size") <= BUCKET_ROWS), classes, least))
        large = shared.filter(F.col("size") > BUCKET_ROWS)
        if depth == 1:
            large = _crowded(large, classes, least, runs)  # from here on, rows carry their signature
        if depth == MAX_DEPTH:
            found.append(large.select(F.col("key").alias("a"), F.col("centre").alias("b")))
        elif large.isEmpty():
            break
        else:
            slot = F.pmod(F.xxhash64("key", "path"), F.lit(TYPICAL_OF)).alias("slot")
            some = large.groupBy("path", slot).agg(F.min_by("signature", "key").alias("signature"))
            typical = some.groupBy("path").agg(F.collect_list("signature").alias("some")).select("path", _typical("some").alias("other"))
            measured = large.join(typical, "path").select("key", "path", "signature", _differing("signature", "other").alias("differing"))
            measured = materialize(measured, "typical-distances")
            # two texts that differ in d tokens differ from a third signature in numbers at most d apart
            done = measured.filter(F.col("differing") <= NEAR_TYPICAL).groupBy("path").agg(F.min("key").alias("hub"), F.max("differing").alias("reach"))
            near = measured.join(done, "path").filter(F.col("differing") <= TOKENS - least + F.col("reach"))
            found.append(near.select(F.col("key").alias("a"), F.col("hub").alias("b")))
            rest = measured.filter(F.col("differing") > NEAR_TYPICAL).select("key", "path", "signature", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))).alias("branch"))
            token = F.pmod(F.xxhash64("path") % TOKENS + F.col("branch") * max(1, TOKENS // branches), F.lit(TOKENS))
            members = rest.select("key", "signature", _part("path", token, "branch").alias("path"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _crowded(large: DataFrame, classes: DataFrame, least: int, runs: int) -> DataFrame:
    """The rows of the first ``runs`` in ``large`` (key, run, ...) whose texts have ``least`` tokens or more in large buckets, with their signatures.

    Any other text shares a token of a small bucket with each text that resembles it, and was compared there.
    """
    common = large.filter(F.col("run") < TOKENS).groupBy("key").agg(F.count("*").alias("common"))
    crowded = common.filter(F.col("common") >= least).select("key")
    return materialize(large.filter(F.col("run") < runs).join(crowded, "key", "left_semi").join(classes, "key"), "crowded-buckets")


def _compare_buckets(members: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """Link the texts of each bucket that share ``least`` tokens; several whole buckets make a group."""
    groups = 1 + members.count() // 20_000

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("path", kind="stable")
        path, key = rows["path"].to_numpy(), rows["key"].to_numpy()
        tokens = np.frombuffer(b"".join(rows["signature"]), "<u4").reshape(-1, TOKENS)
        pairs = []
        for step in range(1, BUCKET_ROWS):
            at = np.flatnonzero(path[step:] == path[:-step])
            if not len(at):
                break
            alike = (tokens[at] == tokens[at + step]).sum(axis=1) >= least
            pairs.append(np.column_stack([at[alike], at[alike] + step]))
        if not pairs:
            return pd.DataFrame({"a": [], "b": []})
        ids, row = np.unique(key, return_inverse=True)
        root = spanning_roots(row[np.concatenate(pairs)], len(ids))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    signed = members if "signature" in members.columns else members.join(classes, "key")
    group = F.pmod("path", F.lit(groups)).alias("group")
    return signed.select("key", "path", "signature", group).groupBy("group").applyInPandas(compare, "a long, b long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of ``sets`` share."""
    lengths = [len(s) for s in sets]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(values), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        some = np.zeros((len(sets), 8192), dtype=np.float32)
        some[row[a:b], column[a:b] - start] = 1
        shared += some @ some.T
    return shared


def _check_tiles(rows: pd.DataFrame, min_jaccard: float) -> pd.DataFrame:
    out = []
    for (_, low, high), tile in rows.groupby(["family", "low", "high"], sort=False):
        tile = tile.drop_duplicates("key").sort_values("key")
        sets = [np.frombuffer(s, "<u8") for s in tile["hashes"]]
        size = np.array([len(s) for s in sets], dtype=np.float64)
        shared = _overlaps(sets).astype(np.float64)
        linked = shared >= min_jaccard * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if low != high:  # pairs within a block are another tile's
            block = tile["block"].to_numpy()
            linked &= block[:, None] != block
        copies, key = tile["copies"].to_numpy(), tile["key"].to_numpy()
        root = spanning_roots(np.argwhere(linked), len(key))
        hit = np.flatnonzero(linked.any(axis=1))
        out.append(pd.DataFrame({"key": key[hit], "links": linked[hit] @ copies, "root": key[root[hit]]}))
    return pd.concat(out)


def similar_texts(docs: DataFrame, min_jaccard: float = MIN_JACCARD, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id reachable by links, and ``n_links``
    the number of other rows linked directly, copies included.  Texts that are
    null or have no words are linked with nothing.  Rows may repeat a doc_id;
    a null doc_id has a null class unless a copy has an id.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, least = zip(*signatures(batch["text"].to_pylist()), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.int64()), pa.array(least, pa.binary())], ["doc_id", "key", "signature"])

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(texts.mapInArrow(sign, f"doc_id {kind}, key long, signature binary"), "signatures")
    # one copy for all texts with the same shingles: the smallest doc_id stands for them
    classes = materialize(signed.filter("key <> 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("signature").alias("signature")), "text-classes")
    families = materialize(connected_components(candidate_links(classes.select("key", "signature"), min_jaccard, recall)), "families")

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                some = batch.slice(at, 64)
                whole = some["text"].to_pylist()
                hashes, counts = shingle_hashes(whole)
                sets = [np.unique(x).astype("<u8").tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                same = pa.array([k for k, _ in signatures(whole)], pa.int64())  # a repeated doc_id also brings other texts
                columns = [some["key"], some["copies"], some["family"], some["size"], pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.compute.equal(same, some["key"]))

    names = ["key", "copies", "family", "size", "hashes"]
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    wanted = families.join(sizes, "component").withColumnsRenamed({"node": "key", "component": "family"}).join(classes.drop("signature"), "key")
    sets = texts.join(wanted, "doc_id").mapInArrow(hash_sets, "key long, copies long, family long, size long, hashes binary")
    blocks = (1 + F.floor(F.col("size") / TILE_ROWS)).cast("int")
    tiled = sets.withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int")).withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tiled = tiled.select("key", "copies", "family", "hashes", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    groups = 1 + families.count() // 2000
    group = F.pmod(F.xxhash64("family", "low", "high"), F.lit(groups))
    links = materialize(tiled.groupBy(group.alias("group")).applyInPandas(lambda rows: _check_tiles(rows, min_jaccard), "key long, links long, root long"), "text-links")

    near = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    joined = classes.select("key", "doc_id", "copies").join(counts, "key", "left").join(near, F.col("key") == F.col("node"), "left")
    joined = materialize(joined.select("key", "doc_id", F.coalesce("component", "key").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "linked-classes")
    # only classes with links need a lookup
    named = joined.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    answers = joined.filter("n_links > 0").join(named, "component").select("key", "class_id", "n_links")
    out = signed.select("doc_id", "key").join(answers, "key", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar texts among all ``documents``."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
