"""Near-duplicate vectors: all pairs above a cosine threshold, with cover trees.

On the unit sphere a cosine of at least c is a distance of at most
sqrt(2 - 2c).  The vectors of a label are dealt into blocks, each block becomes
a cover tree (nested levels of centres, each level with half the radius of the
one above), and each pair of blocks is traversed together from the top: a pair
of nodes is dropped when its centres are further apart than the threshold plus
both covering radii.  What is left at the bottom is compared exactly.  Pairs are
counted where they are found; only a spanning forest of them leaves the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.llm.components import connected_components
from etlcraft.session import materialize
from etlcraft.sources.tables import read_table

MIN_COSINE = 0.93
BLOCK_ROWS = 2048
LEVELS = 4  # radii 1, 1/2, 1/4 and 1/8 below the root


def cover_tree(points: np.ndarray, levels: int = LEVELS) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Levels of (centres as rows of ``points``, each centre's parent on the level above, covering radius).

    Every point is within a level's radius of its centre there, and a centre
    stays one on all levels below.  The last level is the points themselves.
    """
    tree = [(np.array([0]), np.array([0]), 2.0)]
    member = np.zeros(len(points), dtype=np.int64)  # the node of each point on the current level
    for level in range(levels):
        radius, above = 0.5 ** level, tree[-1][0]
        centres, parents, now = [], [], np.full(len(points), -1)
        for node in range(len(above)):
            left = np.flatnonzero(member == node)
            centre = above[node]
            while len(left):
                near = ((points[left] - points[centre]) ** 2).sum(axis=1) <= radius * radius
                near |= left == centre
                now[left[near]] = len(centres)
                centres.append(centre)
                parents.append(node)
                left = left[~near]
                centre = left[0] if len(left) else -1
        member = now
        tree.append((np.array(centres), np.array(parents), radius))
    tree.append((np.arange(len(points)), member, 0.0))
    return tree


def linked_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a cosine of at least ``min_cosine``, by dual traversal."""
    reach = (2 - 2 * min_cosine) ** 0.5 + 1e-9
    alive = np.ones((1, 1), dtype=bool)
    for (own, up, radius), (other, other_up, other_radius) in zip(cover_tree(a)[1:], cover_tree(b)[1:], strict=True):
        open_ = alive[np.ix_(up, other_up)]
        rows, cols = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        alive = np.zeros_like(open_)
        if len(rows) and len(cols):
            cosine = a[own[rows]] @ b[other[cols]].T
            bound = reach + radius + other_radius
            fits = cosine >= min_cosine if not radius else 2 - 2 * cosine <= bound * bound
            alive[np.ix_(rows, cols)] = open_[np.ix_(rows, cols)] & fits
    return alive


def spanning_roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node it is connected to."""
    root = np.arange(n)
    while len(pairs):
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for end in (0, 1):
            np.minimum.at(new, root[pairs[:, end]], low)
            np.minimum.at(new, pairs[:, end], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link the vectors of ``vectors`` (vec_id, embedding, label) that share a label and are near each other.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable by
    links) and kept (vec_id = component_id).  Vectors without a label, of
    length zero, null, or with null, NaN or infinite components have no links;
    neither do vectors of different dimension.  Rows that repeat a vec_id are
    vectors of their own, each with its own links and component.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    fits = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length > 0) & (length < float("inf"))  # null, NaN and zero fail
    # tells rows with the same vec_id apart, unless they are alike and so have the same links
    keyed = vectors.select("vec_id", "label", "embedding", F.when(fits, F.xxhash64("embedding", "label")).alias("vector"))
    usable = keyed.filter("vector is not null").select("vec_id", "vector", "embedding", F.struct("label", F.size("embedding").alias("width")).alias("class"))
    blocks = usable.groupBy("class").agg((1 + F.floor(F.count("*") / block_rows)).cast("int").alias("blocks"))
    dealt = usable.join(blocks, "class").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # a block meets each block of its label, itself included, in one group
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("*", partner.alias("partner")).select("class", "vec_id", "vector", "embedding", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["vec_id", "vector"], kind="stable")
        points = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        points /= np.sqrt((points ** 2).sum(axis=1))[:, None]
        ids, vector = rows["vec_id"].to_numpy(), rows["vector"].to_numpy()
        low = np.flatnonzero(rows["block"] == key[1])
        high = np.flatnonzero(rows["block"] == key[2])
        if not len(low) or not len(high):
            return pd.DataFrame({"vec_id": [], "vector": [], "n_links": [], "root_id": [], "root_vector": []})
        links = linked_pairs(points[low], points[high], min_cosine)
        if key[1] == key[2]:
            np.fill_diagonal(links, False)
        counts = np.zeros(len(ids), dtype=np.int64)
        counts[low] += links.sum(axis=1)
        if key[1] != key[2]:
            counts[high] += links.sum(axis=0)
        at = np.argwhere(links)
        root = spanning_roots(np.column_stack([low[at[:, 0]], high[at[:, 1]]]), len(ids))
        hit = np.flatnonzero(counts)
        return pd.DataFrame({"vec_id": ids[hit], "vector": vector[hit], "n_links": counts[hit], "root_id": ids[root[hit]], "root_vector": vector[root[hit]]})

    found = materialize(dealt.groupBy("class", "low", "high").applyInPandas(compare, "vec_id long, vector long, n_links long, root_id long, root_vector long"), "vector-links")
    # a node's vec_id comes first, so that a component's smallest node has its smallest vec_id
    components = connected_components(found.select(F.struct("vec_id", "vector").alias("a"), F.struct(F.col("root_id").alias("vec_id"), F.col("root_vector").alias("vector")).alias("b")))
    components = components.select("node.vec_id", "node.vector", F.col("component.vec_id").alias("smallest"))
    # rows that are alike in full have counted their links together
    alike = usable.groupBy("vec_id", "vector").agg(F.count("*").alias("rows"))
    counts = found.groupBy("vec_id", "vector").agg(F.sum("n_links").alias("links")).join(alike, ["vec_id", "vector"]).select("vec_id", "vector", F.expr("links div rows").alias("links"))
    out = keyed.select("vec_id", "vector").join(counts, ["vec_id", "vector"], "left").join(components, ["vec_id", "vector"], "left")
    component = F.coalesce("smallest", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return vector_links(read_table(spark, tables_dir, "embeddings"))
