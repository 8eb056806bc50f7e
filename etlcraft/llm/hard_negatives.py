"""Hard negatives for contrastive training: rows of another label that resemble an anchor, but not too much.

Vectors are quantized to whole weights and compared by integer inner product.
Each task holds a block of rows with one list per dimension, sorted by weight,
and searches it by the threshold algorithm.  An anchor reads every list from
the end that its own weight favours (sorted access), scores each row it meets
(random access), and stops once no unread row can enter a result: the sum of
the weights last read, times the anchor's, bounds all that is still to come.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
SCALE = 256
_UNBOUNDED = 1 << 62
_WINDOW = "array<struct<positive_id: long, positive_score: long, low: long, high: long>>"
_FOUND = "anchor_id long, content long, place int, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """Rows of a block with, for each dimension, their numbers in ascending order of weight."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.order = np.argsort(weights.T, axis=1, kind="stable")

    def among(self, keep: np.ndarray) -> np.ndarray:
        """The lists with only the rows marked in ``keep``."""
        return self.order[keep[self.order]].reshape(len(self.order), -1)

    def best(self, lists: np.ndarray, anchor_id: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the numbers and scores of its ``k`` best rows; ties go to the smaller id.

        ``lists`` are those of :meth:`among`.  Rows with the anchor's id are passed over.
        """
        used = np.flatnonzero(anchor)
        signed = np.where(anchor[used, None] > 0, lists[used, ::-1], lists[used])  # best first
        unread = np.zeros(len(self.ids), dtype=bool)
        unread[lists[0]] = True
        unread &= self.ids != anchor_id
        met, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        at, step, length = 0, 8, lists.shape[1]
        while at < length and len(used):
            fresh = np.zeros(len(self.ids), dtype=bool)
            fresh[signed[:, at:at + step]] = True
            fresh = np.flatnonzero(fresh & unread)
            unread[fresh] = False
            met.append(fresh)
            scores.append(self.weights[fresh] @ anchor)
            at, step = min(at + step, length), step * 2
            bound = int((self.weights[signed[:, at - 1], used] * anchor[used]).sum())
            so_far = np.concatenate(scores)
            if all(self._settled(so_far, lo, hi, k, bound) for lo, hi in zip(low, high, strict=True)):
                break
        else:  # an anchor without weights scores nothing but zeros
            rest = np.flatnonzero(unread)
            met.append(rest)
            scores.append(self.weights[rest] @ anchor)
        rows, points = np.concatenate(met), np.concatenate(scores)
        found = []
        for lo, hi in zip(low, high, strict=True):
            inside = np.flatnonzero((points >= lo) & (points <= hi))
            if len(inside) > k:
                least = np.partition(points[inside], len(inside) - k)[len(inside) - k]
                inside = inside[points[inside] >= least]
            inside = inside[np.lexsort((self.ids[rows[inside]], -points[inside]))[:k]]
            found.append((rows[inside], points[inside]))
        return found

    @staticmethod
    def _settled(scores: np.ndarray, low: int, high: int, k: int, bound: int) -> bool:
        """Whether no row with a score of at most ``bound`` can change the window's result."""
        if bound < low:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= k and bound < np.partition(inside, len(inside) - k)[len(inside) - k]


def best_in_block(block: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best rows of the block in each window of each of its anchors."""
    columns = [c.split()[0] for c in _FOUND.split(", ")]
    block = block.drop_duplicates(["vec_id", "content", "asks"])  # alike rows count once
    anchors, rows = block[block["asks"]], block[~block["asks"]]
    if not len(anchors) or not len(rows):
        return pd.DataFrame(columns=columns)
    width = max(1, *map(len, block["weights"]))

    def matrix(weights: pd.Series) -> np.ndarray:
        out = np.zeros((len(weights), width), dtype=np.int64)
        for at, w in enumerate(weights):
            out[at, :len(w)] = w
        return out

    lists = SortedLists(rows["vec_id"].to_numpy(), matrix(rows["weights"]))
    labels, found = rows["label"].to_numpy(), []
    for label, some in anchors.groupby("label"):
        wanted = lists.among((labels == label) == same_label)
        for anchor_id, content, windows, anchor in zip(some["vec_id"], some["content"], some["windows"], matrix(some["weights"]), strict=True):
            low, high = ([w[bound] for w in windows] for bound in ("low", "high"))
            for place, (window, (at, scores)) in enumerate(zip(windows, lists.best(wanted, anchor_id, anchor, low, high, k), strict=True)):
                found.append(pd.DataFrame({"anchor_id": anchor_id, "content": content, "place": place, "positive_id": window["positive_id"],
                                           "positive_score": window["positive_score"], "vec_id": lists.ids[at], "score": scores}))
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)


def _search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows in each of the anchors' windows, of their own label or of all others; ``place`` numbers the windows, ``rank`` the rows."""
    n_rows, n_anchors = blocks

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, asks: bool) -> DataFrame:
        windows = F.col("windows") if asks else F.lit(None).cast(_WINDOW).alias("windows")
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        return df.select("vec_id", "content", "label", "weights", windows, F.lit(asks).alias("asks"), mine,
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    both = (dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows, True)
            .unionByName(dealt(rows, "row_block", n_rows, "anchor_block", n_anchors, False)))
    found = both.groupBy("anchor_block", "row_block").applyInPandas(lambda b: best_in_block(b, k, same_label), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "content", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels whose score stays in a window.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a SQL
    condition on them.  A row's score is its inner product with the anchor,
    each component taken as floor(scale * x).  An anchor's positives are its
    best rows of the same label; its negatives are the best of other labels
    that score between ``least_percent`` and ``most_percent`` of the
    positive's score.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows with a null vec_id, label or
    vector, or a null or non-finite component, take no part; shorter vectors
    count as filled up with zeros.  Rows alike in id, label and vector count
    once; other rows that share an id are answered separately, and none is a
    result for its own id.  Scores must fit in 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    marked = F.coalesce(F.expr(is_anchor), F.lit(False)).alias("marked")
    rows = (vectors.select("vec_id", "label", "embedding", marked).filter("vec_id is not null and label is not null and embedding is not null")
            .filter(finite).select("vec_id", "label", "marked", whole.alias("weights")).withColumn("content", F.xxhash64("label", "weights")))
    anchors = rows.filter("marked")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("marked")).first()
    blocks = 1 + n_rows // block_rows, 1 + n_anchors // BLOCK_ANCHORS

    def window(positive_id, positive_score, low, high):
        fields = zip((positive_id, positive_score, low, high), ("positive_id", "positive_score", "low", "high"), strict=True)
        return F.struct(*[c.cast("long").alias(name) for c, name in fields])

    anything = F.array(window(F.lit(None), F.lit(None), F.lit(-_UNBOUNDED), F.lit(_UNBOUNDED))).cast(_WINDOW)
    nearest = _search(rows, anchors.withColumn("windows", anything), positives, True, blocks)
    # whole scores s with least * p <= 100 * s <= most * p
    low = F.expr(f"({least_percent} * score + pmod(-{least_percent} * score, 100)) div 100")
    high = F.expr(f"({most_percent} * score - pmod({most_percent} * score, 100)) div 100")
    windows = (nearest.groupBy(F.col("anchor_id").alias("vec_id"), "content")
               .agg(F.array_sort(F.collect_list(window(F.col("vec_id"), F.col("score"), low, high))).cast(_WINDOW).alias("windows")))
    found = _search(rows, anchors.join(windows, ["vec_id", "content"]), negatives, False, blocks)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
