"""Exact nearest rows by integer inner product, one term at a time.

A vector's components are quantized to whole weights; a component is a term
and its non-zero weights are the term's postings.  A task has a block of
queries and a block of rows: for each term it scatters the queries' weights
times the postings into dense score arrays, and then selects each query's best.
The bests of all blocks are merged.  Every query meets every row once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlcraft.sources.tables import read_table

BLOCK_ROWS = 4096
SCALE = 256
_RESULT = "query_id long, rank int, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``weights``, floor(scale * x) of each component; rows that are null, or hold null, NaN or infinity, are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("weights"))


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` highest scores among ``rows``; ties go to the smaller vec_id."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "rank": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id", kind="stable")
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    width = max(map(len, [*rows["weights"], *queries["weights"]]), default=0)

    def matrix(weights: pd.Series) -> np.ndarray:
        out = np.zeros((len(weights), width), dtype=np.int64)
        for at, w in enumerate(weights):
            out[at, :len(w)] = w
        return out

    postings, wanted = matrix(rows["weights"]).T.copy(), matrix(queries["weights"])
    terms = [(np.flatnonzero(p), p[p != 0]) for p in postings]
    found = []
    for at in range(0, len(own), 256):
        some = wanted[at:at + 256]
        scores = np.zeros((len(some), len(ids)), dtype=np.int64)
        for term, (where, weights) in enumerate(terms):
            using = np.flatnonzero(some[:, term])
            if len(using) == len(some) and len(where) == len(ids):
                scores += some[:, term, None] * weights
            elif len(using) and len(where):
                scores[np.ix_(using, where)] += some[using, term, None] * weights
        for query, line in zip(own[at:at + 256], scores, strict=True):
            others = np.flatnonzero(ids != query)
            line = line[others]
            if len(line) > k:
                least = np.partition(line, len(line) - k)[len(line) - k]
                above = np.flatnonzero(line > least)
                keep = np.concatenate([above, np.flatnonzero(line == least)[:k - len(above)]])
            else:
                keep = np.arange(len(line))
            found.append(pd.DataFrame({"query_id": query, "rank": 0, "vec_id": ids[others[keep]], "score": line[keep]}))
    return pd.concat(found)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    ``rows`` and ``queries`` have vec_id and integer ``weights``; shorter
    vectors count as filled up with zeros.  A row with the query's own vec_id
    is not among its results.  Repeated rows are results of their own; a
    repeated query is answered once.  Scores must fit in 64 bits.
    """
    queries = queries.dropDuplicates(["vec_id"])
    n_rows, n_queries = (1 + df.count() // block_rows for df in (rows, queries))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        asks = F.lit(df is queries).alias("asks")
        return df.select("vec_id", "weights", asks, mine, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    both = dealt(queries, "query_block", n_queries, "row_block", n_rows).unionByName(dealt(rows, "row_block", n_rows, "query_block", n_queries))
    found = both.groupBy("query_block", "row_block").applyInPandas(lambda b: best_in_block(b[b["asks"]], b[~b["asks"]], k), _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` for every fiftieth vector id."""
    rows = quantize(read_table(spark, tables_dir, "embeddings"))
    return top_k(rows, rows.filter(F.col("vec_id") % 50 == 0))
