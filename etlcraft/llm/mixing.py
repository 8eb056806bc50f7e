"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should weigh r times what it weighs now has each of its documents
repeated r times on average.  The count of a document is the Poisson quantile of
a uniform number hashed from its doc_id and a seed, so it needs no coordination
and comes out alike after a lost task.  The copies are then shuffled globally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.session import materialize
from etlcraft.sources.tables import read_table

SEED = 20_011
#: Target weights are the sizes to this power: 1 keeps the mixture, 0 makes all sources alike.
EVENNESS = 0.7


def poisson_cdf(rate: float) -> np.ndarray:
    """P(count <= k) for k from 0 until it reaches 1 in double precision."""
    top = int(rate + 12 * rate ** 0.5 + 40)
    k = np.arange(1, top + 1)
    log = np.concatenate([[0.0], np.cumsum(np.log(max(rate, 1e-300)) - np.log(k))]) - rate
    return np.minimum(1.0, np.cumsum(np.exp(log)))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = EVENNESS, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions for each source: source, n_chars, rate.

    ``weights`` gives target shares by source, of which only the proportions
    matter; a source without one gets none.  Without ``weights``, sizes to the
    power ``evenness`` are the targets.  The result has ``epochs`` times as
    many characters as ``docs``, on average.  A null source is one of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)).alias("n_chars"))
    if weights is None:
        target = F.col("n_chars").cast("double") ** evenness
    else:
        known = docs.sparkSession.createDataFrame(list(weights.items()) or [("", 0.0)], "_name string, _weight double")
        sizes = sizes.join(known, sizes["source"].eqNullSafe(known["_name"]), "left")
        target = F.coalesce("_weight", F.lit(0.0))
    stored = materialize(sizes.select("source", "n_chars", target.alias("_target")), "source-sizes")
    total, targets = stored.agg(F.sum("n_chars"), F.sum("_target")).first()
    share = F.col("_target") / F.lit(float(targets or 1))
    return stored.select("source", "n_chars", (share * F.lit(float(total or 0) * epochs) / F.col("n_chars")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = EVENNESS, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """Repeat the rows of ``docs`` (doc_id, text, source, ...) towards the target weights, in random order.

    All columns are kept and ``copy`` (from 1) is added.  A document can come
    out more than once or not at all: its expected count is its source's rate.
    Rows that share a doc_id get the same count.
    """
    @F.pandas_udf("array<double>")
    def cdf(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_cdf)

    rates = materialize(source_rates(docs, weights, evenness, epochs).select(F.col("source"), cdf("rate").alias("cdf")), "source-rates")
    own = [c for c in docs.columns if c != "copy"]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0 ** -53)
    # the document's columns travel as one, whatever their names
    drawn = docs.select(F.struct(*own).alias("document"), uniform.alias("drawn")).join(rates, F.col("document.source").eqNullSafe(F.col("source")))
    copies = F.expr("sequence(1, size(filter(cdf, c -> c <= drawn)))")
    repeated = drawn.filter("cdf[0] <= drawn").select("document", F.explode(copies).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "document.doc_id", "copy")
    return repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("document.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with large sources thinned out and small ones repeated."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
