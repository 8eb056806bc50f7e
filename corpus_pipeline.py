"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns a DataFrame,
which is written as Parquet and read again as the next stage's input.  All but
the last return documents: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.llm import mixing, packing, shingle_join, substring_dedup, toxicity
from etlcraft.session import materialize
from etlcraft.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.5 or more."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(docs, model).filter("score < 0.5").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar texts.

    Rows that share a doc_id count as one document and stay or go together.
    """
    classes = shingle_join.similar_texts(docs)
    others = materialize(classes.filter("class_id < doc_id").select("doc_id").distinct(), "similar-documents")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; a document may end up empty."""
    cut = substring_dedup.remove_repeats(docs)
    # a cut can leave part of a character behind
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out large sources and repeat small ones."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 ids."""
    return packing.pack(materialize(packing.token_pieces(docs), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_similar),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
