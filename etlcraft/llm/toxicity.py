"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram that a text holds counts once and is scaled by the naive Bayes
log-count ratio of the two classes; logistic regression fits the weights on
top.  The model is a table of one weight for each hashed n-gram, fitted on a
bounded sample of labelled documents.  Every document is scored in full, by
overlapping windows of one length, and its most toxic window counts: an insult
weighs the same however much clean text stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.sources.tables import read_table

ORDERS = (4, 5, 6, 7, 8)  # a code of 8 bytes fits in 64 bits
SLOT_BITS = 20
WINDOW_CHARS = 4000  # each window of a longer text overlaps half of the one before
#: Labelled documents of each class that the fit uses at most; they are gathered on the driver.
SAMPLE_PER_CLASS = 2500
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that separate words (ASCII other than letters and digits) read as spaces.
_PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], dtype=np.uint8)


def ngram_slots(text: str) -> np.ndarray:
    """Hashed slots of all character n-grams, in UTF-8 bytes of the lower-cased words, a space between them."""
    raw = _PLAIN[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]
    code, out = raw.astype(np.uint64), []
    for n in range(2, max(ORDERS) + 1):
        if len(raw) < n:
            break
        code = code[:-1] | (raw[n - 1:].astype(np.uint64) << np.uint64(8 * (n - 1)))
        if n in ORDERS:
            out.append(((code + np.uint64(n)) * _MIX) >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(out).astype(np.int32) if out else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    """``weights`` by n-gram slot; an n-gram that says nothing has weight 0."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.evidence(text), -500, 500))))

    def evidence(self, text: str) -> float:
        """The highest sum of weights that a window of ``text`` has."""
        last = max(0, len(text) - WINDOW_CHARS)
        starts = [*range(0, last, WINDOW_CHARS // 2), last]
        return max(self._weight(text[at:at + WINDOW_CHARS]) for at in starts)

    def _weight(self, window: str) -> float:
        slots = ngram_slots(window)
        return self.weights[np.unique(slots[self.weights[slots] != 0])].sum(dtype=np.float64)


def _calibrated(evidence: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Scale and bias that turn ``evidence`` into probabilities, where label 1 is as common as ``share``."""
    weight = np.where(labels == 1, share / np.count_nonzero(labels == 1), (1 - share) / np.count_nonzero(labels == 0))

    def fitted(scale: float) -> tuple[float, float, float]:
        """The log loss at ``scale``, with the bias that makes the mean probability ``share``."""
        low, high = -500.0, 500.0
        for _ in range(60):
            bias = (low + high) / 2
            mean = weight @ (1 / (1 + np.exp(-np.clip(scale * evidence + bias, -500, 500))))
            low, high = (bias, high) if mean < share else (low, bias)
        return float(weight @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (scale * evidence + bias))), scale, bias

    return min(map(fitted, np.geomspace(0.5, 4, 13)))[1:]


def fit_model(texts: list[str], labels: np.ndarray, toxic_share: float = 0.5, min_docs: int = 8, min_ratio: float = 2.5, steps: int = 200) -> ToxicityModel:
    """Fit on ``texts`` with ``labels`` 0 or 1.

    N-grams in under ``min_docs`` texts, or about as common in both classes,
    are left out.  ``toxic_share`` is how common label 1 is outside the
    sample; scores are calibrated to it.  Without texts of both classes, every
    score is ``toxic_share``.
    """
    size = 1 << SLOT_BITS
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    n = np.bincount(labels, minlength=2).astype(float)
    if not n.all():
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    counts = np.zeros((2, size))
    for text, label in zip(texts, labels, strict=True):
        counts[label, np.unique(ngram_slots(text))] += 1
    ratio = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
    ratio[(counts.sum(axis=0) < min_docs) | (np.abs(ratio) < min_ratio)] = 0
    held = [np.unique(s[ratio[s] != 0]) for s in map(ngram_slots, texts)]  # hashed again rather than all held in memory
    lengths = np.array([len(s) for s in held])
    flat, row = np.concatenate(held), np.repeat(np.arange(len(held)), lengths)
    value = ratio[flat]
    w, bias, target = np.zeros(size), 0.0, labels.astype(float)
    squares, bias_squares = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        margin = bias + np.bincount(row, weights=value * w[flat], minlength=len(held))
        gap = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target
        slope = np.bincount(flat, weights=value * gap[row], minlength=size) / len(held) + 1e-4 * w
        squares += slope ** 2
        bias_squares += gap.mean() ** 2
        w -= 0.1 * slope / np.sqrt(squares)
        bias -= 0.1 * gap.mean() / bias_squares ** 0.5
    model = ToxicityModel((w * ratio).astype(np.float32), 0.0)
    scale, model.bias = _calibrated(np.array([model.evidence(t) for t in texts]), labels, share)
    model.weights *= np.float32(scale)
    return model


def in_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is held out: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on documents outside the held-out fold whose ``labels.toxic`` is 0 or 1.

    Up to ``per_class`` documents of each class are taken, by a hash of their
    ids.  Labels without a document, and null labels, are skipped.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold()).select("doc_id", F.col("toxic").cast("int").alias("_toxic")).distinct()
    share = usable.agg(F.avg("_toxic")).first()[0]
    picked = [usable.filter(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")  # at most 2 * per_class rows
    rows = sample.select(F.coalesce("text", F.lit("")), "_toxic").collect()
    rows.sort(key=lambda r: (r[1], r[0]))
    return fit_model([r[0] for r in rows], np.array([r[1] for r in rows], dtype=np.int64), 0.5 if share is None else share)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` from 0 to 1 added; a null text is scored as an empty one."""
    own = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size: one weight for each slot

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*own, "score"])

    rows = docs.select(*own)
    return rows.mapInArrow(scored, rows.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
