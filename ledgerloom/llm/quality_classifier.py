"""A quality score from document statistics by regularised quadratic discriminants.

Each class is a normal distribution over transformed statistics of a text: how long its
words and lines are, how often it repeats itself, and which kinds of characters it uses.
Class covariances shrink towards the pooled one and its diagonal, which keeps them
invertible with few labels. Their Cholesky factors are computed once when fitting; a
score is the difference of two Mahalanobis log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import stored

STATISTICS = ["words", "word_length", "distinct_words", "distinct_pairs", "top_word", "line_words", "upper", "digits",
              "sentence_marks", "symbols", "bangs", "bars", "non_ascii", "stutter"]
_KIND = np.zeros((256, 7))
for _at, _chars in enumerate([range(65, 91), range(48, 58), b".,;:", b"#*$%&<>@^~=+{}[]\\/_", b"!?", b"|", range(128, 256)]):
    _KIND[list(_chars), _at] = 1


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text; a null or empty text has those of no words."""
    raw = (text or "").encode()
    words = raw.split()
    n = max(1, len(words))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND
    pairs = list(zip(words, words[1:]))
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    shares = [len(counts) / n, len(set(pairs)) / max(1, len(pairs)), max(counts.values(), default=0) / n]
    upper, digits, marks, symbols, bangs, bars, non_ascii = kinds / n
    return np.array([np.log1p(len(words)), np.log1p(len(raw) / n), *np.sqrt(shares), np.log1p(n / (raw.count(b"\n") + 1)),
                     *np.sqrt([upper, digits, marks, symbols, bangs, bars, non_ascii]),
                     np.sqrt(sum(a == b for a, b in pairs) / n)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) for every row, x being the text's statistics in the order of STATISTICS."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [statistics(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions over statistics, ready to score."""
    means: np.ndarray  # class, statistic
    whiten: np.ndarray  # class, statistic, statistic: inverse Cholesky factors of the covariances
    offsets: np.ndarray  # class: log prior minus half the log determinant
    spread: float  # log densities are divided by it before they become a probability

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / self.spread, -500, 500)))


def fit(labelled: DataFrame, shrink_to_pooled: float = 0.3, shrink_to_diagonal: float = 0.1) -> QuadraticDiscriminant:
    """Fit both classes on all rows of ``labelled(x, label)`` with label 0 or 1.

    Only sums over rows leave the executors: counts, statistics and their products. A
    class without rows gets the mean and covariance of the other one, and without any
    rows every score is 0.5.
    """
    d = len(STATISTICS)
    one = F.concat(F.array(F.lit(1.0)), F.col("x"))
    products = F.flatten(F.transform(one, lambda a: F.transform(one, lambda b: a * b)))
    sums = np.zeros((2, (d + 1) ** 2))
    for r in (labelled.where("label IN (0, 1)").select("label", F.posexplode(products).alias("at", "value"))
              .groupBy("label", "at").agg(F.sum("value").alias("total")).collect()):
        sums[int(r["label"]), r["at"]] = r["total"]
    moments = sums.reshape(2, d + 1, d + 1)
    moments = np.where(moments[:, :1, :1] > 0, moments, moments.sum(axis=0))
    n = np.maximum(moments[:, 0, 0], 1e-9)
    means = moments[:, 0, 1:] / n[:, None]
    covs = moments[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (covs * n[:, None, None]).sum(axis=0) / n.sum()
    covs = (1 - shrink_to_pooled) * covs + shrink_to_pooled * pooled
    covs = (1 - shrink_to_diagonal) * covs + shrink_to_diagonal * np.diag(np.diag(pooled)) + 1e-4 * np.eye(d)
    factors = np.linalg.cholesky(covs)
    offsets = np.log(n / n.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(factors), offsets, spread=float(d))


def score(stats: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score) for every row of ``document_statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array(b.column(1).to_pylist()).reshape(len(b), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return stats.mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Learns from the rows of ``labels(doc_id, quality)`` that are not held out and have a
    quality of 0 or 1; repeated labels weigh as often as they occur. ``score`` is the
    probability of quality 1, from the text alone; ``predicted`` is 1 from ``threshold``.
    """
    stats = stored(document_statistics(docs), "document-statistics")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit(stats.join(known, "doc_id"))
    return score(stats, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
