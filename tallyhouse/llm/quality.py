"""Document quality scores from a regularised quadratic discriminant.

Each text becomes a few statistics (share of symbols, capitals, separators and
digits, repetition, word length, size), transformed so that ordinary prose is
close to a normal distribution. Two normal densities are fitted, one to the
rows labelled good and one to the rows labelled bad. Their covariances are
shrunk towards the diagonal, so a class with few rows still has a usable
density. A document's score is the posterior probability of the good class.

Fitting reads one row of moments per class, computed by Spark over all
labelled rows. Scoring uses the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table

STATISTICS = (
    "size", "symbols", "capitals", "separators", "digits", "variety", "longest_run", "word_length",
)
SHRINKAGE = 0.1
KEEP_SCORE = 0.3
HOLDOUT_FOLDS = 5

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[ord(c) for c in "|<>{}[]\\/=_~^"]] = True
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "!#$%&*+@"]] = True


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total = len(data)
    letters = counts[_LETTERS].sum()
    words = data.split()
    n = len(words)

    def share(part: float, whole: float) -> float:
        return float(np.log(part / max(whole, 1) + 0.002))

    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        float(np.log1p(n)),
        share(counts[_SYMBOLS].sum(), total),
        share(counts[_CAPITALS].sum(), letters),
        share(counts[_SEPARATORS].sum(), total),
        share(counts[_DIGITS].sum(), total),
        share(len(set(words)), n),
        share(max(n - 1, 0) - pairs, n),
        float(np.log1p((total - max(n - 1, 0)) / max(n, 1))),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, an array in the order of ``STATISTICS``, for every row of ``docs``."""

    def rows(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1)
        return {"doc_id": batch.column(0), "stats": [text_statistics(t.as_py()) for t in texts]}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id bigint, stats array<double>")


@dataclass(frozen=True)
class NormalClass:
    """One class's density: log prior, mean, inverse Cholesky factor and log determinant."""

    log_prior: float
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.inverse_factor.T
        return self.log_prior - 0.5 * (z * z).sum(axis=1) - 0.5 * self.log_det


def fit_classes(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, NormalClass]:
    """Densities per ``quality`` value (0 and 1) from the ``stats`` of all ``labelled`` rows.

    A class with fewer than two rows gets no density.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = labelled.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(d)],
        *[F.covar_pop(F.col("stats")[i], F.col("stats")[j]).alias(f"c{i}_{j}") for i, j in pairs],
    )
    rows = [r for r in moments.collect() if r["quality"] in (0, 1)]
    total = sum(r["n"] for r in rows)
    classes = {}
    for r in rows:
        if r["n"] < 2:
            continue
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        diagonal = np.diag(np.diag(cov) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * diagonal)
        classes[r["quality"]] = NormalClass(
            float(np.log(r["n"] / total)),
            np.array([r[f"m{i}"] for i in range(d)]),
            np.linalg.inv(factor),
            float(2 * np.log(np.diag(factor)).sum()),
        )
    return classes


def good_probability(classes: dict[int, NormalClass], stats: np.ndarray) -> np.ndarray:
    """Posterior of class 1; with one class only it is 0 or 1 throughout, with none 0.5."""
    if set(classes) != {0, 1}:
        return np.full(len(stats), {(): 0.5, (0,): 0.0, (1,): 1.0}[tuple(classes)])
    gap = classes[0].log_density(stats) - classes[1].log_density(stats)
    return 1 / (1 + np.exp(np.clip(gap, -700, 700)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_FOLDS == 0


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_SCORE) -> DataFrame:
    """Every document with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 at ``threshold`` or above).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``; other columns are ignored. Null and empty texts are scored by
    their statistics like any other. Repeated rows of ``docs`` are scored
    one by one; labels other than 0 and 1 are not learnt from.
    """
    stats = staged(document_statistics(docs), "quality-stats")
    known = labels.select("doc_id", "quality").filter(~held_out(F.col("doc_id")))
    classes = fit_classes(stats.join(known, "doc_id"))

    def rows(batch: pa.RecordBatch) -> dict:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        score = good_probability(classes, values.reshape(-1, len(STATISTICS)))
        return {
            "doc_id": batch.column(0),
            "score": score,
            "predicted": (score >= threshold).astype(np.int32),
        }

    scored = map_batches(stats, rows, "doc_id bigint, score double, predicted int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def without_poor_documents(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    poor = score_documents(docs, labels, threshold).filter("predicted = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
