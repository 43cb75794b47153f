"""Quality classifier learnt from good documents and unlabelled web text.

Good examples are at hand; reliable bad ones rarely are. So the model is fitted
to trusted positives and to a mixture of unknown make-up. The risk on negatives
is what the mixture's risk leaves once the positives' part, weighted by their
estimated share, is taken off. It can't be negative, and steps that would push
it below zero are undone, which keeps the fit from memorising the positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.words import SPACED, groups, row_sums, words_of
from feedwright.session import ship_package

_BYTE = np.arange(256)
_KINDS = [
    (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57), np.isin(_BYTE, list(b".,;:'\"-()")),
    np.isin(_BYTE, list(b"!?")), np.isin(_BYTE, list(b"#*$%&|<>@^~_=+/\\{}[]`")), _BYTE == 10]


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: its length, and how much of it is repeated, capitals, digits and marks."""
    parts = [np.empty((0, 9 + len(_KINDS)))]
    for g in groups(texts):
        words = words_of(g, SPACED)
        n = np.diff(words.rows)
        row, h = words.row_of(), words.hashes
        beside = np.zeros(len(h), bool)
        beside[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
        pairs, whole = words.windows(2)
        at = np.flatnonzero(whole)
        order = np.lexsort((pairs[at], row[at]))
        seen = np.zeros(len(h), bool)
        seen[at[order[1:]]] = (np.diff(pairs[at][order]) == 0) & (np.diff(row[at][order]) == 0)
        size, length = np.maximum(n, 1), np.diff(words.offsets)
        counts = [row_sums(beside, words.rows), row_sums(seen, words.rows)]
        counts += [row_sums(k[words.data], words.offsets) for k in _KINDS]
        shares = [c / (c + 0.1 * size) for c in counts]  # rare marks count, more of them hardly
        spread = np.log1p(n)
        word_length = length / size
        parts.append(np.stack([spread, spread ** 2 / 10, np.minimum(n, 20) / 20, np.minimum(word_length, 30) / 10,
                               np.minimum(word_length, 30) ** 2 / 100, *shares, shares[0] * shares[1],
                               (n == 0).astype(float)], 1))
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid((x - self.mean) / self.scale @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02) -> QualityModel:
    """Minimise the non-negative unbiased risk of the logistic loss, with a little shrinkage."""
    mean, scale = mixed.mean(0), mixed.std(0) + 1e-6
    p, u = (positive - mean) / scale, (mixed - mean) / scale
    p, u = np.c_[p, np.ones(len(p))], np.c_[u, np.ones(len(u))]
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        # The loss is -log(s) for a positive and -log(1 - s) for a negative.
        on_negatives = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        from_negatives = su @ u / len(u) - prior * (sp @ p) / len(p)
        if on_negatives >= 0:
            slope = prior * ((sp - 1) @ p) / len(p) + from_negatives + 1e-3 * np.r_[w[:-1], 0]
        else:
            slope = -from_negatives
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positive: np.ndarray, mixed: np.ndarray) -> float:
    """Share of positives in the mixture, from scores that tell the two apart.

    Above any score, the mixture holds at least its positives. The least ratio
    of the two shares over all scores, with a margin for chance, is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    of_positive = np.array([(positive >= c).mean() for c in cuts])
    of_mixed = np.array([(mixed >= c).mean() for c in cuts])
    margin = np.sqrt(np.log(40) / 2) * (len(positive) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((of_mixed + margin) / of_positive)
    return float(np.clip(of_mixed[best] / of_positive[best], 0.01, 0.99))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          sample: int = 40_000) -> QualityModel | None:
    """Fit on a random sample of about ``sample`` documents; None if it has no positives or nothing else.

    The sample depends on the documents' ids alone and is drawn before any text
    is read into features. Only labels of 1 are used, as trusted positives; all
    documents sampled, whatever their label, are the mixture.
    """
    ship_package(docs.sparkSession)
    share = min(1.0, sample / max(docs.count(), 1))
    drawn = docs.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share * (1 << 30))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def featurise(texts: pa.Array) -> pa.Array:
        x = features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))

    good = labels.filter(F.col(label) == 1).select(F.col(key).alias("_good")).distinct()
    rows = drawn.select(F.col(key).alias("_key"), featurise(F.col(text)).alias("x")).join(
        good, F.col("_key") == F.col("_good"), "left").select("x", F.col("_good").isNotNull().alias("good")).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.empty((0, 1))
    good = rows["good"].to_numpy().astype(bool)
    order = np.lexsort(x.T)  # sums don't depend on the order in which rows arrive
    x, good = x[order], good[order]
    if not good.any() or len(x) < 2:
        return None
    first = fit(x[good], x, 0.5)
    return fit(x[good], x, estimate_prior(first.score(x[good]), first.score(x)))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1, higher for better text.

    Null and empty texts get the score of a text without words. Without a model
    every score is 0.5. A column named ``score`` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return docs.withColumn("score", score(F.col(text)))


def document_scores(spark: SparkSession, base: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, by a model that never sees the labels of a fifth of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.filter(~held_out), spark.read.parquet(f"{base}/labels.parquet").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
