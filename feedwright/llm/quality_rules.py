"""Quality rules: drop poor documents, and hosts whose documents are mostly poor.

Each document is measured over its whole text. A host's share of failing
documents is pulled towards the share that is usual among hosts, by a beta
prior fitted to all hosts, so that a host with three documents isn't judged
like one with a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.columns import unused_name
from feedwright.llm.words import SPACED, Words, groups, row_sums, words_of
from feedwright.session import ship_package

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words in windows of ``size`` words that their text holds twice or more."""
    hashes, whole = words.windows(size)
    at = np.flatnonzero(whole)
    text = words.row_of()[at]
    order = np.lexsort((hashes[at], text))
    h, t = hashes[at][order], text[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    found = at[order[same[:-1] | same[1:]]]
    covered = np.zeros(len(words.begins), bool)
    for k in range(size):
        covered[found + k] = True
    return row_sums(covered, words.rows)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _measured(texts: pa.Array) -> list[np.ndarray]:
    words = words_of(texts, SPACED)
    points = SPACED.is_word[words.data] & (words.data & 0xC0 != 0x80)
    symbols = np.isin(np.arange(256), list(SYMBOLS))[words.data]
    return [np.diff(words.rows), row_sums(points, words.offsets), row_sums(symbols, words.offsets),
            np.array([_repeated_lines(words.text(i)) for i in range(len(texts))], np.int64),
            _repeated_words(words)]


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    """Counts of words, their code points, symbols, repeated lines and repeated words."""
    parts = [_measured(g) for g in groups(texts)]
    columns = [np.concatenate([np.empty(0, np.int64), *p]) for p in zip(*parts)] if parts else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def fails_base(m: Column, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_pct * m["n_words"])


def fails_any(m: Column) -> Column:
    """A base rule, a symbol for every fourth word, or as many repeated lines as every tenth word."""
    return fails_base(m) | (4 * m["n_symbols"] > m["n_words"]) | (10 * m["n_dup_lines"] > m["n_words"])


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate under a beta prior fitted to all hosts.

    The prior has the mean of the hosts' rates, and the weight that explains
    their spread beyond what chance gives hosts of their sizes. Where chance
    explains all of it, every host gets the mean. Null is a host like any other.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.count_if(fails_any(F.col("measures"))).alias("failed"))
    fit = hosts.select((F.col("failed") / F.col("n")).alias("rate"), "n").agg(
        F.avg("rate").alias("mean"), F.var_pop("rate").alias("spread"),
        F.avg(1 / F.col("n")).alias("chance")).first()
    mean = fit["mean"] or 0.0
    noise = mean * (1 - mean) * (fit["chance"] or 0.0)
    spread = max((fit["spread"] or 0.0) - noise, 0.0)
    weight = max(mean * (1 - mean) / spread - 1, 0.0) if spread else float(1 << 40)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Add ``measures``, ``base_failed`` and ``kept`` to the documents.

    A document is kept unless it fails a base rule or its host's rate exceeds
    ``max_rate``. Null and empty texts have no words and fail. Repeated rows
    are judged one by one. Columns that have these three names are replaced;
    all others stay.
    """
    ship_package(docs.sparkSession)
    measured = docs.withColumn("measures", measure(F.col(text)))
    name = unused_name(measured, "rejected")
    rejected = host_rates(measured, host).filter(F.col("rate") > max_rate).select(
        F.struct("host").alias(name))
    judged = measured.join(rejected, F.col(host).eqNullSafe(F.col(f"{name}.host")), "left")
    failed = fails_base(F.col("measures"))
    return (judged.withColumn("base_failed", failed)
                  .withColumn("kept", ~failed & F.col(name).isNull()).drop(name))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", "measures.*", "base_failed", "kept")
