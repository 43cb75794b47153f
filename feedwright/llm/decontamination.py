"""Benchmark decontamination: find training documents that hold passages of test items.

Passages are found by winnowing. Of the hashes of short word runs inside each
window of ten words, a text keeps the least. Two texts that share a window keep
the same hash for it, so joining the kept hashes finds every shared window,
while a text has far fewer of them than windows. Each hit is then extended over
the words themselves, so the result doesn't rest on hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.columns import unused_name
from feedwright.llm.words import LETTERS, Words, groups, mix, words_of
from feedwright.session import ship_package

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType()))])


def least_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) for the least hash of half-length word runs in each window, once per stretch."""
    run = (window + 1) // 2
    h, _ = words.windows(run)
    n = max(0, len(words.begins) - window + 1)
    least = h[:n].copy()
    for k in range(1, window - run + 1):
        np.minimum(least, h[k:n + k], out=least)
    row = words.row_of()
    inside = row[:n] == row[window - 1:]
    least, row = least[inside], row[:n][inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    return row[new], mix(least[new] + np.uint64(window))


def fingerprints(sizes: list[int]) -> Column:
    """A column function: the kept hashes of each text for windows of each of ``sizes`` words."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def kept(texts: pa.Array) -> pa.Array:
        parts = []
        for g in groups(texts):
            words = words_of(g, LETTERS)
            found = [least_hashes(words, s) for s in sizes]
            row, h = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(row, kind="stable")
            at = np.searchsorted(row[order], np.arange(len(g) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(at), pa.array(h[order].view(np.int64))))
        return pa.chunked_array(parts, pa.list_(pa.int64())).combine_chunks()

    return kept


def overlap(window: int) -> Column:
    """A column function of a text and its candidate items: which words stand in a window of an item."""

    def one(text: bytes, items: list[dict]) -> tuple[int, list[str]]:
        words = LETTERS.split(text)
        sought: dict[int, dict[bytes, set]] = {}
        for item in items:
            w = LETTERS.split(item["text"].encode())
            size = min(window, len(w))
            for i in range(len(w) - size + 1):
                sought.setdefault(size, {}).setdefault(b" ".join(w[i:i + size]), set()).add(item["item_id"])
        hit, found = np.zeros(len(words), bool), set()
        for size, windows in sought.items():
            for i in range(len(words) - size + 1):
                ids = windows.get(b" ".join(words[i:i + size]))
                if ids:
                    hit[i:i + size] = True
                    found |= ids
        return int(hit.sum()), sorted(x for x in found if x is not None)

    @F.arrow_udf(OVERLAP)
    def extended(texts: pa.Array, items: pa.Array) -> pa.Array:
        out, at = [], 0
        for g in groups(texts):
            words = words_of(g, LETTERS)
            for i, n in enumerate(np.diff(words.rows).tolist()):
                candidates = items[at + i].as_py()
                n_hit, found = one(words.text(i), candidates) if candidates else (0, [])
                out.append({"n_words": n, "n_hit": n_hit, "items": found})
            at += len(g)
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))

    return extended


def _hash(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit("text"), value).alias("b"))


@F.arrow_udf(T.IntegerType())
def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([np.diff(words_of(g, LETTERS).rows) for g in groups(texts)]), pa.int32())


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10) -> DataFrame:
    """Add ``overlap``: words, words that stand in a shared window, and the items that share one.

    Words are runs of letters, digits and characters beyond ASCII, whatever
    their case. A shared window is ``window`` successive words of an item, or
    all words of a shorter item; items without words match nothing, and null
    texts have no words. Items that repeat count once; items without an id mark
    words but aren't listed. A column named ``overlap`` is replaced; all others
    stay.

    Documents and items meet by hash in a join that Spark plans by their
    sizes, so neither has to be small. Copies of a text are looked up once.
    """
    ship_package(docs.sparkSession)
    items = (benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
                      .filter("text is not null").distinct()
                      .withColumn("size", F.least(_count_words("text"), F.lit(window))).filter("size > 0"))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # ``window`` numbers at most
    by_size = [items.filter(F.col("size") == s).withColumn("h", F.explode(fingerprints([s])("text"))) for s in sizes]
    key = _hash(F.coalesce(F.col(text), F.lit("")))
    if not sizes:
        none = F.array().cast("array<struct<item_id:string,text:string>>")
        return docs.withColumn("overlap", overlap(window)(F.col(text), none))
    sought = by_size[0]
    for more in by_size[1:]:
        sought = sought.unionByName(more)
    name = unused_name(docs, "hits")
    hits = (docs.select(key.alias("doc"), F.col(text).alias("text"))
                .select("doc", F.explode(fingerprints(sizes)("text")).alias("h"))
                .join(sought.select("h", F.struct("item_id", "text").alias("item")).distinct(), "h")
                .groupBy("doc").agg(F.collect_set("item").alias("items"))
                .select(F.struct("doc.a", "doc.b", "items").alias(name)))
    joined = docs.join(hits, (key["a"] == F.col(f"{name}.a")) & (key["b"] == F.col(f"{name}.b")), "left")
    return joined.withColumn("overlap", overlap(window)(F.col(text), F.col(f"{name}.items"))).drop(name)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how much of it stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))
