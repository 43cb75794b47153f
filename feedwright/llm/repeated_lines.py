"""Line deduplication: drop lines that many documents share, such as menus and notices."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.columns import unused_name
from feedwright.session import new_run_dir, ship_package

SPACES = b" \t\n\x0b\x0c\r"


def line_keys(min_chars: int) -> Column:
    """A column function: a 128-bit hash of each line's key, null for keys under ``min_chars``.

    A key is the line without white space at its ends, with A-Z lower-cased. At
    trillions of lines 64 bits would no longer tell all of them apart.
    """
    def one(text: str | None) -> list[bytes | None]:
        keys = (line.strip(SPACES).lower() for line in (text or "").encode().split(b"\n"))
        return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)
                else None for k in keys]

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((one(t.as_py()) for t in texts), pa.list_(pa.binary()), size=len(texts))

    return hashed


def _hash(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit("text"), value).alias("b"))


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at these positions; null where no positions are given."""
    def one(text: str, positions: list[int] | None) -> str | None:
        if positions is None:
            return None
        lines = text.split("\n")
        for i in positions:
            lines[i] = None
        return "\n".join(x for x in lines if x is not None)

    return pa.array((one(t.as_py(), d.as_py()) for t, d in zip(texts, dropped)), pa.string(), size=len(texts))


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key has ``min_chars`` or more and stands in ``min_docs`` or more documents.

    ``text`` keeps its other lines in their order; ``n_lines`` and
    ``n_dropped`` are added, replacing columns of these names. A null or empty
    text is one empty line. Each row counts as a document, also where rows
    repeat. A document whose lines all go ends up empty.

    Lines are hashed once and only their hashes are exchanged to count them. The
    hashes of frequent lines are written out too, so that Spark knows their size
    when it chooses how to join them. Dropped positions then return to their document by the hash
    of its text; no document's lines are gathered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    folder, name = new_run_dir(spark, "repeated-lines"), unused_name(docs, "found")
    docs.select(_hash(whole).alias("doc"), line_keys(min_chars)(F.col(text)).alias("keys")).write.parquet(f"{folder}/keys")
    keyed, frequent = spark.read.parquet(f"{folder}/keys"), f"{folder}/frequent"
    (keyed.select(F.explode(F.array_distinct("keys")).alias("key")).filter("key is not null")
          .groupBy("key").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= min_docs)
          .select("key").write.parquet(frequent))
    found = (keyed.select("doc", F.posexplode("keys").alias("at", "key"))
                  .join(spark.read.parquet(frequent), "key", "left_semi")
                  .groupBy("doc").agg(F.collect_set("at").alias("dropped"))
                  .select(F.struct(F.col("doc.a").alias("a"), F.col("doc.b").alias("b"), "dropped").alias(name)))
    key, dropped = _hash(whole), F.col(f"{name}.dropped")
    joined = docs.join(found, (key["a"] == F.col(f"{name}.a")) & (key["b"] == F.col(f"{name}.b")), "left")
    kept = F.coalesce(_without_lines(F.when(dropped.isNotNull(), whole), dropped), whole)
    return (joined.withColumns({"n_lines": (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("bigint"),
                                "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("bigint"), text: kept})
                  .drop(name))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, how many of them are repeated elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
