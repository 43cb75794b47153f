"""Merkle manifests: one digest for a whole dataset, and proofs for each document.

A document's leaf is a hash of its fields. The leaves of a source form a tree
in which 16 nodes share a parent, and the roots of all sources form another, so
whoever knows the last root can check any document with a few hashes.

The tree is kept as text. 256 neighbouring leaves make a block, which holds each
of its levels as one string of hex digests. Digests have a fixed width, so a
parent is the hash of a substring, and the siblings of a node are the substrings
beside it. The roots of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WIDTH = 64
CHILDREN = 16
RUN = WIDTH * CHILDREN
BLOCK = CHILDREN * CHILDREN
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's columns as text, each with its length in bytes before it, or ``-`` for null."""
    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _numbered(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Add ``at``, a row's place within its ``tree``, and ``n``, the number of rows there.

    Rows are sorted over the whole cluster and written with their place in
    their task. A second, small table says where each task's part of a tree begins.
    """
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
         .withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id() % F.lit(1 << 33)})
         .write.parquet(f"{folder}/rows"))
    placed = rows.sparkSession.read.parquet(f"{folder}/rows")
    parts = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    until = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select("tree", "task", (F.sum("size").over(until) - F.col("size") - F.col("first")).alias("shift"),
                         F.sum("size").over(tree).alias("n"))
    return placed.join(parts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _parents(level: Column) -> Column:
    """The next level of a block: the hash of every run of 16 digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * RUN + 1, F.lit(RUN)), 256)), "")


def _build(nodes: DataFrame, folder: str) -> None:
    """Write the blocks of all rounds over ``nodes`` (tree, n, at, hash), the first under ``round=0``."""
    spark, i = nodes.sparkSession, 0
    while True:
        leaves = F.array_sort(F.collect_list(F.struct("at", "hash")))  # at most 256
        (nodes.groupBy("tree", "n", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.array_join(leaves["hash"], "").alias("low"))
              .withColumn("high", F.when(F.col("n") > 1, _parents(F.col("low"))).otherwise(""))
              .withColumn("top", F.when(F.col("n") == 1, F.col("low")).when(F.col("n") <= CHILDREN, F.col("high"))
                                  .otherwise(_parents(F.col("high"))))
              .write.parquet(f"{folder}/round={i}"))
        nodes = (spark.read.parquet(f"{folder}/round={i}").filter(F.col("n") > BLOCK)
                      .select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.col("top").alias("hash")))
        if nodes.isEmpty():
            return
        i += 1


def _rounds(spark: SparkSession, folder: str) -> list[DataFrame]:
    last = spark.read.parquet(folder).agg(F.max("round")).first()[0] or 0
    return [spark.read.parquet(f"{folder}/round={i}") for i in range(last + 1)]


def _roots(rounds: Sequence[DataFrame]) -> DataFrame:
    """The root of each tree, from the round in which one block was left of it."""
    ends = [r.filter(F.col("n") <= BLOCK).select("tree", F.col("top").alias("hash")) for r in rounds]
    out = ends[0]
    for e in ends[1:]:
        out = out.unionByName(e)
    return out


def _siblings(i: Column) -> Column:
    """What stands left and right of node ``i`` of a block, on each of its levels."""
    def beside(run: Column, at: Column) -> Column:
        return F.struct(F.substr(run, F.lit(1), at * WIDTH).alias("left"), F.substr(run, at * WIDTH + (WIDTH + 1)).alias("right"))

    run = F.floor(i / CHILDREN).cast("int")
    low = beside(F.substr(F.col("low"), run * RUN + 1, F.lit(RUN)), i % CHILDREN)
    return (F.when(F.col("n") == 1, F.array().cast(_PATH)).when(F.col("n") <= CHILDREN, F.array(low))
             .otherwise(F.array(low, beside(F.col("high"), run))))


def _with_paths(rounds: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the first round with ``path``, the siblings on all levels above them.

    ``above`` has the path from each tree's root on. It goes down round by
    round, from a block to the blocks under it.
    """
    kept = [c for c in above.columns if c not in ("tree", "path")]
    down = None
    for i, blocks in reversed(list(enumerate(rounds))):
        ends = above.withColumn("block", F.lit(0).cast("bigint"))
        known = ends if down is None else ends.join(down.select("tree").distinct(), "tree", "left_anti").unionByName(down)
        blocks = blocks.join(known, ["tree", "block"])
        if i == 0:
            return blocks
        nodes = F.sequence(F.lit(0), (F.length("low") / WIDTH - 1).cast("int"))
        down = blocks.select("*", F.explode(nodes).alias("i")).select(
            "tree", (F.col("block") * BLOCK + F.col("i")).alias("block"), F.concat(_siblings(F.col("i")), "path").alias("path"), *kept)


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, id: str = "doc_id", source: str = "source") -> str:
    """Write the manifest of a dataset into ``folder``, which must not hold one yet, and return the folder.

    Only ``columns`` are hashed; all others are ignored. Within a source, leaves
    are ordered by ``id``, nulls first, and rows that repeat an id by their
    hash. Sources are ordered by their UTF-8 bytes, null first. A null source is
    a source of its own. Every row is a leaf, repeated ones too. Without rows
    the manifest is empty and has no root.
    """
    spark = docs.sparkSession
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
                         F.col(id).alias("id"), leaf_hash(columns).alias("hash"))
    _numbered(leaves, ["id", "hash"], f"{folder}/numbered").write.parquet(f"{folder}/leaves")
    _build(spark.read.parquet(f"{folder}/leaves"), f"{folder}/sources")
    subroots = _roots(_rounds(spark, f"{folder}/sources"))
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    _numbered(subroots, ["source"], f"{folder}/numbered-sources").write.parquet(f"{folder}/subroots")
    _build(spark.read.parquet(f"{folder}/subroots"), f"{folder}/dataset")
    return folder


def check_documents(docs: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, id: str = "doc_id",
                    source: str = "source") -> DataFrame:
    """Check a copy of a dataset against the manifest in ``folder``: one row per document of the manifest.

    ``leaf``, ``subroot`` and ``root`` are those of the manifest, and
    ``proof_sha256`` is a hash of all siblings on the way from leaf to root.
    ``folded_root`` is the root that follows from the copy's own document and
    these siblings, and ``verified`` says whether it is the manifest's.

    Documents are found by source and id. Where rows of the copy repeat these,
    the one that equals the manifest's document counts, or else the one with
    the least hash. Documents that the copy lacks have no ``folded_root`` and
    aren't verified. Documents that only the copy has are left out.
    """
    spark = docs.sparkSession
    leaves = spark.read.parquet(f"{folder}/leaves")
    top = _rounds(spark, f"{folder}/dataset")
    root = _roots(top).select("tree", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    subroots = spark.read.parquet(f"{folder}/subroots").withColumn("block", F.floor(F.col("at") / BLOCK))
    above = (subroots.drop("n").join(_with_paths(top, root), ["tree", "block"])
                     .select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root",
                             F.concat(_siblings((F.col("at") % BLOCK).cast("int")), "path").alias("path")))

    copy = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("copy_tree"),
                       F.col(id).alias("copy_id"), leaf_hash(columns).alias("copy_hash"))
    same = (F.col("tree") == F.col("copy_tree")) & F.col("id").eqNullSafe(F.col("copy_id"))
    least = copy.groupBy("copy_tree", "copy_id").agg(F.min("copy_hash").alias("least"), F.max("copy_hash").alias("greatest"))
    found = leaves.join(least, same, "left").drop("copy_tree", "copy_id")
    # Only ids with several versions in the copy need a look at each of them.
    several = copy.join(least.filter("least < greatest").select(F.col("copy_tree").alias("tree"), F.col("copy_id").alias("id")),
                        same, "left_semi").distinct()
    found = (found.join(several, same & (F.col("hash") == F.col("copy_hash")), "left")
                  .select("tree", "id", "at", F.col("hash").alias("leaf"), F.coalesce("copy_hash", "least").alias("given")))

    blocks = _with_paths(_rounds(spark, f"{folder}/sources"), above)
    path = F.concat(_siblings((F.col("at") % BLOCK).cast("int")), "path")
    fold = lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256)
    return (found.withColumn("block", F.floor(F.col("at") / BLOCK)).join(blocks, ["tree", "block"])
                 .select("id", "leaf", "subroot", "root", "given", path.alias("path"))
                 .select(F.col("id").alias(id), "leaf", "subroot", "root",
                         F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
                         F.aggregate("path", F.col("given"), fold).alias("folded_root"))
                 .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
