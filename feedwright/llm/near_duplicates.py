"""Near-duplicate documents: an exact similarity join of word shingles.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. The join finds every link between different
texts, or an equivalent path of links:

1. The shingles of some thousand documents at a time are counted, and each is
   sent once with its count to the task of its hash range, which adds the counts
   up. A document of which too few shingles are shared has no links and is done.
2. The others take their rarest shingles as anchors, so many that linked sets
   have one in common. Sets of similar size with a common anchor form a tile.
3. Each set of a tile is compared with the tile's first set. This already joins
   most copies of a text, at a cost that grows with their number only.
4. Sets of a tile that are still in different groups are compared with one
   another. Large tiles are cut into blocks that are compared in different tasks.

In both steps bitmaps of the sets' shingles bound the overlap from above; only
pairs that pass have their sorted shingles intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.words import SPACED_LOWER, groups, mix, words_of
from feedwright.plans.parties import connected_groups
from feedwright.session import new_run_dir, ship_package

#: Text whose shingles one task looks through at a time, and sets that are compared in one block.
RANGE_BYTES = 12 << 20
BLOCK_SETS = 2000

_SPREAD = pa.schema([("range", pa.int32()), ("chunk", pa.int64()), ("rows", pa.binary()), ("shingles", pa.binary()),
                     ("counts", pa.binary()), ("ids", pa.list_(pa.int64())), ("sets", pa.list_(pa.binary())),
                     ("sizes", pa.list_(pa.int64()))])
_SPREAD_DDL = ("range int, chunk bigint, rows binary, shingles binary, counts binary, ids array<bigint>, "
               "sets array<binary>, sizes array<bigint>")
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                   ("shingles", pa.binary()), ("anchors", pa.list_(pa.int64()))])
_SETS_DDL = "doc_id bigint, n_shingles bigint, set_id binary, shingles binary, anchors array<bigint>"


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles, in order; a text of fewer words is one shingle."""
    words = words_of(texts, SPACED_LOWER)
    n, row = np.diff(words.rows), words.row_of()
    found = []
    for s in range(1, size + 1):
        h, whole = words.windows(s)
        at = np.flatnonzero(whole) if s == size else words.rows[:-1][n == s]
        found.append((row[at], h[at]))
    r, h = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((h, r))
    r, h = r[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return r[new], h[new]


def _named(h: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """The 48 bits that stand for a shingle: 40 of its hash, and its range's number."""
    return h & np.uint64((1 << 40) - 1) | np.asarray(number, np.uint64) % np.uint64(256) << np.uint64(40)


def _spread(ranges: int, size: int):
    """Deal the shingles of the documents out to hash ranges, many documents to a row."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for g in groups(batch["text"]):
                ids = batch["doc_id"].slice(at, len(g))
                at += len(g)
                row, h = shingle_sets(g, size)
                n = np.bincount(row, minlength=len(g))
                # The hashes of its shingles add up to a set's own; 128 bits tell all sets apart.
                own = np.zeros((len(g), 2), np.uint64)
                edge = np.flatnonzero(n)
                if len(edge):
                    starts = (np.cumsum(n) - n)[edge]
                    own[edge, 0] = np.add.reduceat(mix(h.copy()), starts)
                    own[edge, 1] = np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D)), starts)
                row, to = row.astype("<u2"), (h >> np.uint64(40)) % np.uint64(ranges)
                order = np.argsort(h)
                new = np.r_[True, np.diff(h[order]) != 0][:len(h)]
                times = np.diff(np.r_[np.flatnonzero(new), len(h)]).astype("<u2")
                # Only one document with a shingle asks for its count; the others wait here with its name.
                rest, asking = np.sort(order[~new]), order[new]
                waiting = {"rows": row[rest].tobytes(), "shingles": pack(_named(h[rest], to[rest]), 6)}
                order = np.argsort(asking)  # rows in order compress well
                asking, times = asking[order], times[order]
                row, h, to = row[asking], h[asking], to[asking].astype(np.uint16 if ranges < 1 << 16 else np.int64)
                order = np.argsort(to, kind="stable")
                edges = np.searchsorted(to[order], np.arange(ranges + 1))
                row, h, times = row[order], h[order], times[order]
                rows = [{"range": b, "chunk": chunk, "rows": row[i:j].tobytes(), "shingles": pack(h[i:j], 5),
                         "counts": times[i:j].tobytes()}
                        for b, (i, j) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if j > i]
                rows.append({"range": chunk % ranges, "chunk": chunk, "ids": ids.to_pylist(), "sizes": n.tolist(),
                             "sets": [own[i].tobytes() if n[i] else None for i in range(len(g))], **waiting})
                chunk += 1
                yield pa.RecordBatch.from_pylist(rows, _SPREAD)

    return deal


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one hash range, the shingles that several documents hold, with a measure of how many do."""
    chunks, rows, hashes, counts, number = [], [], [], [], 0
    for batch in batches:
        about = batch.filter(pa.compute.is_valid(batch["ids"]))
        if len(about):
            yield about
        for r in batch.filter(pa.compute.is_null(batch["ids"])).select(["range", "chunk", "rows", "shingles", "counts"]).to_pylist():
            number = r["range"]
            rows.append(np.frombuffer(r["rows"], "<u2"))
            hashes.append(unpack(r["shingles"], 5))
            counts.append(np.frombuffer(r["counts"], "<u2"))
            chunks.append((r["chunk"], len(rows[-1])))
    if not chunks:
        return
    h = np.concatenate(hashes)
    hashes.clear()
    order = np.argsort(h)
    first = np.flatnonzero(np.r_[True, np.diff(h[order]) != 0])
    times = np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)
    n = np.empty(len(h), np.uint8)
    n[order] = np.repeat(np.minimum(8 * np.log2(times), 255).astype(np.uint8), np.diff(np.r_[first, len(h)]))
    h = _named(h, number)
    at = 0
    for (chunk, size), row in zip(chunks, rows):
        keep = np.flatnonzero(n[at:at + size])
        if len(keep):
            yield pa.RecordBatch.from_pylist([{
                "range": number, "chunk": chunk, "rows": row[keep].tobytes(), "shingles": pack(h[at + keep], 6),
                "counts": n[at + keep].tobytes()}], _SPREAD)
        at += size


def _gathered(percent: int):
    """Put the documents of a chunk together again, with anchors for those that may have links."""

    def gather(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        about = next(p for p in parts if p["ids"] is not None)
        parts = [p for p in parts if p["ids"] is None]
        row = np.concatenate([np.empty(0, "<u2"), *(np.frombuffer(p["rows"], "<u2") for p in parts)])
        h = np.concatenate([np.empty(0, np.uint64), *(unpack(p["shingles"], 6) for p in parts)])
        n = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(p["counts"], np.uint8) for p in parts)])
        more = unpack(about["shingles"], 6)
        if len(more):
            order = np.argsort(h)
            n = np.concatenate([n, n[order[np.searchsorted(h, more, sorter=order)]]])
            row, h = np.concatenate([row, np.frombuffer(about["rows"], "<u2")]), np.concatenate([h, more])
        order = np.lexsort((h, n, row))  # rare ones first
        row, h = row[order], h[order]
        edges = np.searchsorted(row, np.arange(len(about["ids"]) + 1))
        out = []
        for i, (id, own, size) in enumerate(zip(about["ids"], about["sets"], about["sizes"])):
            mine, need = h[edges[i]:edges[i + 1]], -(-percent * size // 100)
            linked = size and len(mine) >= need
            # Of the first size - need + 1 shingles in this order, those that nobody else has lead nowhere.
            out.append({"doc_id": id, "n_shingles": size, "set_id": own, "shingles": pack(np.sort(mine), 6) if linked else None,
                        "anchors": mine[:len(mine) - need + 1].view(np.int64).tolist() if linked else None})
        return pa.Table.from_pylist(out, _SETS)

    return gather


@F.arrow_udf(T.LongType())
def common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two packed, sorted sets."""
    def one(a: bytes, b: bytes) -> int:
        both = np.concatenate([unpack(a, 6), unpack(b, 6)])
        both.sort(kind="stable")
        return int((both[1:] == both[:-1]).sum())
    return pa.array([one(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (x, y) of sets whose similarity reaches the threshold."""
    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("shingles").alias(f"s{c}"))
    both = common_shingles("sx", "sy")
    return (pairs.join(side("x"), "x").join(side("y"), "y")
                 .filter(100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")).withColumn("both", both)
                 .filter(100 * F.col("both") >= percent * (F.col("nx") + F.col("ny") - F.col("both"))).select("x", "y"))


def _groups_of(links: DataFrame) -> DataFrame:
    """(node, group) of all nodes that have links."""
    ends = links.select(F.explode(F.array("x", "y")).alias("node"), F.col("x").alias("token"))
    return connected_groups(ends).select("node", F.col("group_id").alias("group"))


def _bits(band: int) -> int:
    """Bits of the bitmaps in a band: four times the most shingles that a set of it can have."""
    return max(64, 4 ** (band + 2))


@F.arrow_udf(T.BinaryType())
def bitmap(shingles: pa.Array, band: pa.Array) -> pa.Array:
    """One bit for each shingle, in as many bits as the size band has."""
    def one(data: bytes, b: int) -> bytes:
        marks = np.zeros(_bits(b), bool)
        marks[mix(unpack(data, 6)) % np.uint64(len(marks))] = True
        return np.packbits(marks).tobytes()
    return pa.array([one(s.as_py(), b.as_py()) for s, b in zip(shingles, band)], pa.binary())


def _bitmaps_of(sets: DataFrame, percent: int) -> DataFrame:
    """(``set_id``, ``band``, ``n_shared``, ``bitmap``) of every set in each of its bands."""
    return (sets.select("set_id", F.explode(_bands(F.col("n_shingles"), percent)).alias("band"), "n_shingles", "shingles")
                .select("set_id", "band", "n_shingles", (F.octet_length("shingles") / 6).cast("bigint").alias("n_shared"),
                        bitmap("shingles", "band").alias("bitmap")))


@F.arrow_udf(T.LongType())
def bits_apart(left: pa.Array, right: pa.Array) -> pa.Array:
    """In how many bits two bitmaps of equal length differ."""
    def one(a: bytes, b: bytes) -> int:
        return int(np.bitwise_count(np.frombuffer(a, np.uint64) ^ np.frombuffer(b, np.uint64)).sum(dtype=np.int64))
    return pa.array([one(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64())


def _maybe_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (x, y, band) of sets that neither sizes nor bit counts rule out."""
    side = lambda c: _bitmaps_of(sets, percent).select(
        F.col("set_id").alias(c), "band", F.col("n_shingles").alias(f"n{c}"), F.col("n_shared").alias(f"s{c}"),
        F.col("bitmap").alias(f"b{c}"))
    return (pairs.join(side("x"), ["x", "band"]).join(side("y"), ["y", "band"])
                 .filter(100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny"))
                 .withColumn("most", F.floor((F.col("sx") + F.col("sy") - bits_apart("bx", "by")) / 2))
                 .filter(100 * F.col("most") >= percent * (F.col("nx") + F.col("ny") - F.col("most"))).select("x", "y"))


def _compared(percent: int):
    """Pairs of different groups in each block that bit counts don't rule out."""

    def compare(rows: list[tuple]) -> Iterator[tuple[bytes, bytes]]:
        part, ids, group, n, shared, maps = zip(*(r[4:] for r in rows))
        part, n, shared = np.array(part), np.array(n), np.array(shared)
        numbers: dict[bytes, int] = {}
        group = np.array([numbers.setdefault(g, len(numbers)) for g in group])
        maps = np.frombuffer(b"".join(maps), np.uint64).reshape(len(rows), -1)
        across = rows[0][2] != rows[0][3]
        for i in range(len(rows) - 1):
            other = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (not across or part[i + 1:] != part[i])
                                           & (100 * np.minimum(n[i + 1:], n[i]) >= percent * np.maximum(n[i + 1:], n[i])))
            # Each bit in which bitmaps differ stands for a shingle that only one of the sets has.
            apart = np.bitwise_count(maps[other] ^ maps[i]).sum(1, dtype=np.int64)
            most = (shared[other] + shared[i] - apart) // 2
            for j in other[100 * most >= percent * (n[other] + n[i] - most)]:
                yield min(ids[i], ids[j]), max(ids[i], ids[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found: set[tuple[bytes, bytes]] = set()
        for _, tile in groupby(rows, key=lambda r: r[:4]):
            found.update(compare(list(tile)))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["x", "y"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)] or [pa.array([], pa.binary())] * 2, ["x", "y"])

    return run


def _tiles_of(sets: DataFrame, percent: int) -> DataFrame:
    """(``band``, ``anchor``, ``set_id``, ``n_shingles``, ``first``) of every tile of several sets.

    Copies of a text share most anchors, which gives many tiles with the same
    sets; one of these is kept. The first set is the one with the smallest part
    of shingles that nobody else has: most likely the text the others stem from.
    """
    rows = (sets.select("set_id", "n_shingles", (F.lit(1) - F.octet_length("shingles") / 6 / F.col("n_shingles")).alias("own"),
                        "anchors", F.explode(_bands(F.col("n_shingles"), percent)).alias("band"))
                .select("set_id", "n_shingles", "own", "band", F.explode("anchors").alias("anchor")))
    members = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    kept = (rows.groupBy("band", "anchor").agg(F.min(F.struct("own", "set_id")).alias("first"), F.count("*").alias("n"), *members)
                .filter("n > 1").groupBy("band", "n", "first", "members0", "members1").agg(F.min("anchor").alias("anchor"))
                .select("band", "anchor", "first.set_id").withColumnRenamed("set_id", "first"))
    return rows.drop("own").join(kept, ["band", "anchor"])


def _remaining_pairs(tiles: DataFrame, sets: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a tile, are in different groups so far, and may be similar."""
    tiles = tiles.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = (tiles.groupBy("band", "anchor").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
                  .filter("low != high").select("band", "anchor", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks")))
    part = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    blocks = (tiles.join(mixed, ["band", "anchor"]).withColumn("part", part)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .join(_bitmaps_of(sets, percent).drop("n_shingles"), ["set_id", "band"])
                   .select("band", "anchor", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                           "part", "set_id", "group", "n_shingles", "n_shared", "bitmap"))
    keys = ["band", "anchor", "i", "j"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compared(percent), "x binary, y binary").distinct()


def _bands(n: Column, percent: int) -> Column:
    """Size bands of a set: its own, and the next if a set of that may be similar. A band spans a factor of four."""
    own = F.floor(F.log2(n) / 2 + 1e-9).cast("int")
    return F.when(100 * n >= percent * F.pow(F.lit(4), own + 1), F.array(own, own + 1)).otherwise(F.array(own))


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5,
                          percent: int = 75) -> DataFrame:
    """Per document: (``doc_id``, ``n_shingles``, ``component_id``).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    document with fewer than ``shingle`` words has all of them as its only
    shingle. Documents are linked when their sets' intersection has at least
    ``percent`` hundredths of the union; ``component_id`` is the least id that
    can be reached over links. Null and blank texts have no shingles and no
    links. ``key`` holds whole numbers; rows without one take part, and have a
    null component if no linked document has an id. Repeated rows each get a
    row. Other columns are ignored.

    The sets found in the first step are written to the shared folder, since
    all others read them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ranges = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) + 1
    folder = new_run_dir(spark, "near-duplicates")
    (docs.mapInArrow(_spread(ranges, shingle), _SPREAD_DDL).repartitionById(ranges, F.col("range"))
         .mapInArrow(_shared, _SPREAD_DDL).groupBy("chunk").applyInArrow(_gathered(percent), _SETS_DDL)
         .write.parquet(f"{folder}/documents"))
    found = spark.read.parquet(f"{folder}/documents")

    found.filter("shingles is not null").drop("doc_id").dropDuplicates(["set_id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _tiles_of(sets, percent).write.parquet(f"{folder}/tiles")
    tiles = spark.read.parquet(f"{folder}/tiles")
    with_first = (tiles.filter("set_id != first").groupBy(F.col("set_id").alias("x"), F.col("first").alias("y"))
                       .agg(F.min("band").alias("band")))
    groups = _groups_of(_linked(_maybe_similar(with_first, sets, percent), sets, percent))

    more = _linked(_remaining_pairs(tiles, sets, groups, percent), sets, percent)
    to = lambda c: groups.select(F.col("node").alias(c), F.col("group").alias(f"g{c}"))
    between = (more.join(to("x"), "x", "left").join(to("y"), "y", "left")
                   .select(F.coalesce("gx", "x").alias("x"), F.coalesce("gy", "y").alias("y")).distinct())
    merged = _groups_of(between).select(F.col("node").alias("group"), F.col("group").alias("merged"))

    labelled = (found.select("doc_id", "n_shingles", "set_id")
                     .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("group", F.coalesce("group", "set_id")).join(merged, "group", "left")
                     .select("doc_id", "n_shingles", F.coalesce("merged", "group").alias("group")))
    least = labelled.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
