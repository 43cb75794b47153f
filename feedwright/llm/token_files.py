"""Token files: the ids of every document, compressed one by one with a shared dictionary.

Most documents are too short to compress well alone. A dictionary trained on
the ids of a sample gives each of them the context it lacks, so documents can
still be read singly. A folder holds the dictionary, the files of compressed
documents, an index with each document's file and place, and a table of the
files, which is written last and makes the folder complete.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from feedwright.llm.storage import open_folder
from feedwright.llm.words import GROUP_BYTES, groups
from feedwright.session import new_run_dir, ship_package

#: Files begin with this and the SHA-256 of the dictionary that their documents need.
MAGIC = b"TOKENS1\n"
#: Encoded pieces of text that a worker remembers. The first ones it meets are mostly the frequent ones.
MAX_PIECES = 400_000
#: Marks that often follow a word. After a letter they are encoded apart from it.
MARKS = ".,;:!?)\"*#$%&"
#: Letters that no normal form changes while only such letters stand beside them.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_only_letters = re.compile(f"[{LETTERS}]+").fullmatch


class Encoder(dict):
    """Encodes texts as little-endian 32-bit ids. Holds the ids of the pieces between blanks that it met first.

    The vocabulary must ignore case and drop white space, so that no token
    spans a blank, keep letters together, and part them from marks.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.symbols = {ord(c): parts.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in LETTERS}
        self.recent: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        self.recent.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]

    def __missing__(self, piece: str) -> bytes:
        ids = self.recent.get(piece)
        if ids is None:
            word = piece.rstrip(MARKS)
            if word != piece and word[-1:].isalpha():
                ids = (self.get(word) or self._encoded(word)) + self[piece[len(word):]]
            else:
                ids = self._encoded(piece)
            (self if len(self) < MAX_PIECES else self.recent)[piece] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        """Ids of a piece. Plain words go straight to the model, as looking for parts in them takes longer than encoding them."""
        if _only_letters(piece):
            return array("I", [t.id for t in self.model.tokenize(piece.translate(self.symbols))]).tobytes()
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """A worker's encoder, which later tasks use again."""
    return Encoder(vocabulary)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file of the tokenizers library, of a few MB whatever the input, to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def train_dictionary(docs: DataFrame, vocabulary: Broadcast, text: str = "text", sample: int = 1000, chars: int = 2000,
                     size: int = 32 << 10) -> bytes:
    """A compression dictionary of up to ``size`` bytes from the ids of ``sample`` documents' first ``chars`` characters.

    The sample follows from the texts alone. Only how well documents compress depends on it.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for b in batches for t in b.column(0).to_pylist()]
        ids = [x for x in _encoder(vocabulary.value).encode(texts) if x]
        try:
            data = zstandard.train_dictionary(size, ids).as_bytes()
        except zstandard.ZstdError:  # too few documents to learn from
            data = b"".join(ids)[-size:].rjust(8, b"\0")
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    start = F.substring(F.col(text), 1, chars)
    texts = docs.select(start.alias("text")).filter("text != ''").orderBy(F.xxhash64("text"), "text").limit(sample)
    return texts.coalesce(1).mapInArrow(train, "data binary").first()[0]


def compress_documents(docs: DataFrame, vocabulary: Broadcast, dictionary: bytes, end: int | None, id: str, text: str) -> DataFrame:
    """``id``, number of tokens ``n`` and compressed ids ``data`` of every document."""
    kind = T.StructType([T.StructField("n", T.LongType()), T.StructField("data", T.BinaryType())])
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    @F.arrow_udf(kind)
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for texts in batches:
            n, data = [], []
            for group in groups(texts):
                for ids in encoder.encode([t or "" for t in group.to_pylist()]):
                    n.append((len(ids) + len(last)) // 4)
                    data.append(packer.compress(ids + last))
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(data, pa.binary())], kind.names)

    return docs.select(F.col(id).alias("id"), compress(F.col(text)).alias("ids")).select("id", "ids.*")


def write_token_files(docs: DataFrame, folder: str, vocabulary: Broadcast, end: int | None = None, id: str = "doc_id",
                      text: str = "text", file_bytes: int = 64 << 20) -> str:
    """Write the ids of every text into ``folder``, which must not hold any yet, and return the folder.

    Documents are in order of ``id``, nulls first; those that share an id are in
    order of their ids' number and bytes. ``end`` is added after each document.
    Null texts are empty. Other columns are ignored. Files have about
    ``file_bytes``. A task that runs again writes new files, and the index
    names only those of the attempt that counted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = train_dictionary(docs, vocabulary, text)
    system, path = open_folder(folder)
    system.create_dir(f"{path}/files")
    with system.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    compress_documents(docs, vocabulary, dictionary, end, id, text).write.parquet(f"{folder}/compressed")
    ready = spark.read.parquet(f"{folder}/compressed")
    kind = ready.schema["id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # all texts are encoded by now
        out, at, start, own = None, 0, 0, open_folder(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if out is None:
                out = own[0].open_output_stream(f"{own[1]}/files/{name}")
                out.write(MAGIC + hashlib.sha256(dictionary).digest())
                at = len(MAGIC) + 32
            sizes = np.array([len(d) for d in batch["data"].to_pylist()], np.int64)
            n = batch["n"].to_numpy()
            out.write(b"".join(batch["data"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["task"], batch["id"], pa.array([name] * len(n)), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array(start + np.cumsum(n) - n), pa.array(n)], ["task", "id", "file", "at", "size", "start", "n"])
            at, start = at + int(sizes.sum()), start + int(n.sum())
        if out is not None:
            out.close()

    order = ["id", "n", "data"]
    files = int((ready.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // file_bytes) + 1
    index = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("id", kind), T.StructField("file", T.StringType())]
                         + [T.StructField(c, T.LongType()) for c in ("at", "size", "start", "n")])
    (ready.repartitionByRange(files, "id", "n", F.xxhash64("data")).sortWithinPartitions("id", "n", F.xxhash64("data"), "data")
          .select(F.spark_partition_id().alias("task"), *order).mapInArrow(write, index).write.parquet(f"{folder}/index"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/index").groupBy("task", "file").agg(F.sum("n").alias("n"))  # a row per file
          .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "n").write.parquet(f"{folder}/manifest"))
    return folder


def read_token_files(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """Each document's ``id``, ``start`` (the number of ids before it) and ``tokens`` (packed 32-bit ids).

    ``ids``, a column of the ids wanted, limits what is read from the files to
    these documents. Raises ValueError where a file needs another dictionary.
    """
    ship_package(spark)
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/dictionary") as f:
        dictionary = f.read()
    index = spark.read.parquet(f"{folder}/index")
    if ids is not None:
        index = index.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    places = index.join(spark.read.parquet(f"{folder}/manifest").select("file", "before"), "file").select(
        "id", (F.col("before") + F.col("start")).alias("start"), "file", "at", "size")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, name, file = open_folder(folder), None, None
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            tokens, held, first = [], 0, 0
            for i, (file_name, at, size) in enumerate(zip(*(batch[c].to_pylist() for c in ("file", "at", "size")))):
                if file_name != name:
                    name, file = file_name, own[0].open_input_file(f"{own[1]}/files/{file_name}")
                    if file.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{name} was written with another dictionary")
                file.seek(at)
                tokens.append(unpacker.decompress(file.read(size)))
                held += len(tokens[-1])
                if held >= GROUP_BYTES or i + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(tokens)) for c in ("id", "start")),
                                                      pa.array(tokens, pa.binary())], ["id", "start", "tokens"])
                    tokens, held, first = [], 0, i + 1

    return places.mapInArrow(read, T.StructType([places.schema["id"], places.schema["start"], T.StructField("tokens", T.BinaryType())]))


def document_token_places(spark: SparkSession, base: str, vocabulary: str | None = None, end: int = 2) -> DataFrame:
    """Write the tokens of all documents, read the files back, and return what they hold of each document.

    ``vocabulary`` defaults to a lower-casing one in the folder that TOKENIZER_DIR names.
    """
    words = share_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = write_token_files(spark.read.parquet(f"{base}/documents.parquet"), new_run_dir(spark, "tokens"), words, end)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
