"""Byte-pair encoding and decoding of whole texts.

Merging pairs by rank looks at a whole word at once. The same tokens follow
from reading its bytes once from left to right: the encoding of every prefix
ends in one token, and two tokens can stand together only if merging their
joined bytes gives those two again. ``Transducer`` builds that machine state by
state as texts need it, and hands out a token once no continuation can change
it.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.columns import unused_name
from feedwright.llm.words import groups
from feedwright.session import ship_package

#: Splits a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States and pieces that a worker remembers before it starts anew; they only save time.
MAX_STATES = 25_000
MAX_PIECES = 200_000
#: Most bytes of a short piece, and how many of its first bytes are read by states that are kept.
SHORT, SHARED = 64, 4


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Transducer:
    """Reads bytes and emits the tokens that merging by rank would give.

    A state knows, for every recent position where an unfinished token may have
    begun, the last token before it and the tokens not yet emitted up to it.
    What all of these agree on is emitted.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {r: t for t, r in ranks.items()}
        #: Token, or -1, of everything that is a token or begins one; and whether it begins a longer one.
        self.known = {t: (r, False) for t, r in ranks.items()}
        start = (-1, True)
        for t in ranks:
            for n in range(1, len(t)):
                if t[:n] not in self.known:
                    self.known[t[:n]] = start
                elif not self.known[t[:n]][1]:
                    self.known[t[:n]] = (self.known[t[:n]][0], True)
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.number = {(b"", ((0, -1, ()),)): 0}
        self.states = list(self.number)
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]
        self.openings: dict[bytes, tuple] = {}

    def _edges_of(self, token: int) -> tuple[list, list] | None:
        """What stands at a token's left and right edge while merging builds it.

        Each entry is (bytes, rank that makes it, rank that merges it further).
        None if merging the token's bytes doesn't give the token.
        """
        if token in self.edges:
            return self.edges[token]
        parts = [(bytes([b]), -1) for b in self.token[token]]
        left, right = [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i][0] + parts[i + 1][0], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            if i == 0:
                left.append((*parts[0], rank))
            if i == len(parts) - 2:
                right.append((*parts[-1], rank))
            parts[i:i + 2] = [(parts[i][0] + parts[i + 1][0], rank)]
        whole = (*parts[0], 1 << 60)
        self.edges[token] = ([*left, whole], [*right, whole]) if len(parts) == 1 else None
        return self.edges[token]

    def _fits(self, last: int, token: int) -> bool:
        """Whether the token can follow the last one; -1 stands for the start.

        It can't if, at some time, merging across their border comes first.
        Of equal ranks the leftmost pair is merged first.
        """
        edges = self._edges_of(token)
        if last < 0 or edges is None:
            return edges is not None
        key = last << 32 | token
        fits = self.pairs.get(key)
        if fits is None:
            if len(self.pairs) > 10 * MAX_STATES:
                self.pairs.clear()
            fits = True
            for a, made_a, end_a in self.edges[last][1]:
                for b, made_b, end_b in edges[0]:
                    if made_a < end_b and made_b < end_a:
                        rank = self.ranks.get(a + b)
                        if rank is not None and rank < end_a and rank <= end_b:
                            fits = False
            self.pairs[key] = fits
        return fits

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        tail, open_at = self.states[state]
        tail += bytes((byte,))
        live, new, size = [], None, len(tail) - 1
        for length, last, waiting in open_at:  # the longest first
            known = self.known.get(tail[size - length:])
            if known:
                if known[0] >= 0 and new is None and self._fits(last, known[0]):
                    new = (0, known[0], (*waiting, known[0]))
                if known[1]:
                    live.append((length + 1, last, waiting))
        live.append(new)
        n = 0
        shared = live[0][2]
        if all(waiting for _, _, waiting in live):
            n = min(len(os.path.commonprefix([shared, waiting])) for _, _, waiting in live)
            live = [(length, last, waiting[n:]) for length, last, waiting in live]
        following = (tail[size + 1 - live[0][0]:], tuple(live))
        number = self.number.get(following)
        if number is None:
            number = self.number[following] = len(self.states)
            self.states.append(following)
            self.steps.append({})
        step = self.steps[state][byte] = (number, shared[:n])
        return step

    def encode(self, data: bytes) -> Iterator[int]:
        """Emit the tokens of one piece while reading it."""
        if len(self.states) > MAX_STATES:
            self._forget()
        state = 0
        for i, byte in enumerate(data):
            step = self.steps[state].get(byte) or self._step(state, byte)
            state = step[0]
            yield from step[1]
            if i & 0xFFFF == 0xFFFF and len(self.states) > MAX_STATES:  # within a very long piece
                here = self.states[state]
                self._forget()
                state = self.number.setdefault(here, len(self.states))
                if state:
                    self.states.append(here)
                    self.steps.append({})
        yield from self.states[state][1][-1][2]

    def _opening(self, head: bytes) -> tuple[tuple[int, ...], dict, list]:
        """Tokens emitted for the first bytes of a piece, and the state after them by position."""
        if len(self.openings) > MAX_STATES or len(self.states) > MAX_STATES:
            self._forget()
        state, emitted = 0, ()
        for byte in head:
            state, more = self.steps[state].get(byte) or self._step(state, byte)
            emitted += more
        open_at = [(len(head) - length, last, waiting) for length, last, waiting in self.states[state][1]]
        self.openings[head] = found = (emitted, {at: w for at, _, w in open_at}, [(at, last, None) for at, last, _ in open_at])
        return found

    def encode_short(self, data: bytes) -> list[int]:
        """All tokens of a short piece.

        The first bytes, which most pieces share with others, are read by kept
        states. The rest follows the same rule, but adds no states, as hardly
        any other piece would need them.
        """
        emitted, waiting, live = self.openings.get(data[:SHARED]) or self._opening(data[:SHARED])
        known, pairs = self.known.get, self.pairs.get
        for end in range(SHARED + 1, len(data) + 1):
            going, new = [], None
            for place in live:
                found = known(data[place[0]:end])
                if found:
                    token, longer = found
                    if new is None and token >= 0:
                        fit = pairs(place[1] << 32 | token)
                        if fit or fit is None and self._fits(place[1], token):
                            new = (end, token, place)
                    if longer:
                        going.append(place)
            going.append(new)
            live = going
        tokens, place = [], live[-1]
        while place[2] is not None:
            tokens.append(place[1])
            place = place[2]
        return [*emitted, *waiting[place[0]], *reversed(tokens)]


class Encoder(dict):
    """Maps pieces of text to their packed tokens, and encodes the ones it hasn't seen."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.machine, self.split = ranks, Transducer(ranks), regex.compile(PIECES).findall

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            tokens = [whole]
        else:
            tokens = self.machine.encode_short(data) if len(data) <= SHORT else list(self.machine.encode(data))
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))


def decode_stream(tokens: Iterable[np.ndarray], token_bytes: list[bytes]) -> Iterator[str]:
    """Text of token ids that arrive in parts.

    A character whose bytes are spread over parts comes out with the last of
    them. Bytes that aren't UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in tokens:
        yield decoder.decode(b"".join(map(token_bytes.__getitem__, part.tolist())))
    yield decoder.decode(b"", True)


def _token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, about a megabyte whatever the input, to the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoded(texts: pa.Array, encoder: Encoder) -> pa.Array:
    return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))


def _decoded(packed: pa.Array, known: list[bytes], part: int) -> pa.Array:
    def one(data: bytes | None) -> str:
        ids = np.frombuffer(data or b"", "<u4")
        return "".join(decode_stream((ids[i:i + part] for i in range(0, len(ids), part)), known))

    return pa.array((one(p.as_py()) for p in packed), pa.string(), size=len(packed))


def encode_texts(docs: DataFrame, ranks: Broadcast, text: str = "text") -> DataFrame:
    """Add ``tokens``: ids packed as little-endian unsigned 32-bit integers.

    ``numpy.frombuffer(tokens, "<u4")`` unpacks them. Null and empty texts have
    no tokens. A column named ``tokens`` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(ranks.value))  # goes with the task; workers live on for later stages
        for texts in batches:
            yield _encoded(texts, encoder)

    return docs.withColumn("tokens", encode(F.col(text)))


def decode_texts(docs: DataFrame, ranks: Broadcast, tokens: str = "tokens", part: int = 1 << 16) -> DataFrame:
    """Add ``decoded``: the text of packed tokens; null becomes an empty text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _token_bytes(read_ranks(ranks.value))
        for packed in batches:
            yield _decoded(packed, known, part)

    return docs.withColumn("decoded", decode(F.col(tokens)))


def encode_and_check(docs: DataFrame, ranks: Broadcast, text: str = "text", part: int = 1 << 16) -> DataFrame:
    """Add ``tokens`` and the SHA-256 ``decoded_sha256`` of the text that they decode to.

    Both come from one function, so a task needs one Python worker, and decoded
    texts never leave it. Columns of these names are replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    kind = T.StructType([T.StructField("tokens", T.BinaryType()), T.StructField("decoded", T.StringType())])

    @F.arrow_udf(kind)
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(ranks.value))
        known = _token_bytes(encoder.ranks)
        for texts in batches:
            tokens, digests = [], []
            for g in groups(texts):
                tokens.append(_encoded(g, encoder))
                digests += [hashlib.sha256(t.as_py().encode()).hexdigest() for t in _decoded(tokens[-1], known, part)]
            yield pa.StructArray.from_arrays([pa.chunked_array(tokens, pa.binary()).combine_chunks(),
                                              pa.array(digests, pa.string())], kind.names)

    name = unused_name(docs, "both")
    found = docs.withColumn(name, both(F.col(text)))
    return found.withColumns({"tokens": F.col(f"{name}.tokens"), "decoded_sha256": F.col(f"{name}.decoded")}).drop(name)


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number and digest of its tokens, and a digest of the text they decode to.

    ``vocabulary`` defaults to a multilingual file in the folder that
    TOKENIZER_DIR names.
    """
    ranks = share_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return encode_and_check(docs, ranks).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "decoded_sha256")
