"""URL filters: allow and block rules for hosts and paths, looked up in a memory-mapped index.

The index file holds the sorted 64-bit hashes of all rules, then the rules
themselves. Tasks map it instead of loading it, so the workers of a machine
share its pages and a list of many millions of rules costs no heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.storage import open_folder
from feedwright.session import new_run_dir, ship_package

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
VERDICT = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])


def build_index(rules: Iterable[tuple[str, str]]) -> bytes:
    """The index file's bytes for (rule, verdict) pairs; a rule is a host followed by the start of a path.

    Layout: number of rules; their hashes in order; where each rule's text
    ends; all texts, each with its verdict after a tab. The first numbers of the
    texts are the most labels of a host and the distinct lengths of paths.
    """
    rows = sorted((xxhash.xxh64_intdigest(r), f"{r}\t{v}".encode()) for r, v in dict(rules).items())
    hosts = [r.partition(b"/")[0] for _, r in rows]
    lengths = sorted({len(r.decode().rpartition("\t")[0]) - len(h.decode()) for (_, r), h in zip(rows, hosts)})
    shape = np.array([len(rows), max((h.count(b".") + 1 for h in hosts), default=0), len(lengths), *lengths], np.uint64)
    return b"".join([shape.tobytes(), np.array([h for h, _ in rows], np.uint64).tobytes(),
                     np.cumsum([len(r) for _, r in rows], dtype=np.uint64).tobytes(), *(r for _, r in rows)])


class RuleIndex:
    """A mapped index file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, self.labels, k = (int(x) for x in data[:24].view(np.uint64))
        at = 24 + 8 * k
        self.lengths = data[24:at].view(np.uint64).tolist()
        self.keys = data[at:at + 8 * n].view(np.uint64)
        self.ends = data[at + 8 * n:at + 16 * n].view(np.uint64)
        self.texts = data[at + 16 * n:]

    def rule(self, i: int) -> tuple[str, str]:
        start = int(self.ends[i - 1]) if i else 0
        rule, _, verdict = self.texts[start:int(self.ends[i])].tobytes().decode().rpartition("\t")
        return rule, verdict

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that could fit: the host or a domain above it, with the start of the path."""
        parts = host.rsplit(".", self.labels)[-self.labels:] if self.labels else []
        domains = [".".join(parts[i:]) for i in range(len(parts))]
        return [d + path[:n] for n in self.lengths if n <= len(path) for d in domains]

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule of each (host, path) with its verdict."""
        found: list[tuple[str | None, str | None]] = [(None, None)] * len(urls)
        sought = [(i, c) for i, url in enumerate(urls) for c in self.candidates(*url)]
        if not sought or not len(self.keys):
            return found
        hashes = np.array([xxhash.xxh64_intdigest(c) for _, c in sought], np.uint64)
        at = np.searchsorted(self.keys, hashes)
        for j in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == hashes).tolist():
            (i, c), k = sought[j], int(at[j])
            while k < len(self.keys) and self.keys[k] == hashes[j]:  # rules may share a hash
                rule, verdict = self.rule(k)
                if rule == c and (found[i][0] is None or len(c) > len(found[i][0])):
                    found[i] = (rule, verdict)
                k += 1
        return found


@lru_cache(maxsize=4)
def _mapped(path: str) -> RuleIndex:
    return RuleIndex(path)


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without a scheme."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Add ``judged``: host, path, the longest fitting rule and its verdict.

    A rule such as ``example.net/en/`` fits its host and every host below it
    when the path starts with the rule's path. URLs that no rule fits, null and
    malformed ones among them, get ``otherwise`` and a null rule. A rule given
    twice counts with its last verdict. A column named ``judged`` is replaced;
    all others stay.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder, name = new_run_dir(spark, "url-rules"), f"rules-{uuid.uuid4().hex}.idx"
    system, path = open_folder(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(build_index(rules))
    spark.sparkContext.addFile(f"{folder}/{name}")

    @F.arrow_udf(VERDICT)
    def judge(urls: pa.Array) -> pa.Array:
        split = [split_url(u) for u in urls.to_pylist()]
        found = _mapped(SparkFiles.get(name)).longest(split)
        columns = zip(*((h, p, r, v or otherwise) for (h, p), (r, v) in zip(split, found)))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns] or
                                          [pa.array([], pa.string())] * 4, VERDICT.names)

    return pages.withColumn("judged", judge(F.col(url)))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: whether the URL rules allow or block it, and by which rule."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES.items()).select("page_id", "judged.*")
