"""Spelling variants: group the words of a corpus that differ by one letter.

Comparing every word with every other is out of the question, and a word has
hundreds of neighbours over a full alphabet. So letters are first hashed to a
few symbols. Two words one edit apart are then at most one edit apart in their
reduced form too, and a reduced word has few neighbours. These are joined with
the reduced words of the vocabulary, and the original words decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.session import ensure_checkpoint_dir, new_run_dir, ship_package

#: Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
_HELD = 500_000
#: Neighbours made at a time.
_MADE = 1 << 21


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Every ``word`` of ``min_chars`` letters or more that occurs ``min_count`` times or more, and its count ``n``.

    A word is a whole run of letters with A-Z lower-cased. Null texts have none.
    """
    ship_package(docs.sparkSession)
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64())], ["word", "n"])

        n: Counter[str] = Counter()
        for batch in batches:
            for t in pc.ascii_lower(batch.column(0)):
                n.update(word.findall(t.as_py() or ""))
                if len(n) >= _HELD:
                    yield counted()
                    n.clear()
        yield counted()

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
                .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _symbols(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of each length: their positions and their letters as symbols from 1 on."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, _MADE // (2 * symbols * max(1, int(size))))
        for i in range(0, len(at), step):
            some = at[i:i + step]
            letters = np.frombuffer("".join(words.take(pa.array(some)).to_pylist()).encode("utf-32-le"), "<u4")
            hashed = letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            yield some, (hashed % np.uint64(symbols) + np.uint64(1)).reshape(len(some), size)


def _prefixes(reduced: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Reduced words as numbers whose digits are symbols: the values of all their prefixes, and of the places."""
    place = np.uint64(symbols + 1) ** np.arange(reduced.shape[1] + 1, dtype=np.uint64)
    before = np.zeros((len(reduced), len(place)), np.uint64)
    np.cumsum(reduced * place[:-1], axis=1, out=before[:, 1:])
    return before, place


def reduced_words(symbols: int) -> Column:
    """A column function: a word's reduced form as a number. Long words wrap round, which only adds candidates."""

    @F.arrow_udf(T.LongType())
    def reduce(words: pa.Array) -> pa.Array:
        out = np.empty(len(words), np.uint64)
        for at, reduced in _symbols(words, symbols):
            out[at] = _prefixes(reduced, symbols)[0][:, -1]
        return pa.array(out.view(np.int64))

    return reduce


def neighbourhoods(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """A row (``id``, ``reduced``) for every reduced word within one edit of the reduced form of each ``word``."""
    base = np.uint64(symbols + 1)
    inverse = np.uint64(pow(symbols + 1, -1, 1 << 64))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.arange(1, symbols + 1, dtype=np.uint64)
        for batch in batches:
            ids = batch["id"].to_numpy()
            for at, reduced in _symbols(batch["word"], symbols):
                before, place = _prefixes(reduced, symbols)
                whole = before[:, -1:]
                after = whole - before
                deleted = before[:, :-1] + after[:, 1:] * inverse
                replaced = (whole - reduced * place[:-1])[:, :, None] + digits * place[:-1, None]
                inserted = (before + after * base)[:, :, None] + digits * place[:, None]
                near = np.concatenate([whole, deleted, replaced.reshape(len(at), -1), inserted.reshape(len(at), -1)], axis=1)
                near.sort(axis=1)
                new = np.ones(near.shape, bool)
                new[:, 1:] = near[:, 1:] != near[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[at], new.sum(axis=1))), pa.array(near[new].view(np.int64))], ["id", "reduced"])

    return vocabulary.select("id", "word").mapInArrow(generate, "id bigint, reduced bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to by its ``form``. Every round doubles the steps taken."""
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.drop("next")
        if moved.filter("next is not null").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5, times: float = 5,
                    symbols: int = 8) -> DataFrame:
    """Each frequent word of a corpus with the more common word that it is probably a misspelling of.

    Two words are near if they differ by one inserted, deleted or replaced
    letter. A word's ``form`` is its most frequent near word (of equals the
    first in code-point order), if that occurs ``times`` as often or more, else
    null. ``root`` follows forms to the last one, and is the word itself
    without a form. ``n``, ``n_near`` and ``form_n`` count occurrences, near
    words and the form's occurrences. Every row of ``docs`` counts, repeated
    ones too; null and empty texts have no words, and without words the result
    is empty. Other columns are ignored.

    More ``symbols`` mean more neighbours for each word but fewer candidates
    that turn out not to be near.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "spellings")
    counts = count_words(docs, text, min_chars, min_count)
    (counts.select("word", "n", F.xxhash64("word").alias("id"), reduced_words(symbols)("word").alias("reduced"))
           .write.parquet(f"{folder}/vocabulary"))
    words = spark.read.parquet(f"{folder}/vocabulary")

    pairs = (neighbourhoods(words, symbols)
             .join(words.select("reduced", F.col("id").alias("other")), "reduced").filter("id != other").select("id", "other"))
    near = F.levenshtein("word", "near", 1) == 1
    found = (pairs.join(words.select("id", "word"), "id")
                  .join(words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
                  .filter(near).groupBy("word")
                  .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    form = -F.col("best.order") >= times * F.col("n")
    (words.join(found, "word", "left")
          .select("word", F.when(form, F.col("best.near")).alias("form"), "n",
                  F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(form, -F.col("best.order")).alias("form_n"))
          .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    return (forms.join(_roots(forms.filter("form is not null")), "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
