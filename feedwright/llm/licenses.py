"""License scans: which licenses a document names or quotes.

Two kinds of evidence count. A phrase is a few words that stand one after the
other. A template is a longer notice, and a passage of about its length matches it
when it holds most of the template's distinct words, so reworded, shortened and
wrapped notices are found.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.words import LETTERS, Words, groups, words_of
from feedwright.session import ship_package

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
    "the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_phrases", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("phrase_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType())])


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), LETTERS).hashes


def word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted vocabulary of hashes stands in all documents."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def counts(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(vocabulary), np.int64)
        for g in groups(texts):
            at, known = _look_up(words_of(g, LETTERS).hashes, vocabulary)
            total += np.bincount(at[known], minlength=len(vocabulary))
        # One row carries the sums of its batch.
        return pa.array([total.tolist()] + [None] * (len(texts) - 1), pa.list_(pa.int64()))

    rows = (docs.select(F.posexplode(counts(F.col(text))).alias("word", "n"))
                .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per word of the templates
    total = np.zeros(len(vocabulary), np.int64)
    for r in rows:
        total[r["word"]] = r["n"]
    return total


def _look_up(hashes: np.ndarray, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return at, sorted_hashes[at] == hashes


class TemplateIndex:
    """Templates as word lists from rare to frequent, found by their rarest words.

    A passage that holds ``need`` of a template's words holds one of its first
    ``len - need + 1`` words, so only passages around those are looked at. They
    are as long as the template with room for other words: at least ``share`` of
    a passage can be the template's.
    """

    def __init__(self, templates: Mapping[str, str], vocabulary: np.ndarray, counts: np.ndarray, share: float):
        self.vocabulary = vocabulary
        self.templates = []
        for text, label in templates.items():
            hashes = _hashes(text)
            at, _ = _look_up(np.unique(hashes), vocabulary)
            order = sorted(at.tolist(), key=lambda w: (counts[w], w))
            need = max(1, ceil(share * len(order) - 1e-9))
            size = max(len(hashes), int(len(hashes) / share + 1e-9)) if share > 0 else len(hashes)
            self.templates.append((order, need, size, label))

    def matches(self, words: Words) -> dict[int, dict[str, float]]:
        """Per text that has any: label and share of the best matching passage."""
        at, known = _look_up(words.hashes, self.vocabulary)
        known = np.flatnonzero(known)
        by_word = np.argsort(at[known], kind="stable")
        edges = np.searchsorted(at[known][by_word], np.arange(len(self.vocabulary) + 1))
        places = [known[by_word[i:j]] for i, j in zip(edges[:-1], edges[1:])]  # of each word of the vocabulary
        found: dict[int, dict[str, float]] = {}
        for order, need, size, label in self.templates:
            rare = np.sort(np.concatenate([places[w] for w in order[:len(order) - need + 1]]))
            if not len(rare):
                continue
            begins = np.sort(np.concatenate([places[w] for w in order]))
            row = np.searchsorted(words.rows, begins, "right") - 1
            ends = np.minimum(begins + size, words.rows[row + 1])
            within = lambda p, b, e: np.searchsorted(p, e) - np.searchsorted(p, b)
            near = (within(rare, begins, ends) > 0) & (within(begins, begins, ends) >= need)
            begins, ends, row = begins[near], ends[near], row[near]
            n = np.zeros(len(begins), np.int64)
            for w in order if len(begins) else ():
                n += within(places[w], begins, ends) > 0
            for i in np.flatnonzero(n >= need).tolist():
                best = found.setdefault(int(row[i]), {})
                best[label] = max(best.get(label, 0.0), int(n[i]) / len(order))
        return found


def phrase_places(words: Words, phrases: Mapping[str, str]) -> dict[int, list[tuple[int, str]]]:
    """Per text that has any: where phrases start, as (word, label)."""
    found: dict[int, list[tuple[int, str]]] = {}
    row = words.row_of()
    for phrase, label in phrases.items():
        target = words_of(pa.array([phrase]), LETTERS)
        size = len(target.begins)
        hashes, inside = words.windows(size)
        for i in np.flatnonzero((hashes == target.windows(size)[0][0]) & inside).tolist():
            found.setdefault(int(row[i]), []).append((i - int(words.rows[row[i]]), label))
    return found


def find_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, share: float = 0.8) -> DataFrame:
    """Add ``license``: phrase places, labels and a score from 0 to 1.

    Words are runs of letters, digits and characters beyond ASCII, whatever
    their case. Both kinds of evidence may run over line ends. A template is
    matched by passages that hold at least ``share`` of its distinct words within
    1 / ``share`` times its length. The score is 1 with a phrase, else the share
    of the best passage, else 0. Null and empty
    texts have no words and no labels. A column named ``license`` is replaced;
    all others stay. Phrases and templates must have words.

    The templates' words are first counted over all documents, to look for the
    rarest ones.
    """
    ship_package(docs.sparkSession)
    vocabulary = np.unique(np.concatenate([_hashes(t) for t in templates]))
    index = TemplateIndex(templates, vocabulary, word_counts(docs, text, vocabulary), share)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for g in groups(texts):
            words = words_of(g, LETTERS)
            places, passages = phrase_places(words, phrases), index.matches(words)
            for i, n in enumerate(np.diff(words.rows).tolist()):
                here, like = places.get(i, ()), passages.get(i, {})
                named = {label for _, label in here}
                out.append((n, len(here), min(here)[0] if here else None, max(here)[0] if here else None,
                            sorted(named), sorted(named | like.keys()), 1.0 if here else max(like.values(), default=0.0)))
        columns = list(zip(*out)) or [()] * len(FOUND)
        types = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], FOUND.names)

    return docs.withColumn("license", scan(F.col(text)))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the licenses it names or quotes."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = F.col("license")
    return find_licenses(docs).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_phrases"].alias("n_base"),
        found["first_word"].alias("first_word"), found["last_word"].alias("last_word"),
        F.array_join(found["phrase_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"), found["score"].alias("score"))
