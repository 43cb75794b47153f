"""Operators on documents against plain versions of the same rules, on made-up rows."""

from __future__ import annotations

import hashlib
import re
import textwrap
from collections import Counter
from itertools import combinations

import pytest

from feedwright.llm.decontamination import find_contamination
from feedwright.llm.licenses import PHRASES, TEMPLATES, find_licenses
from feedwright.llm.near_duplicates import group_near_duplicates
from feedwright.llm.quality_rules import judge_documents
from feedwright.llm.repeated_lines import drop_repeated_lines

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id bigint, text string, source string, n_words string, score string, host string, key string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list:
    """Nulls, blanks, ties, near copies, shared lines and one very long text."""
    base = " ".join(f"w{i * 7 % 61}x{i}" for i in range(80))
    near = [" ".join(w if k % 79 != j else "changed" for k, w in enumerate(base.split())) for j in range(12)]
    far = [" ".join(w if k % 5 else f"other{j}" for k, w in enumerate(base.split())) for j in range(4)]
    shared = ["Home | About\n" + f"own line {j}\n  HOME | about \t\nend{j}" for j in range(11)]
    odd = [None, "", " \n\t ", "\n\n", "one", "Two words", "a b c d", "A B C D", "é È ß \x00 x", "a\x0bb\x0cc\rd e f",
           "spam eggs ham " * 40, "x" * 50_000, "word " * 30_000, "Released under the\nMIT License.",
           "This work is licensed under the GNU General Public License, version 3."]
    return [base, base, base.upper(), *near, *far, *shared, *odd]


@pytest.fixture(scope="module")
def rows(spark):
    texts = made_up_texts()
    rows = [(i + 5, t, "a" if i % 3 else None, "n", "s", "h", "k") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[3], "b", "", "", "", ""), (None, None, None, None, None, None, None)]
    return rows, spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


def ordered(rows):
    return sorted(rows, key=repr)


def test_repeated_lines(rows):
    data, docs = rows
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for r in data for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    expected = []
    for r in data:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 10]
        expected.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept), r[2]))
    assert sum(r[2] for r in expected) >= 22
    got = drop_repeated_lines(docs)
    assert ordered(tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text", "source").collect()) == ordered(expected)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_near_duplicates(rows):
    data, docs = rows
    sets = []
    for r in data:
        w = SPACED.findall(lower(r[1]))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(data):
        if r[0] is not None:
            least[find(i)] = min(r[0], least.get(find(i), r[0]))
    expected = [(r[0], len(sets[i]), least.get(find(i)) if sets[i] else r[0]) for i, r in enumerate(data)]
    assert ordered(tuple(r) for r in group_near_duplicates(docs).collect()) == ordered(expected)
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_quality_measures(rows):
    data, docs = rows

    def measures(text):
        text = text or ""
        w = SPACED.findall(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))

    got = judge_documents(docs, max_rate=1.0).select("doc_id", "measures.*", "base_failed", "kept").collect()
    expected = []
    for r in data:
        m = measures(r[1])
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        expected.append((r[0], *m, failed, not failed))
    assert ordered(map(tuple, got)) == ordered(expected)


def test_hosts_are_judged_together(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(i, good if i % 10 == 0 else "bad", "poor") for i in range(200)]
        + [(i, good, f"fine{i % 5}") for i in range(200, 400)]
        + [(400, good, "small"), (401, "bad", "small")], "doc_id bigint, text string, source string")
    kept = {r["source"]: r["n"] for r in judge_documents(docs).filter("kept").groupBy("source").count()
            .withColumnRenamed("count", "n").collect()}
    assert "poor" not in kept
    assert kept["small"] == 1 and kept["fine0"] == 40


def test_contamination(rows, spark):
    data, docs = rows
    words = LETTERS.findall(lower(data[0][1]))
    items = [("long", " ".join(words[20:45])), ("short", "two; WORDS"), ("none", "?!"), (None, "one"), ("null", None),
             ("long", " ".join(words[20:45])), ("b", " ".join(words[:10]))]
    windows = {}
    for id, text in items:
        w = LETTERS.findall(lower(text))
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(id)
    expected = []
    for r in data:
        w, hit, found = LETTERS.findall(lower(r[1])), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                ids = windows.get(tuple(w[i:i + size]))
                if ids:
                    hit |= set(range(i, i + size))
                    found |= ids
        expected.append((r[0], len(w), len(hit), sorted(x for x in found if x)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_contamination(docs, benchmark).select("doc_id", "overlap.*").collect()
    assert ordered(tuple(r) for r in got) == ordered(expected)
    assert find_contamination(docs, benchmark.limit(0)).filter("overlap.n_hit > 0").count() == 0


def test_licenses(rows):
    data, docs = rows
    expected = []
    for r in data:
        w, named, places = LETTERS.findall(lower(r[1])), set(), []
        for phrase, label in PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(w)) if w[i:i + len(p)] == p]
            places += at
            named |= {label} if at else set()
        like = set()
        for text, label in TEMPLATES.items():
            template = LETTERS.findall(lower(text))
            want, size = set(template), int(len(template) / 0.8)
            if want & set(w) and any(len(want & set(w[i:i + size])) >= 0.8 * len(want) for i in range(len(w))):
                like.add(label)
        expected.append((r[0], len(w), len(places), min(places, default=None), max(places, default=None),
                         sorted(named), sorted(named | like)))
    got = find_licenses(docs).select("doc_id", "license.*").drop("score").collect()
    assert ordered(tuple(r) for r in got) == ordered(expected)
    assert {tuple(r[-1]) for r in expected} == {(), ("mit",), ("gpl",)}


def test_license_notices_of_any_layout(spark):
    cases, filler = [], " ".join(f"other{i}" for i in range(9))
    for text, label in TEMPLATES.items():
        for width in (30, 72):
            cases.append(("intro\n\n" + "\n".join(f" * {x}" for x in textwrap.wrap(text, width)) + "\nend", label))
        cases.append((f"{filler} {text} {filler}" * 3, label))
        cases.append((f" {filler} ".join(text.split()), None))  # the words are there, but far apart
    half = next(iter(TEMPLATES)).split()
    cases += [(" ".join(half[:14]), None), (" ".join(half[14:]), None)]  # two documents do not make one notice
    cases.append(('Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated '
                  'documentation files (the "Software"), to deal\nin the Software without restriction, including', "mit"))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string").coalesce(1)
    got = {r["doc_id"]: r["license"] for r in find_licenses(docs, phrases={}).collect()}
    for i, (text, label) in enumerate(cases):
        assert got[i]["labels"] == ([label] if label else []), text


def test_many_shared_lines_in_one_document(spark):
    lines = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, f"{lines}\nown {i}") for i in range(10)], "doc_id bigint, text string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(i, f"own {i}", 60_001, 60_000) for i in range(10)]


def test_columns_named_like_helpers_stay(spark):
    names = ["found", "_found", "hits", "rejected", "both", "new"]
    docs = spark.createDataFrame([(1, "some words", "a", *names)], ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([("i", "some words")], "item_id string, text string")
    for out in (drop_repeated_lines(docs), find_contamination(docs, benchmark), judge_documents(docs)):
        assert [out.first()[n] for n in names] == names
    assert judge_documents(docs.limit(0)).count() == 0


def test_digest_of_kept_lines(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    row = drop_repeated_lines(docs).selectExpr("n_lines", "sha2(cast(text as binary), 256) as d").first()
    assert tuple(row) == (1, hashlib.sha256(b"").hexdigest())
