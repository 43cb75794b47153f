"""Spelling variants, dataset manifests and token files against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.dataset_manifest import BLOCK, check_documents, write_manifest
from feedwright.llm.spelling_variants import LETTERS, group_spellings
from feedwright.llm import token_files
from feedwright.llm.token_files import Encoder, read_token_files, share_vocabulary, write_token_files


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def spellings(texts, times=5, least=5):
    """The rule by comparing every word with every other."""
    counts = Counter(w for t in texts for w in re.findall(f"[{LETTERS}]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= least and len(w) >= 6}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def test_spelling_variants(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abeé", k=6)) for _ in range(60)] + ["receive", "recieve", "receve", "Receives", "RECEIVER", "straße", "x" * 3000, "x" * 3001]
    texts = [None, "", " 12 _", *(["received"] * 150), *(["receive " * 5, "x" * 3000 + "-" + "x" * 3001] * 6)]
    texts += [" ".join(draw.choices(words, k=30)) + ", né" for _ in range(60)]
    texts += ["chainaa " * 5, "chainab " * 25, "chainbb " * 125, "chainbbc " * 625, "tiesaaa " * 30, "tiesaab " * 30, "tiesaac " * 5]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(4)
    expected = spellings(texts)
    assert {r[2] for r in expected if r[0].startswith("chain")} == {"chainbbc"}
    assert ("tiesaac", "tiesaaa", "tiesaaa", 5, 2, 30) in expected
    got = group_spellings(docs).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {tuple(r) for r in group_spellings(docs, symbols=2, times=2).collect()} == spellings(texts, times=2)
    assert group_spellings(docs.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level):
    """Root of a list of digests, and what stands beside each of them on every level."""
    beside, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(beside, at):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1:run + 16])))
        level, at = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], beside


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def manifest_of(rows, copy):
    """Rows that the check should return; ``copy`` has the leaves given for each source and id."""
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        own = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *tree([leaf(r) for r in own])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), up in zip(trees, above):
        for r, path in zip(own, paths):
            h, path, given = leaf(r), path + up, copy.get((r[1], r[0]), [])
            folded = (h if h in given else min(given)) if given else None
            for left, right in path if folded else []:
                folded = digest(left, folded, right)
            out.append((r[0], h, subroot, root, digest(*(a + b for a, b in path)), folded, folded == root))
    return out


def test_manifest(spark, tmp_path):
    sizes = {"one": 1, "two": 2, "run": 16, "more": 17, "block": BLOCK, "blocks": BLOCK + 1, "many": 18 * BLOCK + 5, "é": 3}
    rows = [(i, s, "en", 3, f"Text {i} of {s} ü") for s, n in sizes.items() for i in range(n)]
    rows += [(i, f"s{i}", None, None, "x") for i in range(BLOCK + 30)]  # so many sources that their tree has several blocks
    rows += [(None, None, None, None, None), (5, None, "", 0, ""), (None, "two", "de", 1, "no id")]
    rows += [(7, "repeats", "en", 1, "same")] * 3
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, hash string, id int, at int"
    frame = lambda rows: spark.createDataFrame([(*r, "a", "b", 1, 2) for r in rows], schema).repartition(7)
    folder = write_manifest(frame(rows), f"{tmp_path}/manifest")

    altered = [r for r in rows if r[:2] != (3, "more")]  # one document is missing
    altered = [(*r[:4], r[4].lower()) if r[0] and r[0] % 5 == 0 and r[4] else r for r in altered]
    altered += [(1, "two", "en", 3, "another version"), (99_999, "two", "en", 1, "new")]
    copy = {}
    for r in altered:
        copy.setdefault((r[1], r[0]), []).append(leaf(r))
    got = [tuple(r) for r in check_documents(frame(altered), folder).collect()]
    expected = manifest_of(rows, copy)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert 0 < sum(not r[-1] for r in got) < len(got)
    assert all(r["verified"] for r in check_documents(frame(rows), folder).select("verified").collect())


def test_manifest_of_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert check_documents(docs, write_manifest(docs, f"{tmp_path}/manifest")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files(spark, tmp_path, vocabulary):
    draw = random.Random(7)
    texts = [None, "", " ", "Don't\tSTOP  now\n\n", "é é ΟΔΟΣ ﬁ İ", "<|endoftext|> x", "a b c\x1cd\x85e", "x" * 20_000, "word " * 40_000, "日本語 🎉"]
    texts += ["".join(draw.choices("abc DEF'st\n\t\r.,12é́ 　", k=draw.randint(1, 60))) for _ in range(600)]
    rows = [(i * 7 % 997, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "", 2), (7, "", "", 1), (7, "", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, data string, n int").repartition(5)
    shared = share_vocabulary(spark, vocabulary)
    folder = write_token_files(docs, f"{tmp_path}/tokens", shared, end=2, file_bytes=2000)
    assert len(list((tmp_path / "tokens/files").iterdir())) > 3

    known = Tokenizer.from_file(vocabulary)
    known.encode_special_tokens = True
    encoded = [(id, np.array(known.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for id, t, *_ in rows]
    got = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert [r[0] is not None for r in got] == [False] + [True] * (len(rows) - 1)
    assert [r[0] for r in got[1:]] == sorted(r[0] for r in rows if r[0] is not None)
    assert Counter((r[0], bytes(r[2])) for r in got) == Counter(encoded)
    assert [r[1] for r in got] == np.cumsum([0] + [len(r[2]) // 4 for r in got])[:-1].tolist()

    some = read_token_files(spark, folder, spark.createDataFrame([(14,), (14,), (-1,)], "wanted bigint")).collect()
    assert [(r["id"], bytes(r["tokens"])) for r in some] == [x for x in encoded if x[0] == 14]
    (tmp_path / "tokens/dictionary").write_bytes(b"another one")
    with pytest.raises(Exception, match="another dictionary"):
        read_token_files(spark, folder).agg(F.count("tokens")).collect()


def test_plain_words_need_the_model_only(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_PIECES", 50)
    draw, known = random.Random(11), Tokenizer.from_file(vocabulary)
    letters = [c for c in map(chr, range(256)) if c.isalpha()]
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(20)) for _ in range(200)] + letters
    with open(vocabulary, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    encoder[""] = b""
    encoder.tokenizer = None
    expected = [np.array(known.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected == encoder.encode(texts)
    assert len(encoder) == 50


def test_no_token_files(spark, tmp_path, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    folder = write_token_files(docs, f"{tmp_path}/tokens", share_vocabulary(spark, vocabulary))
    assert read_token_files(spark, folder).count() == 0
