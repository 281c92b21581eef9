"""Mined phrases against plain counts."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from stationflow.llm.collocations import mine_collocations
from stationflow.llm.wordindex import WordIndex

DOCS = "doc_id BIGINT, text STRING, lang STRING, phrase STRING, f INT, n INT"
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def pieces(text):
    return [re.findall("[^\x20\x09]+", piece) for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL))]


def counted(texts, longest):
    return Counter(" ".join(words[i:i + n]) for text in texts for words in pieces(text) for n in range(1, longest + 1) for i in range(len(words) - n + 1))


def expected(texts, longest, least, share, best):
    f = counted(texts, longest)
    candidates = {}
    for phrase, a in f.items():
        words = phrase.split(" ")
        if len(words) > 1 and a >= least:
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            candidates[phrase] = (a, l, r, score)
    kept = [(p, *v) for p, v in candidates.items()
            if not any(len(q) > len(p) and f" {p} " in f" {q} " and 100 * w[0] >= share * v[0] for q, w in candidates.items())]
    kept.sort(key=lambda x: (-x[4], -x[1], x[0].encode()))
    n = sum(v for p, v in f.items() if " " not in p)
    return [(rank, p, a, l, r, n, score) for rank, (p, a, l, r, score) in enumerate(kept[:best], 1)]


def test_intervals_count_phrases():
    texts = ["A rose is a rose, is a ROSE.", "a rose\ta  rose", "", "É é; É"]
    for length in (1, 2, 3, 4):
        index = WordIndex(pa.array([t + "\n" for t in texts]), length)
        while index.length < length:
            index.extend()
        names = ["", *index.words.to_pylist()]
        got = {" ".join(names[w] for w in row): n for row, n in zip(index.phrases(), index.counts().tolist()) if row.all()}
        assert got == {p: n for p, n in counted(texts, 4).items() if p.count(" ") == length - 1}


def test_collocations(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(12)] + ["É", "New", "york\x00", "日本"]
    odd = [None, "", " .,. ", "x" * 5000, "only once", "same same " * 300, "In New York. in new york, IN NEW YORK! " * 40]
    texts = odd + [" ".join(rng.choice(words, n) + rng.choice(["", "", "", ",", "\n", "\t"], n)) for n in rng.integers(1, 60, 400)]
    langs = [("en", "de", None)[i % 3] for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 1) for i, (t, lang) in enumerate(zip(texts, langs))], DOCS).repartition(5)
    rows = mine_collocations(docs, best=100).collect()
    for lang in ("en", "de", "und"):
        own = [t for t, name in zip(texts, langs) if (name or "und") == lang]
        assert sorted(tuple(r)[1:] for r in rows if r["lang"] == lang) == expected(own, 4, 30, 80, 100)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0
