"""Spelling variants against comparing all pairs of made-up words."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from taskweave.llm.spelling import group_spellings, split_letters


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        others = [(-counts[w], w) for w in counts if near(word, w)]
        best = min(others, default=(0, None))
        form = best[1] if others and -best[0] >= 5 * n else None
        out[word] = (n, len(others), form, -best[0] if form else None)
    roots = {}
    for word in counts:
        last = word
        while out[last][2]:
            last = out[last][2]
        roots[word] = last
    return {w: (*v, roots[w]) for w, v in out.items()}


def made_up_words() -> dict[str, int]:
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(6, 9))): pick.choice([5, 6, 25, 30, 125, 700])
             for _ in range(400)}
    # Repeated letters, a chain of ever more frequent forms, and a lone word.
    return words | {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 200, "lonely": 9, "ÀÉÿ÷×ß": 7, "ÀÉÿ÷×": 900}


def test_neighbours_match_brute_force(spark):
    words = made_up_words()
    rows = spark.createDataFrame([*words.items(), ("rareword", 4), (None, 9)], "word string, n int")
    found = group_spellings(rows.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word")))
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()}
    assert got == brute_force({w: n for w, n in words.items() if len(w) >= 6})


def test_words_of_texts(spark):
    texts = [(1, "Über-ÀÉ isn't X2Y naïve\nABC"), (1, "Über-ÀÉ"), (2, None), (3, ""), (4, "漢字 42"), (5, "ab" * 30_000)]
    found = split_letters(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = collections.Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[doc, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert collections.Counter((r.doc_id, r.word) for r in found) == expected


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_spellings(split_letters(empty)).count() == 0
