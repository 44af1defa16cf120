"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from taskweave.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    held = {i: collections.Counter(words(t)) for i, t in docs if words(t)}
    total, n_docs = sum(sum(c.values()) for c in held.values()), len(held)
    spread = collections.Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 25 + 75 * sum(counts.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in words(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def corpus() -> tuple[list, list]:
    pick = random.Random(3)
    vocabulary = [f"wort{i}" for i in range(300)] + ["Été", "naïve", "X", "7"]

    def text(n: int) -> str:
        return " ".join(vocabulary[int(len(vocabulary) * pick.random() ** 3)] for _ in range(n))

    docs = [(i, text(pick.randrange(1, 120))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "..."), (2003, text(20_000)), (2004, "wort0")]
    items = [(i, text(pick.randrange(1, 40))) for i in range(25)]
    items += [(100, docs[5][1]), (101, None), (102, "?"), (103, "unheard of"), (104, "WORT0 wort0, wort0"), (105, "été")]
    return docs, items


@pytest.mark.parametrize("k, step, rows", [(10, 16, 1 << 13), (3, 1, 50), (1000, 4, 100)])
def test_ranking_matches_brute_force(spark, monkeypatch, k, step, rows):
    monkeypatch.setattr(search, "STEP", step)
    monkeypatch.setattr(search, "SLICE_ROWS", rows)
    docs, items = corpus()
    found = search.search_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items + items[:2], "item_id int, text string"), k)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, k)


def test_blocks_of_queries_change_nothing(spark):
    docs, items = corpus()
    found = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id int, text string"), 5, block_words=100)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 5)


def test_empty_tables(spark):
    docs, items = corpus()
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0
