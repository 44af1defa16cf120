"""Document fingerprints against exact shingle sets of made-up texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from taskweave.llm.fingerprints import add_fingerprint, as_text, containment, likeness, merged


def text(start: int, n: int) -> str:
    return " ".join(f"w{i * i % 7919}" for i in range(start, start + n))


TEXTS = {1: text(0, 3000), 2: text(0, 3000), 3: text(0, 1500) + " " + text(20000, 1500), 4: text(200, 150),
         5: None, 6: "", 7: " \n ", 8: "one", 9: "one two", 10: "é " * 400, 11: "x" * 50_000}


def shingles(value: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def prints(spark, scale: int, rows=TEXTS):
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumn("row", F.lit("x"))
    return add_fingerprint(docs, scale=scale)


def test_scale_one_keeps_every_shingle(spark):
    found = prints(spark, 1)
    assert found.columns == ["doc_id", "text", "row", "fingerprint"]
    pairs = found.alias("a").crossJoin(found.alias("b")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), F.size("a.fingerprint"),
        likeness(F.col("a.fingerprint"), F.col("b.fingerprint")),
        containment(F.col("a.fingerprint"), F.col("b.fingerprint"))).collect()
    for a, b, size, like, part in pairs:
        one, two = shingles(TEXTS[a]), shingles(TEXTS[b])
        assert size == len(one)
        assert like == (len(one & two) / len(one | two) if one | two else 1)
        assert part == (len(one & two) / len(one) if one else 1)


def test_estimates_and_equal_texts(spark):
    found = {r.doc_id: r for r in prints(spark, 8).withColumn("shown", as_text(F.col("fingerprint"))).collect()}
    assert found[1].fingerprint == found[2].fingerprint and found[1].shown == found[2].shown
    assert found[5].shown == found[6].shown == found[7].shown == ""
    assert len(found[8].fingerprint) == len(found[11].fingerprint) == 1
    assert abs(len(found[1].fingerprint) / len(shingles(TEXTS[1])) - 1 / 8) < 0.03
    shared = set(found[1].fingerprint) & set(found[3].fingerprint)
    assert abs(len(shared) / len(found[1].fingerprint) - 0.5) < 0.1
    # A short passage of a long text is found in it whole.
    assert set(found[4].fingerprint) <= set(found[1].fingerprint)


def test_merging_gives_the_fingerprint_of_both(spark):
    rows = {1: text(0, 400), 2: text(5000, 700), 3: "one", 4: ""}
    found = prints(spark, 8, rows)
    pairs = found.alias("a").crossJoin(found.alias("b")).select(
        F.col("a.doc_id"), F.col("b.doc_id"),
        merged(F.col("a.fingerprint"), F.col("b.fingerprint")), "a.fingerprint", "b.fingerprint").collect()
    for a, b, both, one, two in pairs:
        low = sorted(h for h in {*one, *two} if h < -(1 << 63) + (1 << 61))
        assert both == (low or sorted({*one, *two})[:1])


def test_no_rows(spark):
    assert prints(spark, 8).where("false").count() == 0
