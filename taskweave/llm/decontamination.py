"""Benchmark decontamination by winnowing.

Of every window of consecutive words the smallest hash of a few words is kept
as a fingerprint.  Equal windows keep equal fingerprints, so every passage of
window length that a document shares with a benchmark item is found by joining
the fingerprints of both.  Each hit is then extended over the words around it,
which tells the shared passages from chance hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.text import ALNUM, Words, chunks, split_words
from taskweave.session import materialize

#: Words of a window, and of the part of it that is hashed.
WINDOW = 13
GRAM = 6
#: Words before and after the start of a fingerprint that its windows reach.
BEFORE, AFTER = WINDOW - GRAM, WINDOW
#: A document is contaminated if one word in so many is part of a shared passage.
HIT_SHARE = 20
#: Slots of the table that tells which fingerprints the benchmark may have.
#: Its size is fixed; a fuller table only lets more rows reach the join.
SLOTS = 1 << 22


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours."""
    size = max(len(values) - width + 1, 0)
    out = values[:size].copy()
    for i in range(1, width):
        pick(out, values[i:i + size], out=out)
    return out


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of the fingerprints of all texts."""
    grams, _ = words.grams(GRAM)
    low = _slide(grams, WINDOW - GRAM + 1, np.minimum)
    low[words.texts[:len(low)] != words.texts[WINDOW - 1:WINDOW - 1 + len(low)]] = 0
    if len(low) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edge = np.zeros(WINDOW - GRAM, np.uint64)
    best = _slide(np.concatenate([edge, low, edge]), WINDOW - GRAM + 1, np.maximum)
    at = np.flatnonzero(grams == best)
    return at, grams[at]


def _contexts(words: Words, at: np.ndarray, outside: int) -> list[bytes]:
    """The word hashes around each fingerprint; ``outside`` beyond the text."""
    where = at[:, None] + np.arange(-BEFORE, AFTER)
    safe = np.clip(where, 0, len(words.texts) - 1)
    same = (where == safe) & (words.texts[safe] == words.texts[at][:, None])
    around = np.where(same, words.hashes[safe], np.uint64(outside))
    return [row.tobytes() for row in around]


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = split_words(batch.column("text"), ALNUM)
        at, prints = winnow(words)
        ids, rows = batch.column("item_id"), words.texts[at]
        yield pa.RecordBatch.from_pydict({
            "print": prints.view(np.int64), "length": np.full(len(at), WINDOW, np.int32),
            "item_id": ids.take(pa.array(rows)), "item_words": pa.array(_contexts(words, at, 1), pa.binary())})
        for length in np.unique(words.counts[(words.counts > 0) & (words.counts < WINDOW)]):
            rows = np.flatnonzero(words.counts == length)
            prints = words.grams(int(length), seed=1)[0][words.firsts[rows]]
            yield pa.RecordBatch.from_pydict({
                "print": prints.view(np.int64), "length": np.full(len(rows), length, np.int32),
                "item_id": ids.take(pa.array(rows)), "item_words": pa.array([b""] * len(rows), pa.binary())})


def _document_prints(lengths: list[int], slots: bytes):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(slots, np.uint8)).astype(bool)

        def may_match(prints: np.ndarray) -> np.ndarray:
            return known[(prints & np.uint64(SLOTS - 1)).astype(np.int64)]

        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALNUM)
            at, prints = winnow(words)
            found = may_match(prints)
            at, prints = at[found], prints[found]
            around = _contexts(words, at, 0)
            for length in lengths:
                grams, whole = words.grams(length, seed=1)
                more = np.flatnonzero(whole & may_match(grams))
                at, prints = np.concatenate([at, more]), np.concatenate([prints, grams[more]])
                around += [b""] * len(more)
            rows = words.texts[at]
            order = np.argsort(rows, kind="stable")
            hits = pa.StructArray.from_arrays([
                pa.array(prints.view(np.int64)[order]),
                pa.array((at - words.firsts[rows]).astype(np.int64)[order]),
                pa.array(around, pa.binary()).take(pa.array(order))], ["print", "at", "doc_words"])
            ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"),
                "n_words": words.counts.astype(np.int64),
                "hits": pa.ListArray.from_arrays(pa.array(ends), hits)})

    return scan


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn hits into shared passages: rows, items and word spans."""
    for batch in batches:
        length, at = (batch.column(c).to_numpy() for c in ("length", "at"))
        start, end = at.copy(), at + length
        full = np.flatnonzero(length == WINDOW)
        sides = [np.frombuffer(b"".join(batch.column(c).take(pa.array(full)).to_pylist()), np.uint64)
                 .reshape(-1, BEFORE + AFTER) for c in ("doc_words", "item_words")]
        same = sides[0] == sides[1]
        left = np.cumprod(same[:, BEFORE - 1::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, BEFORE:], axis=1).sum(axis=1)
        start[full], end[full] = at[full] - left, at[full] + right
        shared = np.flatnonzero(end - start >= length)
        yield pa.RecordBatch.from_pydict({
            "row": batch.column("row").take(pa.array(shared)),
            "item_id": batch.column("item_id").take(pa.array(shared)),
            "start": start[shared], "end": end[shared]})


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) hold passages of ``items``
    (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z.  A passage is any ``WINDOW`` words in a row of an item,
    or all words of a shorter item.  Returns per document doc_id, n_words,
    spans (the shared passages: array of start and end word), n_hit (words in
    them) and items (ids of the items hit, as text, in order).

    NULL and empty texts have no words: such documents are clean and such items
    match nothing.  Repeated documents each get a row; an item that occurs
    twice counts once.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    prints = materialize(items.select("item_id", "text").mapInArrow(
        _item_prints, f"print long, length int, item_id {id_type}, item_words binary").distinct())
    slots = np.zeros(SLOTS, bool)
    used = prints.select(F.col("print").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    slots[used.toPandas()["slot"].to_numpy(np.int64)] = True
    lengths = [r.length for r in prints.where(F.col("length") < WINDOW).select("length").distinct().collect()]

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _document_prints(sorted(lengths), np.packbits(slots).tobytes()),
        f"row long, doc_id {doc_type}, n_words long, "
        "hits array<struct<print: long, at: long, doc_words: binary>>"))
    passages = (
        scanned.select("row", F.inline("hits")).join(prints, "print")
        .select("row", "at", "doc_words", "length", "item_id", "item_words")
        .mapInArrow(_extend, f"row long, item_id {id_type}, start long, end long")
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    found = passages.groupBy("row").agg(
        spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"),
            F.greatest(s["end"], x["end"]).alias("end")), lambda s: s["n"])
    return scanned.drop("hits").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """Whether a row of ``find_contamination`` has a hit on one word in
    ``HIT_SHARE`` or more."""
    return ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
