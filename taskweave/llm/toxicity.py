"""Toxicity by multiple-instance learning.

Labels exist for documents, yet it takes a single sentence to make one toxic.
So every sentence gets a probability from its words, and a document is toxic
unless all of its sentences are harmless (noisy-or).  The small base risk of
harmless sentences is shared among them, or length alone would make a document
toxic.  Training this whole from
document labels teaches the model which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.text import ALNUM, LOWER_CODES, chunks, prefix_hashes, raw_bytes, runs, span_hashes

#: Labelled documents of either label that the model is fitted on, at most.
MAX_LABELLED = 2000
#: Hash slots of features, and in how many documents a feature must occur.
SLOTS, MIN_DOCUMENTS = 1 << 18, 5
#: Every word is described by its first so many bytes and by itself, so that
#: other endings of a word are known as well.
STEMS = (4, 5, 6, 1 << 30)
#: Gradient steps, their size, and the pull of every weight towards 0.
PASSES, RATE, DECAY = 120, 0.1, 1.0

_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The features of every word of all texts (slots, a row per word), the
    first word and the text of every sentence, and its start and end in bytes."""
    data, offsets = raw_bytes(texts)
    starts, ends = runs(ALNUM[data], offsets)
    prefixes = prefix_hashes(LOWER_CODES[data])
    slots = np.stack([span_hashes(prefixes, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in STEMS], 1)
    slots = (slots % np.uint64(SLOTS)).astype(np.int32)
    owner = np.searchsorted(offsets, starts, "right") - 1
    part = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return slots, first, owner[first], starts[first], ends[last] if len(first) else ends


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        slots, first, owner, _, _ = _sentences(batch.column("text"))
        sizes = np.diff(np.append(first, len(slots)))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        words = np.append(first, len(slots))[cuts]
        yield pa.RecordBatch.from_pydict({
            "toxic": batch.column("toxic"),
            "slots": pa.array([slots[a:b].tobytes() for a, b in zip(words, words[1:])], pa.binary()),
            "sizes": pa.array([sizes[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _harm(z: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """What every sentence with log-odds ``z`` adds to the harm of its text, one
    of ``n``, and the slope of that.  The likelier a sentence is harmless, the
    more its risk is divided by the number of sentences."""
    share = 1 / np.bincount(owner, minlength=n)[owner]
    risk, chance = np.logaddexp(0, z), 1 / (1 + np.exp(-z))
    part = chance + (1 - chance) * share
    return risk * part, chance * part + risk * chance * (1 - chance) * (1 - share)


def _fit(toxic: np.ndarray, weight: np.ndarray, owner: np.ndarray, slots: np.ndarray,
         sentence: np.ndarray) -> np.ndarray:
    """Weights of the features, and last the bias, by gradient steps (Adam) on
    the noisy-or likelihood of the document labels.  ``owner`` has the document
    of every sentence, ``slots`` and ``sentence`` the features that occur."""
    theta, mean, square = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    theta[-1] = -2.0
    for step in range(1, PASSES + 1):
        z = np.clip(np.bincount(sentence, theta[slots], len(owner)) + theta[-1], -30, 30)
        risk, rise = _harm(z, owner, len(toxic))
        harm = np.clip(np.bincount(owner, risk, len(toxic)), 1e-9, 300)
        pull = np.where(toxic == 1, -1 / np.expm1(harm), 1.0) * weight
        slope = pull[owner] * rise
        gradient = np.append(np.bincount(slots, slope[sentence], SLOTS), slope.sum()) + DECAY * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta


def train_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic
    0 or 1): an array of feature weights with the bias last.

    At most ``MAX_LABELLED`` documents of either label, picked by a hash of
    doc_id, are used whole; they are weighted back to the share of their label.
    Rows without a label or an id are passed over.  Without toxic or without
    clean examples the model knows nothing and scores every sentence alike.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
              for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sample.select("toxic", "text").mapInArrow(_examples, "toxic int, slots binary, sizes binary").toPandas()
    toxic = rows["toxic"].to_numpy(np.int64)
    slots = np.frombuffer(b"".join(rows["slots"]), np.int32).reshape(-1, len(STEMS))
    if toxic.min(initial=1) == toxic.max(initial=0) or len(toxic) == 0 or len(slots) == 0:
        theta = np.zeros(SLOTS + 1)
        theta[-1] = -6.0
        return theta
    sizes = np.frombuffer(b"".join(rows["sizes"]), np.int32)
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) // 4 for x in rows["sizes"]])
    del rows
    sentence = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes * len(STEMS))
    slots = slots.ravel()
    pairs = np.unique(owner[sentence].astype(np.int64) * SLOTS + slots)
    frequent = np.bincount(pairs % SLOTS, minlength=SLOTS) >= MIN_DOCUMENTS
    known = frequent[slots]
    share = np.array([totals[y] / max((toxic == y).sum(), 1) for y in (0, 1)])
    return _fit(toxic, (share / share.min())[toxic], owner, slots[known], sentence[known])


def score_toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Score ``docs`` (doc_id, text): doc_id, score (chance that the document
    is toxic) and sentences, the places (start and end in code points) and
    scores of those that are likelier toxic than not.  NULL and empty texts
    score 0; repeated rows get equal scores."""
    weights = model.astype(np.float32)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = raw_bytes(batch.column("text"))
            slots, first, owner, start, end = _sentences(batch.column("text"))
            z = (np.add.reduceat(weights[slots].sum(axis=1), first) if len(first) else np.zeros(0)) + weights[-1]
            harm = np.bincount(owner, _harm(z, owner, batch.num_rows)[0], batch.num_rows)
            bad = np.flatnonzero(z >= 0)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            zero = points[offsets[owner[bad]]]
            found = pa.StructArray.from_arrays(
                [pa.array(points[start[bad]] - zero), pa.array(points[end[bad]] - zero),
                 pa.array(1 / (1 + np.exp(-z[bad].astype(float))))], ["start", "end", "score"])
            cuts = np.searchsorted(owner[bad], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": -np.expm1(-harm),
                "sentences": pa.ListArray.from_arrays(pa.array(cuts), found)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, score double, sentences array<struct<start: long, end: long, score: double>>")
