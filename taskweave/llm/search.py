"""Ranked lexical search by best positions.

Every query term has an impact list: the documents that hold it, by falling
contribution to a score.  The lists of a query are read side by side, and each
document met is looked up in all of them, which gives its score and marks its
places as seen.  The best position of a list is the end of the part that has
been seen without a gap, however its places came to be seen.  No unmet document
can score more than the contributions at the best positions together, so the
search ends once that sum lies below the k-th best score.

Documents are searched in slices, each with lists of its own.  The best scores
found so far carry over from slice to slice of a task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.text import ALNUM, chunks, split_words
from taskweave.session import materialize

#: Query words that are handled in one pass over the documents; a larger set of
#: queries is dealt into blocks of about this size.
BLOCK_WORDS = 1 << 20
#: List entries of a slice, most documents in it, and most documents times words
#: of the longest query.
SLICE_ENTRIES, SLICE_ROWS, SLICE_CELLS = 1 << 21, 1 << 13, 1 << 24
#: Entries read from every list before the scores are compared again.
STEP = 16


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = split_words(batch.column("text"), ALNUM)
        yield pa.RecordBatch.from_pydict({
            "query": batch.column("query").take(pa.array(words.texts)), "word": words.hashes.view(np.int64)})


def _document_words(known: np.ndarray):
    """Count the words of ``known`` (sorted hashes) in each document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALNUM)
            terms = np.searchsorted(known, words.hashes)
            found = np.flatnonzero(known[np.minimum(terms, len(known) - 1)] == words.hashes)
            keys, counts = np.unique(words.texts[found] * len(known) + terms[found], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": words.counts.astype(np.int64),
                "terms": pa.ListArray.from_arrays(ends, pa.array((keys % len(known)).astype(np.int32))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))})

    return scan


class _Slice:
    """The impact lists of some documents."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_rows: int, n_terms: int):
        order = np.lexsort((rows, -impacts, terms))
        self.rows, self.impacts, self.n_rows = rows[order], impacts[order], n_rows
        self.firsts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that may be among the best ``k`` of
        a query, given that scores below ``floor`` are not.

        A document's score is the sum of ``weights`` times its impacts."""
        used = np.flatnonzero((weights > 0) & (self.firsts[terms + 1] > self.firsts[terms]))
        starts, sizes = self.firsts[terms[used]], np.diff([self.firsts[terms[used]], self.firsts[terms[used] + 1]], axis=0)[0]
        lists = [self.impacts[a:a + n] * w for a, n, w in zip(starts, sizes, weights[used])]
        best = np.zeros(len(used), np.int64)  # entries seen without a gap
        if sum(int(x[0]) for x in lists) < floor or not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Direct access: each document's contribution and place in every list.
        share = np.zeros((len(used), self.n_rows), np.int64)
        place = np.full((len(used), self.n_rows), -1, np.int32)
        seen = [np.zeros(n + 1, bool) for n in sizes]
        for i, (a, n) in enumerate(zip(starts, sizes)):
            share[i, self.rows[a:a + n]], place[i, self.rows[a:a + n]] = lists[i], np.arange(n)
        met, scores, step = np.zeros(self.n_rows, bool), np.zeros(0, np.int64), STEP
        rows = np.zeros(0, np.int64)
        while True:
            read = np.concatenate([self.rows[a + b:a + min(b + step, n)] for a, b, n in zip(starts, best, sizes)])
            new = np.unique(read[~met[read]])
            met[new] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, share[:, new].sum(axis=0)])
            limit = 0
            for i, n in enumerate(sizes):
                seen[i][place[i, new]] = True
                seen[i][-1] = False  # where the places of absent documents end up
                best[i] += np.argmin(seen[i][best[i]:])
                limit += int(lists[i][best[i] - 1]) if best[i] < n else 0
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            if limit < floor or (best == sizes).all():
                good = (scores >= floor) & (scores > 0)
                return rows[good], scores[good]
            step *= 2


def _rank(queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, n_docs: int, n_words: int, k: int):
    """Find the ``k`` best documents of each query among those of a task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: dict[int, list] = {query: [] for query, _, _ in queries}
        most = max(1, min(SLICE_ROWS, SLICE_CELLS // max((len(terms) for _, terms, _ in queries), default=1)))
        ids_type = None
        for batch in batches:
            ids_type = batch.column("doc_id").type
            ends = batch.column("terms").offsets.to_numpy().astype(np.int64)
            start = 0
            while start < batch.num_rows:
                stop = int(np.searchsorted(ends, ends[start] + SLICE_ENTRIES, "right")) - 1
                stop = min(max(stop, start + 1), start + most, batch.num_rows)
                part = batch.slice(start, stop - start)
                start = stop
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(part.num_rows), np.diff(ends[stop - part.num_rows:stop + 1]))
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // max(n_words, 1)
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
                lists = _Slice(rows, part.column("terms").flatten().to_numpy(), impacts, part.num_rows, n_terms)
                ids = part.column("doc_id")
                for query, terms, weights in queries:
                    held = top[query]
                    found, scores = lists.search(terms, weights, k, held[-1][0] * -1 if len(held) == k else 0)
                    if len(found):
                        names = ids.take(pa.array(found)).to_pylist()
                        held += [(-s, x is None, x) for s, x in zip(scores.tolist(), names)]
                        top[query] = heapq.nsmallest(k, held)
        rows = [(query, x, -s) for query, held in top.items() for s, _, x in held]
        if rows:
            query, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "query": pa.array(query, pa.int64()), "doc_id": pa.array(ids, ids_type), "score": pa.array(scores, pa.int64())})

    return scan


def _search_block(docs: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """The best documents (query, doc_id, score, rank) for one block of queries,
    given as words (query, word)."""
    found = words.groupBy("query", "word").count().toPandas()
    known, term = np.unique(found["word"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    if len(known) == 0:
        known = np.zeros(1, np.uint64)
    held = materialize(docs.select("doc_id", "text").mapInArrow(
        _document_words(known), f"doc_id {id_type}, n long, terms array<int>, counts array<int>"))
    n_docs, n_words = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = np.zeros(len(known), np.int64)
    counted = held.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    spread[counted["term"].to_numpy(np.int64)] = counted["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in spread.tolist()], np.int64)
    order = np.argsort(found["query"].to_numpy(), kind="stable")
    cuts = np.flatnonzero(np.diff(found["query"].to_numpy()[order])) + 1
    queries = [(int(found["query"].iloc[rows[0]]), term[rows], weights[term[rows]] * found["count"].to_numpy()[rows])
               for rows in np.split(order, cuts) if len(rows)]
    best = held.where("n > 0").mapInArrow(
        _rank(queries, len(known), n_docs, n_words, k), f"query long, doc_id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each text of
    ``items`` (item_id, text) best: item_id, rank (from 1), doc_id and score.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A-Z.  A rare word counts more than a common one, a
    repeated word more than a single one, and a word of a short document more
    than one of a long document; only scores above 0 are returned.  Equal scores
    are ranked by doc_id.

    NULL and empty texts match nothing and are matched by nothing.  Repeated
    rows of ``items`` count once; an id with two texts is searched for both.
    Repeated documents are ranked one after the other.
    """
    queries = materialize(items.select("item_id", "text").distinct().withColumn(
        "query", F.monotonically_increasing_id()))
    words = materialize(queries.select("query", "text").mapInArrow(_query_words, "query long, word long"))
    blocks = -(-words.count() // block_words) or 1

    def block(i: int) -> Column:
        return F.pmod(F.xxhash64("query"), F.lit(blocks)) == i

    ranked = reduce(DataFrame.unionByName, (_search_block(docs, words.where(block(i)), k) for i in range(blocks)))
    return queries.select("query", "item_id").join(ranked, "query").select("item_id", "rank", "doc_id", "score")
