"""Removing passages that repeat across documents, byte by byte.

A byte goes if some string of ``LENGTH`` bytes over it also starts in a document
with a smaller id.  Every such string has an anchor, the smallest hash of the
short grams inside it; equal strings have equal anchors.  Neighbouring strings
with one anchor form a piece of text.

* Documents are shuffled once into buckets of neighbouring ids, so that buckets
  tell which document comes first.
* Every bucket sends the hashes of its pieces to where equal anchors meet, and
  gets an answer for each: whether an earlier bucket has the same piece, which
  then goes, and whether other pieces share its anchor.
* First pieces that share an anchor with others are sent with their text and
  compared string by string.
* The stretches found are then cut out of the texts.

Only answers that a bucket asked for come back to it, so nothing has to hold the
anchors of the whole corpus.  The strings of anchors with very many different
pieces are sent one by one, each to a place of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.text import BYTE_CODES, CHUNK_BYTES, chunks, mix, prefix_hashes, raw_bytes, runs, span_hashes

#: Bytes of a repeated string, and of the grams that anchors are taken from.
LENGTH, GRAM = 50, 20
#: Most strings in a piece.  Only text that repeats within itself has longer runs
#: of one anchor.
MOST = LENGTH - GRAM + 1
#: Bits kept of the hashes of anchors and of pieces.  Equal pieces agree in both.
KEY_BITS = 40
#: Bytes of text in a bucket, about, and ids looked at for each of its bounds.
BUCKET_BYTES, PER_BOUND = 8 << 20, 20
#: Different pieces from which on the strings of an anchor are sent one by one.
CROWD = 50_000

#: The answer for a piece: no other has its anchor, an earlier bucket has the
#: same one, or it is the first of its kind among several, or among very many.
_ALONE, _LATER, _MIXED, _CROWDED = range(4)
#: Bytes of each number sent for a piece: anchor and hash; text, start, strings
#: and earlier texts of the same document; text, start and end of a stretch.
_HASHES, _PLACES, _STRETCHES = (5, 5), (4, 4, 1, 4), (4, 4, 4)


def _pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """The low bytes of whole numbers, all first bytes before all second ones:
    sorted and small numbers then compress well."""
    return b"".join(np.ascontiguousarray(c, "<u8").view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes()
                    for c, w in zip(columns, widths))


def _unpack(data: bytes, widths: tuple[int, ...]) -> list[np.ndarray]:
    table, columns, at = np.frombuffer(data, np.uint8).reshape(sum(widths), -1), [], 0
    for w in widths:
        column = np.zeros((table.shape[1], 8), np.uint8)
        column[:, :w] = table[at:at + w].T
        columns.append(column.view("<u8").ravel().astype(np.int64))
        at += w
    return columns


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _later(group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Whether each row's rank is above the smallest one of its group; rows are
    sorted by group and rank, and ``group`` marks where groups begin."""
    return rank > rank[group][np.cumsum(group) - 1]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash sums of the bytes, and of every piece the anchor, the start of its
    first string and of its last one."""
    sums = prefix_hashes(BYTE_CODES[data])
    size = len(data) - LENGTH + 1
    if size <= 0:
        none = np.zeros(0, np.int64)
        return sums, none.astype(np.uint64), none, none
    at = np.arange(len(data) - GRAM + 1)
    low, width, wanted = span_hashes(sums, at, at + GRAM), 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    # Strings that reach into the next text do not count.
    inside = np.ones(size + LENGTH, bool)
    for cut in offsets[1:-1]:
        inside[max(cut - LENGTH + 1, 0):cut] = False
    inside = inside[:size]
    change = np.concatenate([[True], (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])])
    # A text of its own begins at each offset, also between valid strings.
    change[offsets[offsets < size]] = True
    first = np.flatnonzero(change)
    sizes = np.diff(first, append=size)[inside[first]]
    first = first[inside[first]]
    parts = -(-sizes // MOST)
    last = np.repeat(first + sizes, parts) - 1
    first = np.repeat(first, parts) + MOST * _ranges(np.zeros(len(parts), np.int64), parts)
    # The smallest hashes crowd near zero; mixing spreads them over the whole range.
    return sums, mix(low[first]), first, np.minimum(first + MOST - 1, last)


def _cuts(key: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """Parts of the hash range that sorted keys fall into, with their first key
    and the one after their last."""
    cuts = np.searchsorted(key, np.arange(parts + 1) * ((1 << KEY_BITS) // parts)).tolist()
    return [(n, a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _join(blocks: list[bytes], widths: tuple[int, ...]) -> tuple[np.ndarray, list[int]]:
    """The numbers of all blocks, and how many each has."""
    columns = [_unpack(x, widths) for x in blocks]
    none = np.zeros((len(widths), 0), np.int64)
    return np.concatenate([none, *columns], axis=1), [len(c[0]) for c in columns]


def _texts(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different texts of a bucket in the order of their ids, the number of
    the first text with the same id, and the text of each row (-1 without id)."""
    named = np.flatnonzero(table.column("doc_id").is_valid().to_numpy())
    some = table.take(pa.array(named))
    rank = np.unique(some.column("doc_id").to_numpy(), return_inverse=True)[1]
    text_ids = some.column("text_id").to_numpy()
    order = np.lexsort((text_ids, rank))
    new = _changes(rank[order], text_ids[order])
    row = np.full(table.num_rows, -1)
    row[named[order]] = np.cumsum(new) - 1
    rank = rank[order][new]
    return pa.concat_arrays([pa.array([], pa.string()), *some.column("text").take(pa.array(order[new])).chunks]), \
        np.searchsorted(rank, rank), row


def _find(texts: pa.Array) -> np.ndarray:
    """Anchor, hash, text, start and number of strings of every piece, sorted."""
    found, row = [np.zeros((5, 0), np.int64)], 0
    for batch in chunks([pa.RecordBatch.from_arrays([texts], ["text"])]):
        data, offsets = raw_bytes(batch.column("text"))
        sums, anchors, first, last = _pieces(data, offsets)
        text = np.searchsorted(offsets, first, "right") - 1
        found.append(np.stack([_key(anchors), _key(span_hashes(sums, first, last + LENGTH)), text + row,
                               first - offsets[text], last - first + 1]))
        row += batch.num_rows
    pieces = np.concatenate(found, axis=1)
    return pieces[:, np.lexsort((pieces[1], pieces[0]))]


def _string_hashes(content: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of all strings of the pieces that ``content`` is made of."""
    ends = np.cumsum(counts + LENGTH - 1)
    hashes, low, at = [np.zeros(0, np.uint64)], 0, 0
    while low < len(counts):
        high = max(int(np.searchsorted(ends, at + CHUNK_BYTES, "right")), low + 1)
        size = counts[low:high]
        start = _ranges(ends[low:high] - size - LENGTH + 1 - at, size)
        hashes.append(span_hashes(prefix_hashes(BYTE_CODES[content[at:ends[high - 1]]]), start, start + LENGTH))
        low, at = high, int(ends[high - 1])
    return np.concatenate(hashes)


def _merge(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Stretches (text, start, end) in order, with those that touch made one."""
    start, end = text << 31 | start, text << 31 | end
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    start, end = start[new], end[np.append(new[1:], True)[:len(new)]]
    return [start >> 31, start & (1 << 31) - 1, end & (1 << 31) - 1]


def _ask(parts: int):
    """The different pieces of a bucket, packed by part of the hash range."""
    def ask(table: pa.Table) -> pa.Table:
        key, piece = _find(_texts(table)[0])[:2]
        new = _changes(key, piece)
        key, piece = key[new], piece[new]
        cuts = _cuts(key, parts)
        return pa.table({
            "part": pa.array([n for n, _, _ in cuts], pa.int32()),
            "bucket": pa.array([table.column("bucket")[0].as_py()] * len(cuts), pa.int32()),
            "pieces": pa.array([_pack([key[a:b], piece[a:b]], _HASHES) for _, a, b in cuts], pa.binary())})

    return ask


def _answer(crowd: int):
    """The answers for all pieces of one part, in the order they came in."""
    def answer(table: pa.Table) -> pa.Table:
        (key, piece), lengths = _join(table.column("pieces").to_pylist(), _HASHES)
        order = np.lexsort((np.repeat(table.column("bucket").to_numpy(), lengths), piece, key))
        key, piece = key[order], piece[order]
        anchor, new = _changes(key), _changes(key, piece)
        kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(anchor))[np.cumsum(anchor) - 1]
        state = np.empty(len(order), np.uint8)
        state[order] = np.select([~new, kinds > crowd, kinds > 1], [_LATER, _CROWDED, _MIXED], _ALONE)
        ends = np.cumsum(lengths)
        return pa.table({"bucket": table.column("bucket"), "part": table.column("part"), "answers": pa.array(
            [state[b - n:b].tobytes() for n, b in zip(lengths, ends)], pa.binary())})

    return answer


def _send(parts: int):
    """What a bucket does with the answers: stretches that go for certain, and the
    places and strings of those pieces that must be compared."""
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, owner, _ = _texts(table)
        key, piece, text, start, sizes = _find(texts)
        new = _changes(key, piece)
        told = b"".join(answers.sort_by("part").column("answers").to_pylist())
        state = np.frombuffer(told, np.uint8)[np.cumsum(new) - 1]
        gone = (state == _LATER) | _later(new, owner[text]) if len(key) else new
        data, offsets = raw_bytes(texts)
        rows = [(table.column("bucket")[0].as_py() % parts, _pack(_merge(
            text[gone], start[gone], (start + sizes + LENGTH - 1)[gone]), _STRETCHES), b"", b"", b"")]

        def content(some: np.ndarray) -> np.ndarray:
            return data[_ranges(offsets[text[some]] + start[some], sizes[some] + LENGTH - 1)]

        def places(text: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> bytes:
            return _pack([text, start, sizes, text - owner[text]], _PLACES)

        some = np.flatnonzero(~gone & (state == _MIXED))
        for n, a, b in _cuts(key[some], parts):
            at = some[a:b]
            rows.append((n, b"", places(text[at], start[at], sizes[at]), content(at).tobytes(), b""))
        some = np.flatnonzero(~gone & (state == _CROWDED))
        hashes = _string_hashes(content(some), sizes[some])
        order = np.argsort(hashes)
        of, at = np.repeat(text[some], sizes[some])[order], _ranges(start[some], sizes[some])[order]
        hashes = hashes[order]
        for n, a, b in _cuts(_key(hashes), parts):
            rows.append((n, b"", places(of[a:b], at[a:b], np.ones(b - a, np.int64)), b"", hashes[a:b].tobytes()))
        columns = dict(zip(("part", "settled", "places", "content", "hashes"), zip(*rows)))
        return pa.table({"bucket": [table.column("bucket")[0].as_py()] * len(rows), **columns}, schema=pa.schema({
            "bucket": pa.int32(), "part": pa.int32(), "settled": pa.binary(), "places": pa.binary(),
            "content": pa.binary(), "hashes": pa.binary()}))

    return send


def _compare(table: pa.Table) -> pa.Table:
    """The stretches of each bucket that go: the settled ones, and all strings that
    an earlier document has in another piece."""
    (text, start, sizes, before), lengths = _join(table.column("places").to_pylist(), _PLACES)
    bucket, ends = table.column("bucket").to_numpy().astype(np.int64), np.cumsum(lengths)
    hashes = np.concatenate([
        np.frombuffer(single, np.uint64) if single else _string_hashes(np.frombuffer(content, np.uint8), sizes[b - n:b])
        for content, single, n, b in zip(table.column("content").to_pylist(), table.column("hashes").to_pylist(), lengths, ends)])
    rank = np.repeat(np.repeat(bucket, lengths) << 32 | text - before, sizes)
    order = np.lexsort((rank, hashes))
    gone = np.zeros(len(order), bool)
    gone[order] = _later(_changes(hashes[order]), rank[order]) if len(order) else gone
    last = np.cumsum(sizes)
    a, b = runs(gone, np.append(0, last))
    of = np.searchsorted(last, a, "right")
    shift = start[of] - (last - sizes)[of]
    cuts = np.searchsorted(of, np.append(0, ends))
    found = [settled or _pack(_merge(text[of[i:j]], (a + shift)[i:j], (b + shift)[i:j] + LENGTH - 1), _STRETCHES)
             for settled, i, j in zip(table.column("settled").to_pylist(), cuts, cuts[1:])]
    return pa.table({"bucket": table.column("bucket"), "found": pa.array(found, pa.binary())}).filter(
        pa.array([len(x) > 0 for x in found], pa.bool_()))


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """Take the stretches found out of every text of a bucket."""
    text, start, end = _merge(*_join(found.column("found").to_pylist(), _STRETCHES)[0])
    row = _texts(table)[2]
    data, offsets = raw_bytes(table.column("text"))
    low, high = np.searchsorted(text, row), np.searchsorted(text, row, "right")
    start, end, spans, kept = start.tolist(), end.tolist(), [], []
    for first, last, a, b in zip(offsets.tolist(), offsets[1:].tolist(), low.tolist(), high.tolist()):
        whole = data[first:last].tobytes()
        edges = [0, *(e for span in zip(start[a:b], end[a:b]) for e in span), len(whole)]
        kept.append(b"".join(whole[i:j] for i, j in zip(edges[::2], edges[1::2])))
        spans.append([{"start": i, "end": j} for i, j in zip(start[a:b], end[a:b])])
    return pa.table({
        "doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
        "removed": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}.items()))),
        "kept": pa.array(kept, pa.binary())})


def _bounds(docs: DataFrame) -> list:
    """Ids that cut the documents into buckets of about ``BUCKET_BYTES``.  They are
    taken from ids picked by hash, long texts more often, and only set the spread."""
    scale = 1 << 40
    picked = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("bound")), F.lit(scale))
                        < F.octet_length("text").cast("long") * (scale * PER_BOUND // BUCKET_BYTES))
    return sorted(r[0] for r in picked.select("doc_id").where("doc_id IS NOT NULL").distinct().collect())[PER_BOUND::PER_BOUND]


def _bucket(doc_id: Column, bounds: list) -> Column:
    """The number of bounds up to an id, found in two steps."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda x: x <= doc_id))

    block = F.greatest(below(F.lit(bounds[::step])) - 1, F.lit(0)) * step
    return block + below(F.slice(F.lit(bounds), block + 1, F.lit(step)))


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Take text that an earlier document has out of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes (of the text in UTF-8), removed (the stretches taken
    out: start and end byte) and kept (the bytes that are left).  Strings are
    compared on the input, so a passage stays only in the document with the
    smallest id, and rows with equal ids take nothing from each other.  NULL is
    empty; texts shorter than ``LENGTH`` bytes and those without an id stay whole.
    The strings of anchors with more than ``crowd`` different pieces are compared
    one by one, which changes the spread of the work but not the result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bounds = _bounds(docs)
    # Tasks and parts of the hash range grow with the text, so that none gets too much.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), len(bounds) // 8)
    parts = 1 << (max(tasks, len(bounds) // 4, 2) - 1).bit_length()
    number = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(len(bounds) + 1))).otherwise(
        _bucket(F.col("doc_id"), bounds))
    # All three steps that need the texts read this one shuffle.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"), number.cast("int").alias("bucket")).repartition(
        tasks, "bucket").groupBy("bucket")
    answers = texts.applyInArrow(_ask(parts), "part int, bucket int, pieces binary").repartition(tasks, "part").groupBy(
        "part").applyInArrow(_answer(crowd), "bucket int, part int, answers binary")
    found = texts.cogroup(answers.repartition(tasks, "bucket").groupBy("bucket")).applyInArrow(
        _send(parts), "bucket int, part int, settled binary, places binary, content binary, hashes binary").repartition(
        tasks, "part").groupBy("part").applyInArrow(_compare, "bucket int, found binary")
    return texts.cogroup(found.repartition(tasks, "bucket").groupBy("bucket")).applyInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
