"""Joining documents by the Jaccard similarity of their word n-grams.

Documents whose sets of ``SHINGLE`` words in a row overlap by ``THRESHOLD``
percent are linked.  Equal sets are first merged into classes.  Min-hash keys
then bring similar classes together in groups, and a signature tree joins each
group: its nodes hold the OR of their members' token bitmaps and their range
of set sizes, and a walk over pairs of nodes drops every pair whose largest
possible overlap is too small.  The pairs of sets that are left are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.components import connected_components
from taskweave.llm.text import NON_SPACE, chunks, constants, mix, split_words
from taskweave.session import materialize

SHINGLE = 5
THRESHOLD = 80

#: Keys per class and min-hashes per key.  Two sets at the threshold share no
#: key once in 10**9 pairs; more similar ones far more rarely.
KEYS, HASHES = 40, 4
#: Classes that one tree holds at most (about); larger groups are cut into
#: blocks, and every two blocks are joined in a tree of their own.
TREE = 2000
#: Children of a tree node, and bitmap bits per token of the largest set.
FANOUT, SPARSITY = 8, 16
#: Pairs of nodes that are looked at together.
PAIRS = 20_000
#: Slots of the table that tells which documents have a group.  Its size is
#: fixed; a fuller table only lets more rows reach the join.
SLOTS = 1 << 23

_HASH_BITS = np.uint64(48)


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (48-bit hashes, in order) of all texts, and where
    those of each text begin."""
    words = split_words(texts, NON_SPACE)
    grams, whole = words.grams(SHINGLE)
    grams, owners = [grams[whole]], [words.texts[:len(whole)][whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            grams.append(words.grams(n)[0][words.firsts[short]])
            owners.append(short)
    keys = np.concatenate(owners).astype(np.uint64) << _HASH_BITS | np.concatenate(grams) >> np.uint64(16)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    firsts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS)
    return keys & np.uint64((1 << 48) - 1), firsts


def _set_digests(shingles: np.ndarray, firsts: np.ndarray) -> list[bytes | None]:
    """16 bytes that stand for the set of each text; None for an empty set."""
    sums = []
    for seed in constants(2, seed=7):
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles * seed), out=total[1:])
        sums.append(total[firsts[1:]] - total[firsts[:-1]])
    filled = firsts[1:] > firsts[:-1]
    return [row.tobytes() if ok else None for row, ok in zip(np.stack(sums, axis=1), filled)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and min-hash keys of every document."""
    factors = constants(KEYS * HASHES, seed=8).astype(np.uint32)
    for batch in chunks(batches):
        shingles, firsts = _distinct_shingles(batch.column("text"))
        filled = np.flatnonzero(firsts[1:] > firsts[:-1])
        tokens = mix(shingles).astype(np.uint32)
        keys = np.zeros((KEYS, len(filled)), np.uint64)
        if len(filled):
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat((tokens ^ (factor >> np.uint32(3))) * factor, firsts[filled])
                keys[i // HASHES] = mix(keys[i // HASHES] + least + np.uint64(i))
        ends = np.zeros(batch.num_rows + 1, np.int32)
        ends[filled + 1] = KEYS
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": np.diff(firsts).astype(np.int64),
            "set_id": pa.array(_set_digests(shingles, firsts), pa.binary()),
            "keys": pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), keys.T.ravel().view(np.int64))})


def _sets_of(slots: bytes):
    """Sets of the documents that the table of slots lets through."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(slots, np.uint8)).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            for part in chunks([batch]):
                shingles, firsts = _distinct_shingles(part.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "set_id": pa.array(_set_digests(shingles, firsts), pa.binary()),
                    "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(firsts, firsts[1:])], pa.binary())})

    return scan


class SignatureTree:
    """Levels of nodes over sets of 64-bit tokens, leaves first."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(max(sizes.max() * SPARSITY - 1, 255)).bit_length()
        bits = min(bits, 1 << 17)
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, tokens in zip(maps, sets):
            used = np.zeros(bits, bool)
            used[(mix(tokens) & np.uint64(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(used)
        maps = maps.view(np.uint64)
        # Tokens that share a bit with another one of their set are not seen
        # in the bitmap, so the bound on an overlap has to allow for them.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > FANOUT:
            maps, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two sets below the nodes ``a`` and ``b`` may be similar."""
        maps, low, high, hidden = self.levels[level]
        most = np.minimum(np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64)
                          + np.minimum(hidden[a], hidden[b]), np.minimum(high[a], high[b]))
        return (100 + THRESHOLD) * most >= THRESHOLD * (low[a] + low[b])

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Walk down pairs of nodes; yields the pairs of sets that are left."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][1]))
        todo = [(top, a, b)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS:
                todo += [(level, a[PAIRS:], b[PAIRS:]), (level, a[:PAIRS], b[:PAIRS])]
                continue
            keep = self._possible(level, a, b)
            a, b = a[keep], b[keep]
            if level == 0:
                yield from zip(a[a < b].tolist(), b[a < b].tolist())
            elif len(a):
                step = np.arange(FANOUT)
                a = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
                b = (b[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
                count = len(self.levels[level - 1][1])
                keep = (a <= b) & (b < count)
                todo.append((level - 1, a[keep], b[keep]))


def _join_group(table: pa.Table) -> pa.Table:
    """Links that connect the similar sets of one group.  Sets that earlier
    links connect already are not compared again."""
    ids = table.column("member").to_pylist()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    order = sorted(range(len(sets)), key=lambda i: (sets[i][:4].tolist(), ids[i]))
    parent, links = list(range(len(sets))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j in SignatureTree([sets[k] for k in order]).pairs():
        i, j = order[i], order[j]
        a, b = root(i), root(j)
        if a != b:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= THRESHOLD * (len(sets[i]) + len(sets[j]) - shared):
                parent[a] = b
                links.append((ids[i], ids[j]))
    kind = table.schema.field("member").type
    return pa.table({"a": pa.array([x for x, _ in links], kind), "b": pa.array([x for _, x in links], kind)})


def join_similar(docs: DataFrame) -> DataFrame:
    """Groups of similar documents among ``docs`` (doc_id, text).

    Returns per row doc_id, n_shingles (size of its set), class_id (smallest
    doc_id with the same set) and component_id (smallest doc_id that links
    lead to).  A text of fewer than ``SHINGLE`` words has one shingle, the
    whole text.  NULL and empty texts have none, link with nothing and are
    their own class and component.  Rows with the same doc_id are one document
    as far as links go.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(
        _sketch, f"doc_id {id_type}, n_shingles long, set_id binary, keys array<long>"))
    classes = materialize(sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.first("keys").alias("keys")))

    # Members of a group are all classes that share a key with its first one.
    keyed = classes.select(F.col("class_id").alias("member"), "set_id", F.posexplode("keys").alias("n", "key"))
    heads = keyed.groupBy("n", "key").agg(F.min("member").alias("head"), F.max("member").alias("last"))
    groups = keyed.join(heads.where("head != last"), ["n", "key"]).select("head", "member", "set_id").distinct()
    groups = materialize(groups)

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    slots = np.zeros(SLOTS, bool)
    used = groups.select(F.col("member").alias("doc_id")).select(slot.alias("slot")).distinct()
    slots[used.toPandas()["slot"].to_numpy(np.int64)] = True
    sets = docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(
        _sets_of(np.packbits(slots).tobytes()), f"doc_id {id_type}, set_id binary, shingles binary")

    blocks = groups.groupBy("head").agg(F.ceil(F.count("*") * 2 / TREE).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = groups.join(blocks, "head").withColumn("block", block).withColumn("other", other).select(
        "head", "member", "set_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = (
        dealt.join(sets.withColumnRenamed("doc_id", "member"), ["member", "set_id"])
        .select("head", "i", "j", "member", "shingles")
        .groupBy("head", "i", "j").applyInArrow(_join_group, f"a {id_type}, b {id_type}")
    )
    components = connected_components(links)
    named = classes.select("set_id", "class_id").join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left")
    return sketches.drop("keys").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("component", "class_id", "doc_id").alias("component_id"))
