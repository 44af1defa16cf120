"""Document fingerprints: every shingle hash below a fixed limit.

A shingle is a few words in a row.  Its hash is kept if it lies in the lowest
``1 / scale`` of all hashes, whichever text it comes from.  The kept hashes are
therefore an even sample of a text's shingles that grows with the text: a page
can be looked up in a book, and the fingerprint of two texts together is the
union of theirs.  The smallest hash is always kept, so that only texts without
words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.quality import words_of

#: Words of a shingle.  A shorter text is one shingle.
SHINGLE = 5
#: One shingle in so many is kept.
SCALE = 8


def _kept(hashes: Column, scale: int) -> Column:
    """The distinct hashes below the limit, or else the smallest; sorted."""
    low = F.filter(hashes, lambda h: h <= -(1 << 63) + (1 << 64) // scale - 1)
    return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(
        F.slice(F.sort_array(hashes), 1, 1))


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                    scale: int = SCALE) -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` as ``name``, a sorted
    array of hashes.

    Words are separated by ASCII white space.  NULL and empty texts have an
    empty fingerprint, equal texts have equal ones, and every row is handled by
    itself.  A column that is already called ``name`` is replaced.  Compare only
    fingerprints of the same ``scale``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != name]
    # Each step is a projection of its own: lambdas refer to finished columns,
    # which are computed once per row.
    steps = docs.select(F.struct(*others).alias("row"), F.transform(
        words_of(F.col(f"`{text}`")), lambda w: F.xxhash64(w)).alias("words"))
    n = F.size("words")
    steps = steps.select("row", F.when(n >= SHINGLE, F.transform(
        F.slice("words", 1, F.greatest(n - SHINGLE + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("words", i + k) for k in range(1, SHINGLE)])
    )).when(n > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<long>")).alias("shingles"))
    return steps.select("row.*", _kept(F.col("shingles"), scale).alias(name))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of two texts taken together."""
    return _kept(F.concat(a, b), scale)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common
    (0 to 1); 1 for two texts without words."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_union(a, b)), F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of text ``a`` that text ``b`` has too,
    however much longer it is; 1 if ``a`` has no words."""
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as comma-joined hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, F.hex), ",")
