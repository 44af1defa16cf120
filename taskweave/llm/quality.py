"""Quality rules: repetition limits and a hashed n-gram likelihood ratio.

Two verdicts decide whether a document stays.  Fixed rules reject texts that
are too short or repeat themselves.  The rest is scored by how much likelier
its words are under a trusted target corpus than under the raw corpus: both
are multinomials over hashed word n-grams, and the mean log-likelihood ratio
per n-gram must reach a threshold.  All trusted documents are in the model, and
all of them set the threshold: each is scored by a model that lacks its own share
of them.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Slots of the table of hashed n-grams per square root of the characters of text,
#: and its least and largest size.
SLOT_RATE, MIN_SLOTS, MAX_SLOTS = 8, 1 << 17, 1 << 22
#: Bits that mark the contexts of an n-gram: groups of levels, of which each is
#: half as likely as the one before.
GROUPS, LEVELS = 4, 16
#: Shares that the trusted documents are split into to set the threshold.
FOLDS = 5
#: Occurrences added to both sides of a ratio: n-grams too rare to judge score
#: about 0.
PRIOR = 4.0
#: The threshold lies below all but this share of the trusted documents, by as
#: much again as that is below their median: texts on topics that the model
#: lacks score lower, but far above bad texts.
LOW_SHARE = 0.005
#: The threshold where fewer trusted documents than this have a score.
DEFAULT_MIN, MIN_TRUSTED = -0.15, 50


def words_of(text: Column) -> Column:
    """The runs of non-space characters of ``text``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _slot(slots: int, word: Column, after: Column | None = None) -> Column:
    """The slot of a word, or of the pair it makes with the word ``after`` it,
    given their hashes."""
    if after is not None:
        word = F.shiftleft(word, 7).bitwiseXOR(F.shiftrightunsigned(word, 23)).bitwiseXOR(after)
    return word.bitwiseAND(slots - 1).cast("int")


def table_size(docs: DataFrame) -> int:
    """Slots for the n-grams of ``docs``: a power of 2 that grows with the square
    root of the text, about as fast as its vocabulary."""
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    return min(max(MIN_SLOTS, 1 << (SLOT_RATE * math.isqrt(chars)).bit_length()), MAX_SLOTS)


def _context_bit(word: Column) -> Column:
    """The bit that marks a context word."""
    h = F.xxhash64(word, F.lit("context"))
    level = F.least(F.bit_count(h.bitwiseXOR(h - 1)) - 1, F.lit(LEVELS - 1))
    return F.call_function("shiftleft", F.lit(1).cast("long"), (
        F.pmod(F.shiftrightunsigned(h, 40), F.lit(GROUPS)) * LEVELS + level).cast("int"))


def _contexts(bits: Column) -> Column:
    """Estimated number of distinct contexts that ``bits`` mark."""
    counts = np.exp(np.arange(0, 20, 0.01))
    chance = np.concatenate([2.0 ** -np.arange(1, LEVELS), [2.0 ** (1 - LEVELS)]]) / GROUPS
    marked = GROUPS * (1 - (1 - chance[:, None]) ** counts).sum(axis=0)
    table = np.interp(np.arange(GROUPS * LEVELS + 1), marked, counts, left=0)
    table[1] = 1
    return F.get(F.lit(table), F.bit_count(F.coalesce(bits, F.lit(0))))


def log_ratios(docs: DataFrame, target: DataFrame, slots: int) -> DataFrame:
    """Logs of target over raw probability (slot, ratios) for every slot that
    word n-grams (single words and pairs of neighbours) fall into: one without
    each fold of the target documents, then one with all of them.

    An n-gram counts once for each distinct word that it follows in ``docs``
    (doc_id, text), so that copies and near copies do not make their own words
    look common.  The target is the part of it found in documents whose ids are
    in ``target`` (distinct doc_id, fold), smoothed with the raw distribution.
    Without target documents all ratios are 0.
    """
    # Ids are tiny beside the texts, which therefore stay where they are.
    hashed = docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left").select(
        "fold", _hashes(F.col("text")).alias("hashes"))
    words = hashed.select(
        "fold", F.inline(F.arrays_zip(
            F.col("hashes").alias("word"), F.slice("hashes", 2, 1 << 30).alias("next"),
            F.concat(F.array(F.lit(0).cast("long")), "hashes").alias("before")))).where("word IS NOT NULL")
    grams = words.select("fold", _context_bit(F.col("before")).alias("bit"), F.explode(F.array(
        _slot(slots, F.col("word")), F.when(F.col("next").isNotNull(), _slot(slots, F.col("word"), F.col("next"))),
    )).alias("slot"))
    bits = grams.where("slot IS NOT NULL").groupBy("slot").agg(F.bit_or("bit").alias("raw"), *[
        F.coalesce(F.bit_or(F.when(F.col("fold") == k, F.col("bit"))), F.lit(0)).alias(f"fold{k}") for k in range(FOLDS)])

    def without(fold: int) -> Column:
        return _contexts(reduce(Column.bitwiseOR, [F.col(f"fold{k}") for k in range(FOLDS) if k != fold]))

    targets = [f"target{k}" for k in range(FOLDS + 1)]
    counts = materialize(bits.select("slot", _contexts(F.col("raw")).alias("raw"), *[
        without(k).alias(name) for k, name in enumerate(targets)]))
    raw, *good = counts.agg(F.sum("raw"), *[F.sum(name) for name in targets]).first()
    return counts.select("slot", F.array(*[
        F.log((F.col(name) + PRIOR) / (F.col("raw") * ((n or 0) / (raw or 1)) + PRIOR)).cast("float")
        for name, n in zip(targets, good)]).alias("ratios"))


def _as_array(ratios: DataFrame, slots: int) -> Column:
    """The ratios of all slots as one array, which Spark computes once."""
    every = ratios.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("ratio", F.lit(0.0).cast("float")).alias("ratio"))))
    return every.join(ratios, "slot", "left").agg(ordered["ratio"]).scalar()


def _add_score(docs: DataFrame, ratios: Column, slots: int, first: Column | None = None) -> DataFrame:
    """``docs`` (with the word hashes) and log_ratio, the mean ratio of their
    n-grams; NULL without words.  ``first`` is the place of slot 0 in ``ratios``."""
    hashes, n = F.col("hashes"), F.size("hashes")
    more = F.greatest(n - 1, F.lit(0))
    pairs = F.zip_with(F.slice(hashes, 1, more), F.slice(hashes, 2, more), lambda a, b: _slot(slots, a, b))

    def total(grams: Column, table: str, slot) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda s, x: s + F.get(table, slot(x) if first is None else slot(x) + first))

    # A lambda may not be written with a query in it, but may refer to its result.
    # All three columns are used once, so Spark puts them in their place: no row
    # ever carries a copy of the ratios.
    found = docs.withColumns({"pairs": pairs, "ratios": ratios, "again": ratios}).withColumn(
        "total", total(hashes, "ratios", lambda h: _slot(slots, h)) + total(F.col("pairs"), "again", lambda x: x))
    return found.drop("pairs", "ratios", "again").withColumn("log_ratio", F.when(n > 0, F.col("total") / (2 * n - 1))).drop("total")


def _threshold(docs: DataFrame, trusted: DataFrame, ratios: DataFrame, slots: int) -> float:
    """The lowest score of a good document, judging by all trusted ones, each
    scored without its own fold."""
    table = _as_array(ratios.select("slot", F.posexplode(F.slice("ratios", 1, FOLDS)).alias("fold", "ratio")).select(
        (F.col("fold") * slots + F.col("slot")).alias("slot"), "ratio"), FOLDS * slots)
    seen = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id").select(
        (F.col("fold") * slots).alias("first"), _hashes(F.col("text")).alias("hashes"))
    scores = _add_score(seen.where(F.size("hashes") >= MIN_WORDS), table, slots, F.col("first"))
    n, levels = scores.agg(F.count("log_ratio"), F.percentile("log_ratio", [LOW_SHARE, 0.5])).first()
    return 2 * levels[0] - levels[1] if n >= MIN_TRUSTED else DEFAULT_MIN


def judge_quality(docs: DataFrame, trusted: DataFrame, min_log_ratio: float | None = None) -> DataFrame:
    """``docs`` with the column ``verdict``: a struct of the measures
    (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), the score
    log_ratio, base_failed and kept.

    The model is made from all documents of ``trusted`` (doc_id).  Without
    ``min_log_ratio`` they also set the threshold; if they are too few, it is
    ``DEFAULT_MIN``.

    NULL and empty texts have no words and fail the rules.  Rows are judged
    one by one, so repeated rows get equal verdicts.  A column of ``docs``
    that is itself called ``verdict`` is replaced.
    """
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    target = trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().select("doc_id", fold)
    slots = table_size(docs)
    models = log_ratios(docs, target, slots)
    if min_log_ratio is None:
        min_log_ratio = _threshold(docs, target, models, slots)
    ratios = _as_array(models.select("slot", F.col("ratios")[FOLDS].alias("ratio")), slots)
    text, kept = F.coalesce(F.col("text"), F.lit("")), [c for c in docs.columns if c != "verdict"]
    row, hashes, n = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("hashes"), F.size("hashes")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    # Each step is a projection of its own: lambdas below refer to finished
    # columns, which are computed once per row.
    steps = docs.select(row, _hashes(text).alias("hashes"), lines.alias("lines"), F.length(text).alias("chars"),
                        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
                        F.length(F.regexp_replace(text, SYMBOLS, "")).alias("plain_chars"))
    windows = F.when(n >= WINDOW, F.transform(F.slice(hashes, 1, n - WINDOW + 1), lambda h, i: F.xxhash64(
        h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])))
    steps = _add_score(steps, ratios, slots)
    steps = steps.select(
        "row", n.cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        (F.col("chars") - F.col("plain_chars")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"), "log_ratio")
    steps = steps.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    ordered = F.col("ordered")
    steps = steps.drop("windows").withColumn("starts", F.sort_array(F.transform(
        F.filter(ordered, lambda x, j: (x["h"] == F.get(ordered, j - 1)["h"])
                 | (x["h"] == F.get(ordered, j + 1)["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i + WINDOW - s["end"])).alias("n"),
                              (i + WINDOW).alias("end")), lambda s: s["n"])
    steps = steps.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    good = ~failed & (F.coalesce("log_ratio", F.lit(0.0)) >= min_log_ratio)
    verdict = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio",
        failed.alias("base_failed"), good.alias("kept")).alias("verdict")
    # Going through a generator keeps a caller's filter on the verdict above
    # these steps.  Pushed down, it would hold a copy of them for every mention.
    judged = steps.select(F.inline(F.array(F.struct("row", verdict))))
    return judged.select("row.*", "verdict")
