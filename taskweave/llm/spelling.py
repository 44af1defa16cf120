"""Grouping spelling variants of words by rotation.

A word gets an end mark and is turned round until each of its characters has
stood last.  Two words that differ in one character have a rotation in common
but for the last character, and a word without a character equals the other's
rotation without its last one.  So neighbours meet under a shared start of their
rotations, in groups that hold no more words than there are letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.session import materialize

#: Maximal runs of these characters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest words, and how often they must occur, to be looked at.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a neighbour that occurs so many times as often.
RATIO = 5
END = "\u0000"


def split_letters(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (doc_id, text) with its doc_id, A-Z in lower case."""
    run = F.col("run")
    plain = F.octet_length(run) == F.length(run)
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).select(
        "doc_id", F.when(plain, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of ``words`` (word, rank): start, rank, whether the start is
    the whole word (``whole``), and otherwise whether the character left out
    differs from the one before it (``first``).

    Leaving out any of several equal characters in a row gives the same word;
    only the first of them counts as missing.
    """
    word, at = F.col("word"), F.col("at")
    turned = words.select("word", "rank", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head, tail = F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word))
    char, before = F.substring(word, at + 1, F.lit(1)), F.substring(word, at, F.lit(1))

    def start(*parts: Column) -> Column:
        return F.concat(parts[0], F.lit(END), parts[1]).alias("start")

    return turned.select("rank", F.inline(F.array_compact(F.array(
        F.struct(start(F.substring(word, at + 1, F.length(word)), head), F.lit(True).alias("whole"), F.lit(False).alias("first")),
        F.when(at < F.length(word), F.struct(
            start(tail, head), F.lit(False).alias("whole"), ((at == 0) | (char != before)).alias("first")))))))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (distinct word, n) that has neighbours: word,
    n_near, and near, its most frequent neighbour (n, word).

    Neighbours differ in exactly one inserted, deleted or replaced character.
    Among equally frequent ones the first in code-point order is taken.
    """
    ranked = words.select("word", F.struct((-F.col("n")).alias("n"), "word").alias("rank"))
    group = Window.partitionBy("start")
    ordered = group.orderBy("whole", "rank")
    whole, first, rank = F.col("whole"), F.col("first"), F.col("rank")
    missing = F.max(F.when(whole, rank)).over(group)
    met = _rotations(ranked).select(
        "rank", "whole", "first", missing.alias("missing"),
        F.count_if(~whole).over(group).alias("replaced"), F.count_if(first).over(group).alias("longer"),
        F.min(F.when(~whole, rank)).over(group).alias("best"), F.min(F.when(first, rank)).over(group).alias("best_longer"),
        F.lead(F.when(~whole, rank)).over(ordered).alias("second"))
    same = F.when(rank == F.col("best"), F.col("second")).otherwise(F.col("best"))
    shorter = F.when(first, F.col("missing"))
    return met.select(
        rank["word"].alias("word"),
        F.when(whole, F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).alias("n_near"),
        F.when(whole, F.col("best_longer")).otherwise(F.least(same, shorter)).alias("near"),
    ).where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", F.struct((-F.col("near.n")).alias("n"), "near.word").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last: word, root.

    Every step leads to a word that is ``RATIO`` times as frequent, so chains
    are short; each round doubles how far a word looks ahead.
    """
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialize(ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ahead.where("moved").isEmpty():
            return ahead.drop("moved")
        ahead = ahead.drop("moved")


def group_spellings(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the spelling variants among ``words`` (one row per occurrence of a
    word): word, n (occurrences), n_near (neighbours), form and form_n (the
    neighbour it is a variant of, or NULL) and root (the last form reached).

    Words with fewer than ``min_length`` characters or ``min_count`` occurrences
    are left out, also as neighbours, and so are NULLs.  The form is the most
    frequent neighbour, the first in code-point order among equals, if it occurs
    at least ``RATIO`` times as often.  Words must not hold the character NUL.
    """
    counts = materialize(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count))
    found = counts.join(near_words(counts), "word", "left")
    frequent = F.col("near.n") >= RATIO * F.col("n")
    found = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near.word")).alias("form"), F.when(frequent, F.col("near.n")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
